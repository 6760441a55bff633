"""Incremental jobs over extract rows arriving as a stream."""
