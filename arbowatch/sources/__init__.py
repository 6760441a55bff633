"""Ingestion: extracts, lookups and the landed stores."""
