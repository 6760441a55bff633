"""Left lookups of dimension tables onto the case table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.  A state's
# municipalities and facilities hold thousands of rows and a whole country's
# facility register some hundreds of thousands (a code and a name of up to a
# few hundred bytes each, so tens of megabytes at most); a lookup past this
# bound is joined by a shuffle instead.
BROADCAST_MAX_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``.

    Beyond the bound the frame is returned unmarked, and the planner and
    adaptive execution choose a shuffle join.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, broadcast: bool = True) -> DataFrame:
    """Left join ``dim`` onto ``facts`` on ``fact_key = dim_key``.

    Keys compare as exact text.  A key absent from ``dim`` gives nulls; a key
    listed k times gives k rows.  ``dim`` columns should already carry their
    role names so nothing clashes with ``facts``; ``broadcast`` says whether
    ``dim`` has been checked small enough to ship to every task.
    """
    side = F.broadcast(dim) if broadcast else dim
    return facts.join(side, facts[fact_key] == side[dim_key], "left").drop(side[dim_key])
