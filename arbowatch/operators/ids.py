"""Gap-free row numbers 1..N computed in parallel.

An unpartitioned ``row_number()`` window moves every row into one task and
``monotonically_increasing_id`` leaves gaps.  Instead, rows are split into
deterministic blocks by columns that identify their source position; each
block is numbered by a window partitioned by the block, and a block's offset
is the number of rows in all blocks before it.  Only one row per block
travels to compute the offsets, so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions import quote

# Rows of source position per block; a block is numbered inside one task.
DEFAULT_BLOCK_ROWS = 100_000


def sequential_ids(
    df: DataFrame,
    block_cols: list[str],
    position_col: str,
    tiebreak_cols: list[str] | None = None,
    id_col: str = "case_id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Number the rows of ``df`` 1..N without gap or repeat.

    ``block_cols`` and ``position_col`` name where a row came from (such as
    source name, file and row index); rows are numbered in that order, with
    ``tiebreak_cols`` ordering rows that share a position (a row multiplied
    by a lookup).  The new column comes first.
    """
    order = ", ".join(f"{quote(c)} ASC NULLS LAST" for c in [position_col] + list(tiebreak_cols or []))
    block = [*[quote(c) for c in block_cols], "__block"]
    framed = df.selectExpr("*", f"floor({quote(position_col)} / {int(block_rows)}) AS __block")
    sizes = framed.groupBy("__block", *block_cols).count()
    # One row per block: a running sum over them gives each block's offset.
    offsets = sizes.selectExpr(
        "__block AS __of_block", *[f"{quote(c)} AS __of_{i}" for i, c in enumerate(block_cols)],
        f"coalesce(sum(`count`) OVER (ORDER BY {', '.join(block)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS __offset",
    )
    same_block = ["__block <=> __of_block", *[f"{quote(c)} <=> __of_{i}" for i, c in enumerate(block_cols)]]
    placed = framed.join(F.broadcast(offsets), F.expr(" AND ".join(same_block)), "left")
    # Every block has rows, so its offset tells it from all others, and rows are dealt and sorted by that number alone.
    number = f"__offset + row_number() OVER (PARTITION BY __offset ORDER BY {order})"
    return placed.selectExpr(f"CAST({number} AS BIGINT) AS {quote(id_col)}", *[quote(c) for c in df.columns])
