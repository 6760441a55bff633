"""Row keys and checkpoints shared by the document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbowatch.config import shared_dir

LAST_ID = (1 << 63) - 1
#: From here on, ids stand for missing ones, so that such rows come after all numbered ones.
FIRST_MISSING = LAST_ID - (1 << 40)
KEY = ["row_id", "row_hash"]


def keyed(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """``row_id``, ``row_hash`` and ``text`` of every row, and the ``carry`` columns as one struct.

    Rows that share an id are told apart by their text, and so are rows
    without one. Exact repeats share a key, and what is decided for one holds
    for all. A null text is empty.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    # By bits, since a remainder counts as nullable, and joins on a nullable key do not share a shuffle.
    missing = F.lit(LAST_ID) - F.xxhash64(text).bitwiseAND((1 << 40) - 1)
    return docs.select(
        F.coalesce(docs[id_column].cast("long"), missing).alias("row_id"),
        F.xxhash64(text).alias("row_hash"),
        text.alias("text"),
        *([F.struct(*(docs[c] for c in carry)).alias("carried")] if carry else []),
    )


def original_id(name: str = "doc_id", column: str = "row_id") -> Column:
    """The id column as it came in: null where ``keyed`` put a stand-in."""
    return F.when(F.col(column) < FIRST_MISSING, F.col(column)).alias(name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
