"""Removal of passages of lines that occurred before, in any document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.llm.frames import KEY, keyed, original_id

WINDOW_LINES = 3


def repeated_windows(rows: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Starts of the windows of ``window`` lines that occurred before, per row key.

    Every run of ``window`` consecutive lines is hashed to 128 bits, unless
    all its lines are blank. The occurrence with the smallest (row id,
    position) is the first. The others are later ones, but for those that
    overlap the first in its own document.
    """
    lines = rows.selectExpr(*KEY, "split(text, '\\n') AS lines").where(f"size(lines) >= {window}")
    hashed = lines.selectExpr(
        *KEY, "transform(lines, x -> xxhash64(x)) AS a", "transform(lines, x -> xxhash64(1, x)) AS b",
        "transform(lines, x -> trim(x) = '') AS blank",
    )
    slots = range(window)
    windows = hashed.selectExpr(
        *KEY,
        f"""explode(transform(sequence(0, size(a) - {window}), p -> struct(p AS start,
            xxhash64({", ".join(f"a[p + {i}]" for i in slots)}) AS h1,
            xxhash64({", ".join(f"b[p + {i}]" for i in slots)}) AS h2,
            {" AND ".join(f"blank[p + {i}]" for i in slots)} AS blank))) AS w""",
    ).selectExpr(*KEY, "w.start", "w.h1", "w.h2", "w.blank").where("NOT blank").drop("blank")
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("row_id", "start")).alias("first"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .drop("places")
    )
    return (
        windows.join(first, ["h1", "h2"])
        .where(f"row_id > first.row_id OR (row_id = first.row_id AND start >= first.start + {window})")
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every line covered by a later occurrence of a repeated window.

    Returns, for every row of ``docs``: the id, ``row_hash`` (of the text as it
    came in), ``n_lines``, ``n_removed``, ``kept_text`` and the columns named in
    ``carry``. Overlapping
    windows are merged before lines are cut. Windows are judged on the input,
    not on what is left.

    A null text is empty: one blank line, which stays. Texts of fewer than
    ``window`` lines are kept whole. Rows without an id come after all
    others. Rows that repeat an id and a text are not later occurrences of
    each other. Other columns are ignored.
    """
    rows = keyed(docs, id_column, text_column, carry)
    begin = f"if(i = 0, 0, starts[i - 1] + {window})"
    return (
        rows.join(repeated_windows(rows, window), KEY, "left")
        .selectExpr("*", "split(text, '\\n') AS lines")
        .selectExpr(
            "*",
            f"""if(starts IS NULL, lines, flatten(transform(sequence(0, size(starts)), i -> slice(lines, {begin} + 1,
                greatest(0, if(i = size(starts), size(lines), starts[i]) - {begin}))))) AS kept""",
        )
        .select(
            original_id(id_column),
            "row_hash",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
            F.concat_ws("\n", "kept").alias("kept_text"),
            *(F.col("carried")[c].alias(c) for c in carry),
        )
    )
