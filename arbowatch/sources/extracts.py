"""Landing of notification extracts as all-text tables, and their union.

Older extracts arrive typed (dates, integers); newer ones arrive as delimited
text with stray blanks and textual missing values.  Both are landed as
nullable text so that they stack by column name, as the analyses expect, and
values are parsed only where an analysis needs them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from arbowatch.functions import quote
from arbowatch.functions.text import MISSING_TOKENS, WHITESPACE, as_text, null_if_missing, strip_blanks

# Columns that carry the position of a landed row in its source file; they
# give every row a stable identity but are not part of the extract itself.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"


def land_typed(extract: DataFrame) -> DataFrame:
    """Every column as text: strings unchanged, dates ``yyyy-mm-dd``, numbers plain."""
    return extract.selectExpr(
        *[f"{as_text(quote(f.name), f.dataType)} AS {quote(f.name)}" for f in extract.schema.fields]
    )


def land_delimited(extract: DataFrame, chars: str = WHITESPACE, missing=MISSING_TOKENS,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim every text value and turn empty or missing tokens into null.

    Non-text columns (such as the extract year) become plain decimal text;
    columns named in ``keep`` pass unchanged.  Nothing is parsed: a
    malformed date stays as its trimmed text.
    """
    exprs = []
    for f in extract.schema.fields:
        name = quote(f.name)
        if f.name in keep:
            exprs.append(name)
        elif f.dataType.simpleString() == "string":
            exprs.append(f"{null_if_missing(strip_blanks(name, chars), missing)} AS {name}")
        else:
            exprs.append(f"{as_text(name, f.dataType)} AS {name}")
    return extract.selectExpr(*exprs)


def with_source_position(extract: DataFrame) -> DataFrame:
    """Add the source file's path and the row's index within it.

    Both come from the file metadata of the scan, so they are the same on
    every read of an unchanged file and need no shuffle to compute.
    """
    return extract.selectExpr(
        *[quote(c) for c in extract.columns],
        f"_metadata.file_path AS {SOURCE_FILE}",
        f"_metadata.row_index AS {SOURCE_ROW}",
    )


def unify(*landed: DataFrame) -> DataFrame:
    """Stack all-text extracts whose columns differ.

    Columns are the union of names in first-seen order; a column an extract
    lacks is null on its rows; values match by name, never by position;
    duplicates are kept.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed)
