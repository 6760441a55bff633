"""Cross-tables with margins, and pivots of small aggregated results.

Counting happens first, on (row, column) pairs, with map-side partial
aggregation; the margins are then computed from those few pair counts rather
than by expanding every case row.  The long form keeps three different
"missing" states apart: a null key is a group of its own with both flags
false, an absent pair has no row, and a margin is flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions import literal, quote


def count_by(df: DataFrame, *keys: str, count_name: str = "cases") -> DataFrame:
    """Rows per observed key combination; null keys are their own groups.

    Keys are column names or ``expression AS name`` text.
    """
    return df.selectExpr(*keys).groupBy(*[_name(k) for k in keys]).agg(F.expr(f"count(1) AS {quote(count_name)}"))


def _name(key: str) -> str:
    return key.rsplit(" AS ", 1)[1].strip("`") if " AS " in key else key.strip("`")


def crosstab_long(df: DataFrame, row: str, col: str, count_name: str = "cases") -> DataFrame:
    """Long form of a two-way count table with row and column totals.

    ``row`` and ``col`` are column names or expressions.  Output columns:
    ``row_value``, ``col_value``, ``row_total``, ``col_total`` and the
    count.  ``col_total`` marks a row value's total over all columns,
    ``row_total`` a column value's total over all rows, and both mark the
    grand total, which is present (0) even for no input.
    """
    c = quote(count_name)
    pairs = count_by(df, f"CAST({row} AS STRING) AS row_value", f"CAST({col} AS STRING) AS col_value",
                     count_name=count_name)
    cells_and_margins = pairs.groupingSets(
        [["row_value", "col_value"], ["row_value"], ["col_value"]], "row_value", "col_value"
    ).agg(
        F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}"),
        F.expr("grouping(row_value) AS __gr"),
        F.expr("grouping(col_value) AS __gc"),
    ).selectExpr("row_value", "col_value", "__gr = 1 AS row_total", "__gc = 1 AS col_total", c)
    grand = pairs.agg(F.expr(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}")).selectExpr(
        "CAST(NULL AS STRING) AS row_value", "CAST(NULL AS STRING) AS col_value",
        "TRUE AS row_total", "TRUE AS col_total", c,
    )
    return cells_and_margins.unionByName(grand)


def pivot_counts(
    counts: DataFrame,
    row: str,
    col: str,
    values: list,
    names: list[str],
    count_name: str = "cases",
    fill: int | None = 0,
) -> DataFrame:
    """Wide table of ``counts`` with one column per value of ``col``.

    ``values`` fixes the columns (so the schema never depends on the data),
    ``names`` gives their names, and absent cells get ``fill`` (null when
    ``fill`` is None).  A null in ``values`` collects the null key.
    """
    aggs = []
    for v, name in zip(values, names):
        match = f"{quote(col)} IS NULL" if v is None else f"{quote(col)} = {literal(v)}"
        total = f"sum(CASE WHEN {match} THEN {quote(count_name)} END)"
        if fill is not None:
            total = f"coalesce({total}, {int(fill)})"
        aggs.append(F.expr(f"CAST({total} AS BIGINT) AS {quote(name)}"))
    return counts.groupBy(row).agg(*aggs)
