"""Reading yearly extract files: delimited text, Parquet, and DBF.

Each year of notifications arrives as its own file (or folder of files) whose
layout depends on the year: older years as typed files, newer years as
delimited text whose columns drift.  ``read_extract_years`` reads one lazy
scan per year, tags its rows with the year, lands every column as text and
stacks the years by column name, so the result is the unified all-text table
the case table starts from.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from arbowatch.functions import quote
from arbowatch.functions.text import null_if_missing, strip_blanks
from arbowatch.sources.delimited import read_in_ranges
from arbowatch.sources.extracts import land_delimited, land_typed, unify
from arbowatch.sources.storage import list_paths

# Layouts a year's extract may have.
DELIMITED = "csv"
PARQUET = "parquet"
DBF = "dbf"
LAYOUTS = (DELIMITED, PARQUET, DBF)

YEAR_COLUMN = "extract_year"


# Reader options of delimited extracts: header row, RFC 4180 quoting (a quote
# inside a value is doubled), records that may span lines, values kept as
# written.
DELIMITED_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE",
}

# A delimited file over this size is read by several tasks.
RANGE_BYTES = 128 << 20
COMPRESSED = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".xz", ".deflate")


def read_delimited(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                   range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Delimited-text extract files as all-text columns named by their header row.

    Quoted values may hold the separator, doubled quotes and line breaks (free
    text notes do), so records may span lines.  Spark reads such a file whole
    in one task; when one is over ``range_bytes``, the files are read in ranges
    of that size instead, with the same rows.  Compressed files and encodings
    that write ASCII differently cannot be split.  Values are kept as written,
    blanks included; ``land_delimited`` trims them and turns empty and ``NA``
    text into null.
    """
    options = DELIMITED_OPTIONS | {"sep": sep, "encoding": encoding}
    whole = spark.read.options(**options).csv(path)
    listed = spark.read.format("binaryFile").load(path).select("path", "length")
    sizes = {r.path: r.length for r in listed.collect()}
    splittable = '"\n'.encode(encoding) == b'"\n' and not any(p.endswith(COMPRESSED) for p in sizes)
    if splittable and max(sizes.values(), default=0) > range_bytes:
        return read_in_ranges(spark, sizes, whole.columns, options, range_bytes)
    return whole


def stream_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",", encoding: str = "UTF-8",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Delimited extract files arriving under ``path`` as a file stream of text columns.

    A stream cannot infer its schema, so ``columns`` names the header's
    columns (all text); a folder level named ``extract_year=YYYY`` adds that
    column when ``extract_year`` is among ``columns``.  Each new file is read
    once, with the same quoting rules as ``read_delimited``.  A file whose
    header does not name the columns in this order fails the batch instead
    of being read by position.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    reader = (spark.readStream.schema(schema).options(**DELIMITED_OPTIONS).option("enforceSchema", "false")
              .option("sep", sep).option("encoding", encoding))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header, quoting as ``read_delimited`` expects."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_extract(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """One extract in its own layout, not yet landed."""
    if layout == DELIMITED:
        return read_delimited(spark, path)
    if layout == PARQUET:
        return spark.read.parquet(path)
    if layout == DBF:
        from arbowatch.sources.dbf import read_dbf

        return read_dbf(spark, path)
    raise ValueError(f"unknown extract layout {layout!r}; expected one of {LAYOUTS}")


def read_extract_years(spark: SparkSession, template: str, layouts: dict[int, str]) -> DataFrame:
    """Every year's extract, landed as text, tagged with its year and stacked.

    ``template`` names a year's file or folder with ``{year}`` in it, such
    as ``/data/extracts/{year}``; ``layouts`` maps each year to its layout
    (``csv``, ``parquet`` or ``dbf``).  Typed values become text as the
    typed landing writes them; delimited values are trimmed and missing
    tokens become null.  ``extract_year`` is set from the year unless the
    file carries it.  Only lazy scans are built here: one per year.
    """
    landed = []
    for year, layout in sorted(layouts.items()):
        raw = read_extract(spark, template.format(year=year), layout)
        if YEAR_COLUMN not in raw.columns:
            raw = raw.selectExpr(f"CAST({int(year)} AS INT) AS {YEAR_COLUMN}", *[quote(c) for c in raw.columns])
        landed.append(land_delimited(raw) if layout == DELIMITED else land_typed(raw))
    if not landed:
        raise ValueError("no extract year given")
    return unify(*landed)


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract file of a folder, landed as text and stacked by column name.

    A file's ending (``.dbf`` or ``.csv``) tells its layout, and the four
    digits in its name the extract year, which replaces any year column
    inside.  All values lose white space at both ends and are null if
    nothing is left; ``NA`` means a missing value in delimited files only.
    Columns that a file lacks are null.
    """
    landed = []
    for path in list_paths(folder, (".dbf", ".csv")):
        name = path.rpartition("/")[2]
        year = re.search(r"(?<!\d)\d{4}(?!\d)", name)
        if year is None:
            raise ValueError(f"{path}: no year in the file's name")
        layout = name.rpartition(".")[2].lower()
        raw = read_extract(spark, path, layout).drop(YEAR_COLUMN)
        raw = raw.selectExpr(f"{int(year[0])} AS {YEAR_COLUMN}", *[quote(c) for c in raw.columns])
        if layout == DELIMITED:
            landed.append(land_delimited(raw))
        else:
            text = land_typed(raw)
            landed.append(text.selectExpr(
                *[f"{null_if_missing(strip_blanks(quote(c)), ('',))} AS {quote(c)}" for c in text.columns]))
    return unify(*landed)
