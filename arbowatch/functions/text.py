"""Text normalisation for extracts and lookup keys (SQL expression builders)."""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, FloatType, StringType

from arbowatch.functions import literal

# White space removed from both ends of delimited-text values: blank, tab,
# line feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Text that a delimited extract uses for a missing value.
MISSING_TOKENS = ("", "NA")


def strip_blanks(x: str, chars: str = WHITESPACE) -> str:
    """Leading and trailing white space removed; inner white space kept."""
    return f"trim(BOTH {literal(chars)} FROM {x})"


def null_if_missing(x: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """The missing-value tokens (exact, case-sensitive) turned into null."""
    return f"(CASE WHEN {x} IN ({', '.join(map(literal, tokens))}) THEN NULL ELSE {x} END)"


def as_text(x: str, dtype: DataType) -> str:
    """A typed value as the text an all-text extract would hold.

    Strings pass unchanged, dates become ``yyyy-mm-dd``, integers plain
    decimal text; whole floating values lose their ``.0`` so that a code
    that went through a spreadsheet still matches its text form.
    """
    if isinstance(dtype, StringType):
        return x
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        d = f"CAST({x} AS DOUBLE)"
        return f"(CASE WHEN {d} = floor({d}) THEN CAST(CAST({d} AS BIGINT) AS STRING) ELSE CAST({d} AS STRING) END)"
    if isinstance(dtype, DateType):
        return f"CAST({x} AS STRING)"
    return f"CAST({x} AS STRING)"


def area_key(name: str) -> str:
    """Upper-cased name used to match areas; accents and blanks are kept."""
    return f"upper({name})"


def padded_code(code: str, width: int) -> str:
    """A code of digits 0-9 only, with leading zeros up to ``width``; any other code as it is."""
    digits = f"{code} != '' AND translate({code}, '0123456789', '') = ''"
    return f"(CASE WHEN {digits} AND length({code}) < {int(width)} THEN lpad({code}, {int(width)}, '0') ELSE {code} END)"
