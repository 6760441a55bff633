"""Date parsing and the epidemiological calendar (SQL expression builders)."""

from __future__ import annotations

from arbowatch.functions import literal

# Layouts accepted for dates held as text: year-month-day with dashes or
# slashes (one- or two-digit month and day), or eight digits yyyymmdd.
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd")

# Month names, January to December, in Portuguese lower case.
MONTH_NAMES_PT = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)


def parse_date(text: str, formats: tuple[str, ...] = DATE_FORMATS) -> str:
    """Lenient parse of a text date; null when no layout yields a real date.

    Text of exactly ``yyyy-mm-dd`` takes a cast, which gives the same dates
    in a fraction of the time; there is no year 0.
    """
    lenient = "coalesce(" + ", ".join(f"try_to_date({text}, {literal(f)})" for f in formats) + ")"
    if DATE_FORMATS[0] not in formats:
        return lenient
    plain = f"{text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' AND {text} >= '0001'"
    return f"(CASE WHEN {plain} THEN try_cast({text} AS DATE) ELSE {lenient} END)"


def week_wednesday(d: str) -> str:
    """The Wednesday of the Sunday-to-Saturday week that contains ``d``."""
    return f"date_add({d}, 4 - dayofweek({d}))"


def epi_week(d: str) -> str:
    """Epidemiological week 1-53.

    Weeks run Sunday to Saturday and week 1 is the first week with at least
    four days in the year, so the week number is that of the week's
    Wednesday: ``(dayofyear(wednesday) + 6) div 7``.
    """
    return f"CAST((dayofyear({week_wednesday(d)}) + 6) div 7 AS INT)"


def epi_year(d: str) -> str:
    """Year the epidemiological week of ``d`` belongs to (its Wednesday's)."""
    return f"CAST(year({week_wednesday(d)}) AS INT)"


def in_years(year: str, years) -> str:
    """Whether ``year`` is one of ``years``.

    A list names the year once; a range would name it twice, and a filter
    that reaches the scan would parse the date behind it as often.
    """
    return f"{year} IN ({', '.join(str(int(y)) for y in years)})"


def month_name(d: str, names: tuple[str, ...] = MONTH_NAMES_PT) -> str:
    """Full month name of ``d`` from ``names`` (January first); null for a null date."""
    return f"get(array({', '.join(map(literal, names))}), month({d}) - 1)"


def days_between(later: str, earlier: str) -> str:
    """Signed number of days from ``earlier`` to ``later``."""
    return f"datediff({later}, {earlier})"
