"""Lookup tables: municipalities, facilities, populations, boundaries.

Lookup codes arrive as numbers (a spreadsheet drops leading zeros) while the
extracts hold codes as text; keys are turned into plain decimal text so both
sides of a join compare as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arbowatch.functions import quote
from arbowatch.functions.text import area_key, as_text


def _code_text(df: DataFrame, name: str) -> str:
    return as_text(quote(name), df.schema[name].dataType)


def load_municipalities(raw: DataFrame, code: str = "id_mn_resi", name: str = "municipio") -> DataFrame:
    """Municipality lookup as (code, name); repeated codes are kept."""
    return raw.selectExpr(f"{_code_text(raw, code)} AS code", f"{quote(name)} AS name")


def load_facilities(
    raw: DataFrame,
    code: str = "id_unidade",
    name: str = "no_unidade",
    kind: str = "tp_unidade",
    municipality: str = "id_municip",
) -> DataFrame:
    """Facility lookup as text keys with attributes; repeated codes are kept."""
    return raw.selectExpr(
        f"{_code_text(raw, code)} AS facility_code",
        f"{quote(name)} AS facility_name",
        f"{quote(kind)} AS facility_type",
        f"{_code_text(raw, municipality)} AS municipality_code",
    )


def load_populations(raw: DataFrame, name: str = "nm_mun", population: str = "populacao") -> DataFrame:
    """Population per area, keyed by the upper-cased municipality name."""
    return raw.selectExpr(f"{area_key(quote(name))} AS area", f"CAST({quote(population)} AS BIGINT) AS population")


def load_boundaries(raw: DataFrame, name: str = "nm_mun") -> DataFrame:
    """Outlines as attributes plus opaque geometry, with the area key added."""
    return raw.selectExpr(
        "cd_mun", f"{quote(name)} AS nm_mun", f"{area_key(quote(name))} AS area",
        "sigla_uf", "area_km2", "geometry",
    )


# DuckDB SQL stating what each loader returns, used by the tests.
LOAD_MUNICIPALITIES_SQL = "SELECT CAST(id_mn_resi AS VARCHAR) AS code, municipio AS name FROM municipalities"
LOAD_FACILITIES_SQL = """SELECT CAST(id_unidade AS VARCHAR) AS facility_code, no_unidade AS facility_name,
  tp_unidade AS facility_type, CAST(id_municip AS VARCHAR) AS municipality_code FROM facilities"""
LOAD_POPULATIONS_SQL = "SELECT upper(nm_mun) AS area, CAST(populacao AS BIGINT) AS population FROM populations"
LOAD_BOUNDARIES_SQL = """SELECT cd_mun, nm_mun, upper(nm_mun) AS area, sigla_uf, area_km2, geometry
FROM boundaries"""


def distinct_areas(boundaries: DataFrame) -> DataFrame:
    """The distinct area keys of the loaded boundary table."""
    return boundaries.select("area").distinct()
