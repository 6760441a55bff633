"""The prepared case table.

``prepare_cases`` keeps the notifications of one notifying state, attaches
the residence, notifying-municipality and facility lookups, and derives
ages, calendar fields, decoded labels and closure timeliness.  Every report
starts from its output.  The derived columns are declared once; Catalyst
prunes those a report does not read, so a report over two columns scans
only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions import ages, codebooks, dates, literal
from arbowatch.functions.text import area_key, padded_code
from arbowatch.operators.ids import sequential_ids
from arbowatch.operators.joins import BROADCAST_MAX_ROWS, has_at_most, lookup
from arbowatch.sources.extracts import SOURCE_FILE, SOURCE_ROW, land_delimited, land_typed, unify, with_source_position
from arbowatch.sources.lookups import load_facilities, load_municipalities

# Notifying state kept by default (Paraíba, IBGE code 25).
DEFAULT_STATE = "25"
# Closure within this many days of notification is timely.
CLOSURE_LIMIT_DAYS = 60
CLOSURE_UNKNOWN = "Não informado"
CLOSURE_TIMELY = "Oportuno (≤60 dias)"
CLOSURE_LATE = "Inoportuno (> 60 dias)"

# Source tags ordering the extracts when rows are numbered.
LEGACY_TAG = "legacy"
RECENT_TAG = "recent"
SOURCE_TAG = "source_tag"

# Case-table columns that identify where a row came from.
POSITION_COLS = (SOURCE_TAG, SOURCE_FILE, SOURCE_ROW)


def landed_extracts(legacy_raw: DataFrame, recent_raw: DataFrame, with_position: bool = False) -> DataFrame:
    """Both extract families landed as text and stacked (the unified table).

    With ``with_position`` the rows also carry their source tag, file and row
    index, which give each row a stable identity.
    """
    legacy = land_typed(legacy_raw)
    if not with_position:
        return unify(legacy, land_delimited(recent_raw))
    legacy = legacy.selectExpr(
        "*", f"{literal(LEGACY_TAG)} AS {SOURCE_TAG}", f"extract_year AS {SOURCE_FILE}",
        f"CAST(rec_no AS BIGINT) AS {SOURCE_ROW}",
    )
    recent = land_delimited(with_source_position(recent_raw), keep=(SOURCE_FILE, SOURCE_ROW)).selectExpr(
        "*", f"{literal(RECENT_TAG)} AS {SOURCE_TAG}"
    )
    return unify(legacy, recent)


def state_cases(unified: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Rows notified in ``state``; the code compares as exact text, null is dropped."""
    return unified.where(F.expr(f"sg_uf_not = {literal(state)}"))


def attach_lookups(
    cases: DataFrame,
    municipalities: DataFrame,
    facilities: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    facility_width: int | None = None,
) -> DataFrame:
    """Residence, notifying municipality and facility (name, type, municipality) by exact text code.

    ``municipalities`` and ``facilities`` are the loaded lookups
    (``load_municipalities`` / ``load_facilities``).  A code listed k times
    yields k rows; an unmatched or null code gives a null name.  Each lookup
    is broadcast only after its row count is checked against
    ``max_broadcast_rows``.  A spreadsheet drops the leading zeros of its
    codes; with ``facility_width``, facility codes of digits only match at
    that width, zeros filled in on both sides.
    """
    small_m = has_at_most(municipalities, max_broadcast_rows)
    small_f = has_at_most(facilities, max_broadcast_rows)
    res = municipalities.selectExpr("code AS __res_code", "name AS residence")
    notif = municipalities.selectExpr("code AS __not_code", "name AS notifying_area")
    attributes = ("facility_name", "facility_type", "municipality_code AS facility_municipality")
    out = lookup(cases, res, "id_mn_resi", "__res_code", small_m)
    out = lookup(out, notif, "id_municip", "__not_code", small_m)
    if facility_width is None:
        fac = facilities.selectExpr("facility_code AS __fac_code", *attributes)
        return lookup(out, fac, "id_unidade", "__fac_code", small_f)
    fac = facilities.selectExpr(f"{padded_code('facility_code', facility_width)} AS __fac_code", *attributes)
    out = out.selectExpr("*", f"{padded_code('id_unidade', facility_width)} AS __case_fac")
    return lookup(out, fac, "__case_fac", "__fac_code", small_f).drop("__case_fac")


def derive_fields(cases: DataFrame) -> DataFrame:
    """Ages, calendar fields, labels, closure timeliness and the area key.

    Spark turns all of them into one method, and the JVM only interprets
    methods of over 8,000 bytes of bytecode, so their expressions are kept short.
    """
    first = {
        "age_unit": ages.age_unit("nu_idade_n"),
        "age_value": ages.age_value("nu_idade_n"),
        "age_years": ages.age_years("nu_idade_n"),
        "age_whole_years": ages.age_whole_years("nu_idade_n"),
        "onset_date": dates.parse_date("dt_sin_pri"),
        "notified_date": dates.parse_date("dt_notific"),
        "closure_date": dates.parse_date("dt_encerra"),
        "area": area_key("residence"),
    }
    for field, book, label in codebooks.CASE_CODEBOOKS:
        first[label] = codebooks.decode(field, book)
    days = dates.days_between("closure_date", "notified_date")
    second = {
        "age_band": ages.age_band("age_years"),
        "age_band_whole": ages.age_band_whole("age_whole_years"),
        "onset_month": dates.month_name("onset_date"),
        "onset_week": dates.epi_week("onset_date"),
        "notified_week": dates.epi_week("notified_date"),
        "onset_year": "CAST(year(onset_date) AS INT)",
        "notified_year": "CAST(year(notified_date) AS INT)",
        "onset_epi_year": dates.epi_year("onset_date"),
        "closure_days": days,
        "closure_class": (
            f"CASE WHEN {days} IS NULL THEN {literal(CLOSURE_UNKNOWN)} "
            f"WHEN {days} <= {CLOSURE_LIMIT_DAYS} THEN {literal(CLOSURE_TIMELY)} "
            f"ELSE {literal(CLOSURE_LATE)} END"
        ),
    }
    out = cases.selectExpr("*", *[f"{sql} AS {name}" for name, sql in first.items()])
    return out.selectExpr("*", *[f"{sql} AS {name}" for name, sql in second.items()])


def prepare_cases(
    legacy_raw: DataFrame,
    recent_raw: DataFrame,
    municipalities_raw: DataFrame,
    facilities_raw: DataFrame,
    state: str = DEFAULT_STATE,
    with_position: bool = False,
) -> DataFrame:
    """The case table: state filter, three lookups and all derived fields."""
    return derive_fields(joined_cases(legacy_raw, recent_raw, municipalities_raw, facilities_raw, state, with_position))


def cases_from_unified(
    unified: DataFrame,
    municipalities_raw: DataFrame,
    facilities_raw: DataFrame,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """The case table from extracts already landed as text and stacked.

    ``unified`` is what ``arbowatch.sources.files.read_extract_years``
    returns for extract files (DBF, delimited text, Parquet), so files of any
    layout give the same case table as the two extract tables.
    """
    return derive_fields(attach_lookups(
        state_cases(unified, state),
        load_municipalities(municipalities_raw),
        load_facilities(facilities_raw),
    ))


def joined_cases(
    legacy_raw: DataFrame,
    recent_raw: DataFrame,
    municipalities_raw: DataFrame,
    facilities_raw: DataFrame,
    state: str = DEFAULT_STATE,
    with_position: bool = False,
    facility_width: int | None = None,
    numbered: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """State cases with their three lookups, before any field is derived; ``numbered`` ones have a ``case_id`` too."""
    cases = state_cases(landed_extracts(legacy_raw, recent_raw, with_position or numbered), state)
    municipalities, facilities = load_municipalities(municipalities_raw), load_facilities(facilities_raw)
    # Names are attached after the numbering only where that needs no shuffle.
    if numbered and has_at_most(municipalities, max_broadcast_rows) and has_at_most(facilities, max_broadcast_rows):
        return number_by_places(cases, municipalities, facilities, facility_width)
    joined = attach_lookups(cases, municipalities, facilities, max_broadcast_rows, facility_width)
    return number_cases(joined) if numbered else joined


def number_by_places(cases: DataFrame, municipalities: DataFrame, facilities: DataFrame,
                     facility_width: int | None = None) -> DataFrame:
    """The same as ``number_cases`` of cases with their lookups, for lookups small enough to be broadcast.

    While cases are shuffled and sorted, they hold the place of each name in
    alphabetical order instead of the name.  Places order cases as names do.
    """
    attributes = ("facility_name", "facility_type", "municipality_code")
    order = ", ".join(f"{c} ASC NULLS LAST" for c in attributes)
    areas = municipalities.selectExpr("code", "name", "IF(name IS NULL, NULL, dense_rank() OVER (ORDER BY name)) AS place")
    units = facilities.selectExpr("facility_code", *attributes, f"dense_rank() OVER (ORDER BY {order}) AS place")
    numbered = number_cases(attach_lookups(
        cases, areas.selectExpr("code", "place AS name"),
        units.selectExpr("facility_code", "place AS facility_name", *(f"CAST(NULL AS STRING) AS {c}" for c in attributes[1:])),
        facility_width=facility_width))
    out = numbered.selectExpr("case_id", *cases.columns, "residence AS __residence", "notifying_area AS __notifying_area",
                              "facility_name AS __facility")
    names = areas.where("place IS NOT NULL").select("place", "name").distinct()
    for role in ("residence", "notifying_area"):
        out = lookup(out, names.selectExpr("place AS __place", f"name AS {role}"), f"__{role}", "__place")
    named_units = units.selectExpr("place AS __place", *attributes[:2], "municipality_code AS facility_municipality").distinct()
    return lookup(out, named_units, "__facility", "__place").drop("__residence", "__notifying_area", "__facility")


def number_cases(cases: DataFrame, id_col: str = "case_id") -> DataFrame:
    """Add ``case_id`` 1..N in source order (needs ``with_position`` rows).

    Rows multiplied by a repeated lookup code share a source position and
    are ordered by the joined names.  Number the joined rows before
    ``derive_fields`` so the shuffle that numbers them carries only the
    extract columns.
    """
    return sequential_ids(
        cases,
        block_cols=[SOURCE_TAG, SOURCE_FILE],
        position_col=SOURCE_ROW,
        tiebreak_cols=["residence", "notifying_area", "facility_name", "facility_type", "facility_municipality"],
        id_col=id_col,
    )


CASE_LOOKUP_COLUMNS = (
    "case_id", "rec_no", "extract_year", "nu_notific", "id_mn_resi", "residence",
    "id_municip", "notifying_area", "id_unidade", "facility_name",
)
CASE_AGE_COLUMNS = (
    "nu_notific", "id_mn_resi", "nu_idade_n", "age_unit", "age_value", "age_years",
    "age_band", "age_whole_years", "age_band_whole",
)
CASE_CALENDAR_COLUMNS = (
    "nu_notific", "dt_sin_pri", "dt_notific", "onset_date", "notified_date", "onset_month",
    "onset_week", "notified_week", "onset_year", "notified_year",
)
CASE_LABEL_COLUMNS = (
    "nu_notific", "cs_gestant", "gestation_label", "classi_fin", "classification_label",
    "criterio", "criterion_label", "cs_raca", "race_label", "tpautocto", "autochthony_label",
    "evolucao", "outcome_label",
)


def case_lookups(numbered: DataFrame) -> DataFrame:
    """Numbered cases with their three lookup names."""
    return numbered.select(*CASE_LOOKUP_COLUMNS)


def case_ages(cases: DataFrame) -> DataFrame:
    """Age code decoded into fractional years, band and the whole-year variant."""
    return cases.select(*CASE_AGE_COLUMNS)


def case_calendar(cases: DataFrame) -> DataFrame:
    """Parsed onset and notification dates with month, weeks and years."""
    return cases.select(*CASE_CALENDAR_COLUMNS)


def case_labels(cases: DataFrame) -> DataFrame:
    """The six coded fields beside their labels."""
    return cases.select(*CASE_LABEL_COLUMNS)


# --- reference SQL -----------------------------------------------------------
# DuckDB SQL stating the same case table over the raw input tables (views
# named after them).  Tests run report SQL built on it and compare results.

def _duck_clean(c: str) -> str:
    blanks = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
    return f"nullif(nullif(trim({c}, {blanks}), ''), 'NA')"


def _duck_date(c: str) -> str:
    parsed = (f"CAST(coalesce(try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%Y/%m/%d'), "
              f"try_strptime({c}, '%Y%m%d')) AS DATE)")
    return f"(CASE WHEN year({parsed}) >= 1 THEN {parsed} END)"


def _duck_week(d: str) -> str:
    return f"CAST((dayofyear({d} + CAST(3 - dayofweek({d}) AS INTEGER)) - 1) // 7 + 1 AS INTEGER)"


def _duck_case(code: str, book) -> str:
    return "(CASE " + code + " " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in book) + " END)"


_LEGACY_TEXT = ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" for c in (
        "rec_no", "extract_year", "nu_notific", "tp_not", "id_agravo", "dt_notific", "nu_ano", "sg_uf_not",
        "id_municip", "id_unidade", "dt_sin_pri", "nu_idade_n", "cs_sexo", "cs_gestant", "cs_raca",
        "cs_escol_n", "sg_uf", "id_mn_resi", "classi_fin", "criterio", "tpautocto", "evolucao", "dt_obito",
        "dt_encerra", "dt_digita")
)
_RECENT_TEXT = "CAST(extract_year AS VARCHAR) AS extract_year, " + ", ".join(
    f"{_duck_clean(c)} AS {c}" for c in (
        "nu_notific", "tp_not", "id_agravo", "dt_notific", "sg_uf_not", "id_municip", "id_unidade", "nu_ano",
        "id_mn_resi", "sg_uf", "cs_zona", "cs_sexo", "nu_idade_n", "cs_raca", "cs_gestant", "dt_sin_pri",
        "dt_invest", "criterio", "classi_fin", "tpautocto", "evolucao", "dt_obito", "dt_encerra", "dt_digita",
        "ds_obs")
)
_AGE_VALUE = "try_cast(trim(substring(u.nu_idade_n, 2, 3)) AS DOUBLE)"
_AGE_YEARS = (f"(CASE substring(u.nu_idade_n, 1, 1) WHEN '1' THEN {_AGE_VALUE} / 8760.0 WHEN '2' THEN "
              f"{_AGE_VALUE} / 365.0 WHEN '3' THEN {_AGE_VALUE} / 12.0 WHEN '4' THEN {_AGE_VALUE} END)")


def _duck_band(x: str, uppers) -> str:
    labels = ages.AGE_BAND_LABELS
    whens = " ".join(f"WHEN {x} <= {b} THEN '{label}'" for b, label in zip(uppers, labels))
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL {whens} ELSE '{labels[-1]}' END)"


UNIFIED_SQL = f"""
legacy AS (SELECT {_LEGACY_TEXT} FROM notif_legacy),
recent AS (SELECT {_RECENT_TEXT} FROM notif_recent),
unified AS (SELECT * FROM legacy UNION ALL BY NAME SELECT * FROM recent)
"""

CASES_SQL = "WITH " + UNIFIED_SQL + f""",
joined AS (
  SELECT u.*, m1.municipio AS residence, m2.municipio AS notifying_area, f.no_unidade AS facility_name,
    substring(u.nu_idade_n, 1, 1) AS age_unit, {_AGE_VALUE} AS age_value, {_AGE_YEARS} AS age_years,
    (CASE WHEN substring(u.nu_idade_n, 1, 1) = '4' THEN {_AGE_VALUE} END) AS age_whole_years,
    {_duck_date('u.dt_sin_pri')} AS onset_date, {_duck_date('u.dt_notific')} AS notified_date,
    {_duck_date('u.dt_encerra')} AS closure_date, upper(m1.municipio) AS area,
    {_duck_case('u.cs_gestant', codebooks.PREGNANCY)} AS gestation_label,
    {_duck_case('u.classi_fin', codebooks.CLASSIFICATION)} AS classification_label,
    {_duck_case('u.criterio', codebooks.CRITERION)} AS criterion_label,
    {_duck_case('u.cs_raca', codebooks.RACE)} AS race_label,
    {_duck_case('u.tpautocto', codebooks.AUTOCHTHONY)} AS autochthony_label,
    {_duck_case('u.evolucao', codebooks.OUTCOME)} AS outcome_label
  FROM unified u
  LEFT JOIN municipalities m1 ON CAST(m1.id_mn_resi AS VARCHAR) = u.id_mn_resi
  LEFT JOIN municipalities m2 ON CAST(m2.id_mn_resi AS VARCHAR) = u.id_municip
  LEFT JOIN facilities f ON CAST(f.id_unidade AS VARCHAR) = u.id_unidade
  WHERE u.sg_uf_not = '25'
),
cases AS (
  SELECT *,
    {_duck_band('age_years', ages.AGE_BAND_UPPER)} AS age_band,
    {_duck_band('age_whole_years', (0,) + ages.AGE_BAND_UPPER[1:])} AS age_band_whole,
    list_extract([{', '.join(repr(m) for m in dates.MONTH_NAMES_PT)}], month(onset_date)) AS onset_month,
    {_duck_week('onset_date')} AS onset_week, {_duck_week('notified_date')} AS notified_week,
    CAST(year(onset_date) AS INTEGER) AS onset_year, CAST(year(notified_date) AS INTEGER) AS notified_year,
    CAST(year(onset_date + CAST(3 - dayofweek(onset_date) AS INTEGER)) AS INTEGER) AS onset_epi_year,
    CAST(closure_date - notified_date AS INTEGER) AS closure_days,
    CASE WHEN closure_date IS NULL OR notified_date IS NULL THEN '{CLOSURE_UNKNOWN}'
         WHEN closure_date - notified_date <= {CLOSURE_LIMIT_DAYS} THEN '{CLOSURE_TIMELY}'
         ELSE '{CLOSURE_LATE}' END AS closure_class
  FROM joined
)
"""


def duck_round(x: str, digits: int) -> str:
    """DuckDB text of the half-to-even rounding used by the library."""
    p = f"{float(10 ** digits)!r}"
    lo, hi = f"(floor(({x}) * {p}) / {p})", f"(ceil(({x}) * {p}) / {p})"
    return (f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) - {lo} < {hi} - ({x}) OR (({x}) - {lo} = {hi} - ({x}) "
            f"AND CAST(floor(({x}) * {p}) AS BIGINT) % 2 = 0) THEN {lo} ELSE {hi} END)")


CASE_AGES_SQL = CASES_SQL + "SELECT " + ", ".join(CASE_AGE_COLUMNS) + " FROM cases"
CASE_CALENDAR_SQL = CASES_SQL + "SELECT " + ", ".join(CASE_CALENDAR_COLUMNS) + " FROM cases"
CASE_LABELS_SQL = CASES_SQL + "SELECT " + ", ".join(CASE_LABEL_COLUMNS) + " FROM cases"
UNIFY_EXTRACTS_SQL = "WITH " + UNIFIED_SQL + "SELECT * FROM unified"
LAND_LEGACY_EXTRACTS_SQL = "WITH " + UNIFIED_SQL + "SELECT * FROM legacy"
LAND_RECENT_EXTRACTS_SQL = (
    "WITH " + UNIFIED_SQL + "SELECT nu_notific, extract_year, tp_not, id_agravo, dt_notific, sg_uf_not, id_municip, "
    "id_unidade, nu_ano, id_mn_resi, sg_uf, cs_zona, cs_sexo, nu_idade_n, cs_raca, cs_gestant, dt_sin_pri, dt_invest, "
    "criterio, classi_fin, tpautocto, evolucao, dt_obito, dt_encerra, dt_digita, ds_obs FROM recent"
)
REFRESH_EXTRACT_YEAR_SQL = "WITH " + UNIFIED_SQL + "SELECT extract_year, count(*) AS rows FROM unified GROUP BY 1"
