"""DBF extracts: a hand-written file, and round trips of typed extract rows."""

from __future__ import annotations

import collections
import datetime as dt
import os
import struct
import tempfile

from arbowatch.sources.dbf import read_dbf
from arbowatch.sources.extracts import land_typed
from arbowatch.sources.files import read_extract_years


def write_dbf(path, fields, rows, encoding="latin-1"):
    """A dBase III file; ``fields`` are (name, kind, width, decimals), values already text or None."""
    record_length = 1 + sum(w for _, _, w, _ in fields)
    header_length = 32 + 32 * len(fields) + 1
    out = bytearray(struct.pack("<BBBBIHH20x", 3, 126, 1, 8, len(rows), header_length, record_length))
    for name, kind, width, decimals in fields:
        out += struct.pack("<11sc4xBB14x", name.encode("ascii"), kind.encode("ascii"), width, decimals)
    out += b"\x0d"
    for row in rows:
        out += b" "
        for (name, kind, width, _), value in zip(fields, row):
            text = "" if value is None else value
            cell = text.encode(encoding)
            out += cell.rjust(width) if kind == "N" else cell.ljust(width)
    out += b"\x1a"
    with open(path, "wb") as f:
        f.write(out)


def test_hand_written_file_decodes_types_blanks_and_deleted_records(spark):
    # Header: dBase III, 3 records, header 129 bytes, records 20 bytes, then three field descriptors.
    header = bytes([3, 126, 1, 8, 3, 0, 0, 0, 129, 0, 20, 0]) + bytes(20)
    fields = b"".join(
        name.ljust(11, b"\x00") + kind + bytes(4) + bytes([width, 0]) + bytes(14)
        for name, kind, width in ((b"NU_NOTIFIC", b"C", 7), (b"DT_NOTIFIC", b"D", 8), (b"NU_ANO", b"N", 4))
    )
    records = b" 0000123202403102024" + b"*0000999202403112024" + b" 0000456" + b" " * 12
    folder = tempfile.mkdtemp(prefix="arbowatch-dbf-")
    with open(os.path.join(folder, "literal.dbf"), "wb") as f:
        f.write(header + fields + b"\x0d" + records + b"\x1a")
    df = read_dbf(spark, folder)
    assert df.schema.simpleString() == "struct<nu_notific:string,dt_notific:date,nu_ano:bigint>"
    assert sorted(tuple(r) for r in df.collect()) == [("0000123", dt.date(2024, 3, 10), 2024), ("0000456", None, None)]


LEGACY_FIELDS = (
    ("REC_NO", "N", 12, 0), ("EXTRACT_YE", "N", 4, 0), ("NU_NOTIFIC", "C", 7, 0), ("TP_NOT", "C", 1, 0),
    ("ID_AGRAVO", "C", 4, 0), ("DT_NOTIFIC", "D", 8, 0), ("NU_ANO", "N", 4, 0), ("SG_UF_NOT", "C", 2, 0),
    ("ID_MUNICIP", "C", 6, 0), ("ID_UNIDADE", "C", 7, 0), ("DT_SIN_PRI", "D", 8, 0), ("NU_IDADE_N", "C", 6, 0),
    ("CS_SEXO", "C", 1, 0), ("CS_GESTANT", "C", 1, 0), ("CS_RACA", "C", 1, 0), ("CS_ESCOL_N", "C", 2, 0),
    ("SG_UF", "C", 2, 0), ("ID_MN_RESI", "C", 6, 0), ("CLASSI_FIN", "C", 1, 0), ("CRITERIO", "C", 1, 0),
    ("TPAUTOCTO", "C", 1, 0), ("EVOLUCAO", "C", 1, 0), ("DT_OBITO", "D", 8, 0), ("DT_ENCERRA", "D", 8, 0),
    ("DT_DIGITA", "D", 8, 0),
)


def _dbf_text(v):
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.strftime("%Y%m%d")
    return str(v)


def test_typed_extract_round_trip_over_several_tasks(spark, test_data_root):
    legacy = spark.read.parquet(os.path.join(test_data_root, "odd", "notif_legacy.parquet"))
    rows = [tuple(_dbf_text(v) for v in r) for r in legacy.collect()]
    folder = tempfile.mkdtemp(prefix="arbowatch-dbf-")
    by_year = collections.defaultdict(list)
    for r in rows:
        by_year[r[1]].append(r)
    for year, year_rows in by_year.items():
        os.makedirs(os.path.join(folder, year))
        write_dbf(os.path.join(folder, year, "extract.dbf"), LEGACY_FIELDS, year_rows)
    back = read_dbf(spark, os.path.join(folder, "*", "*.dbf"), records_per_partition=1000)
    assert back.rdd.getNumPartitions() > len(by_year)
    renamed = back.withColumnRenamed("extract_ye", "extract_year")
    got = collections.Counter(tuple(r) for r in land_typed(renamed).collect())
    expected = collections.Counter(tuple(r) for r in land_typed(legacy).collect())
    assert got == expected
    # The same files through the per-year reader land like the typed extracts.
    layouts = {int(y): "dbf" for y in by_year}
    stacked = read_extract_years(spark, os.path.join(folder, "{year}"), layouts).drop("extract_ye")
    assert stacked.count() == legacy.count()


def test_case_table_from_files_equals_the_one_from_tables(spark, test_data_root):
    from arbowatch.plans import cases as case_plans
    from arbowatch.sources.files import write_delimited

    odd = os.path.join(test_data_root, "odd")
    legacy = spark.read.parquet(os.path.join(odd, "notif_legacy.parquet"))
    recent = spark.read.parquet(os.path.join(odd, "notif_recent.parquet"))
    municipalities = spark.read.parquet(os.path.join(odd, "municipalities.parquet"))
    facilities = spark.read.parquet(os.path.join(odd, "facilities.parquet"))
    root = tempfile.mkdtemp(prefix="arbowatch-files-")
    template = os.path.join(root, "{year}")
    layouts = {}
    # Extract files carry no year; the path template gives it.
    fields = tuple(f for f in LEGACY_FIELDS if f[0] != "EXTRACT_YE")
    by_year = collections.defaultdict(list)
    for r in legacy.collect():
        by_year[r.extract_year].append(tuple(_dbf_text(v) for k, v in r.asDict().items() if k != "extract_year"))
    for year, rows in by_year.items():
        os.makedirs(template.format(year=year))
        write_dbf(os.path.join(template.format(year=year), "extract.dbf"), fields, rows)
        layouts[year] = "dbf"
    for (year,) in recent.select("extract_year").distinct().collect():
        write_delimited(recent.where(f"extract_year = {year}").drop("extract_year"), template.format(year=year))
        layouts[year] = "csv"
    unified = read_extract_years(spark, template, layouts)
    from_files = case_plans.cases_from_unified(unified, municipalities, facilities)
    from_tables = case_plans.prepare_cases(legacy, recent, municipalities, facilities)
    columns = ["nu_notific", "extract_year", "residence", "notifying_area", "facility_name", "onset_date",
               "onset_week", "age_band", "classification_label", "closure_class"]
    assert collections.Counter(map(tuple, from_files.select(columns).collect())) == \
        collections.Counter(map(tuple, from_tables.select(columns).collect()))


def test_whole_numbers_parse_exactly():
    from arbowatch.sources.dbf import _whole_number

    assert [_whole_number(x) for x in ["123", "-45", "+7", "123456789012345678", "12.0", "12.5", "abc", None]] == \
        [123, -45, 7, 123456789012345678, 12, None, None, None]
