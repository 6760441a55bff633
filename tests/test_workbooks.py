"""Lookup workbooks: a hand-built sheet and a round trip of the municipality lookup."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from arbowatch.sources.workbooks import read_workbooks

WORKBOOK = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Planilha1" sheetId="1" r:id="rId1"/></sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        'Target="worksheets/sheet1.xml"/></Relationships>')


def _col(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def write_xlsx(path, rows):
    """Minimal workbook: text in shared strings, numbers as numbers, None as no cell."""
    shared, index, sheet_rows = [], {}, []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if v not in index:
                    index[v] = len(shared)
                    shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>{strings}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_hand_built_sheet_converts_to_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="arbowatch-xlsx-")
    # Made-up lookup rows for the test: a code typed as a number, a name, an inline string, a date count.
    write_xlsx(os.path.join(folder, "lookup.xlsx"), [
        ["ID_UNIDADE", "NO_UNIDADE", "TP_UNIDADE", "DT_CADASTRO"],
        [123456, "Posto São José", "01", 45000],
        [2345678.0, "Hospital \"Central\" & Cia", None, None],
        [None, None, None, None],
    ])
    with zipfile.ZipFile(os.path.join(folder, "inline.xlsx"), "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   '<row r="1"><c r="A1" t="inlineStr"><is><t>id_unidade</t></is></c>'
                   '<c r="B1" t="inlineStr"><is><t>no_unidade</t></is></c></row>'
                   '<row r="2"><c r="A2"><v>7</v></c><c r="C2"><v>1</v></c></row></sheetData></worksheet>')
    df = read_workbooks(spark, folder, "id_unidade bigint, no_unidade string, tp_unidade string, dt_cadastro date")
    assert sorted(df.collect(), key=lambda r: r.id_unidade) == [
        (7, None, None, None),
        (123456, "Posto São José", "01", dt.date(2023, 3, 15)),
        (2345678, 'Hospital "Central" & Cia', None, None),
    ]


def test_municipality_lookup_round_trip(spark, test_data_root):
    raw = spark.read.parquet(os.path.join(test_data_root, "odd", "municipalities.parquet"))
    rows = [tuple(r) for r in raw.collect()]
    folder = tempfile.mkdtemp(prefix="arbowatch-xlsx-")
    half = len(rows) // 2
    write_xlsx(os.path.join(folder, "part1.xlsx"), [raw.columns] + [list(r) for r in rows[:half]])
    write_xlsx(os.path.join(folder, "part2.xlsx"), [raw.columns] + [list(r) for r in rows[half:]])
    back = read_workbooks(spark, folder, "id_mn_resi bigint, municipio string")
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(rows)
