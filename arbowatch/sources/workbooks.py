"""Lookup tables delivered as spreadsheet workbooks (Office Open XML, ``.xlsx``).

Municipality, facility and population lookups arrive as workbooks whose
first sheet holds a header row and one row per entry.  The workbooks are
read with Spark's ``binaryFile`` source and decoded by ``mapInArrow`` into
a declared schema, one workbook per row, so many workbooks decode in
parallel.  A workbook is decoded whole in one task; lookups are small.

Values are converted to the declared type of their column: numbers for
numeric columns (a code typed as a number loses its leading zeros, as the
spreadsheet stored it), text for string columns (whole numbers without
``.0``), and dates from the spreadsheet day count.  Header names match
column names without regard to case; a declared column absent from the
sheet is null.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructType

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Day 0 of the spreadsheet date count (1900 system, after its leap-year quirk).
DAY_ZERO = dt.date(1899, 12, 30)


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_q("t")))


def first_sheet_rows(content: bytes) -> list[list]:
    """Cell values of the first sheet, row by row: str, float, bool or None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_cell_text(si) for si in root.iter(_q("si"))]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = next(book.iter(_q("sheet")))
        rel_id = sheet.get(f"{{{REL_NS}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship") if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        data = ElementTree.fromstring(z.read(path))
    rows = []
    for row in data.iter(_q("row")):
        values = {}
        for i, c in enumerate(row.iter(_q("c"))):
            ref = c.get("r")
            col = _column_index(ref) if ref else i
            kind = c.get("t", "n")
            v = c.find(_q("v"))
            if kind == "inlineStr":
                values[col] = _cell_text(c)
            elif v is None or v.text is None:
                values[col] = None
            elif kind == "s":
                values[col] = shared[int(v.text)]
            elif kind in ("str", "e"):
                values[col] = v.text
            elif kind == "b":
                values[col] = v.text == "1"
            else:
                values[col] = float(v.text)
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        return str(value)
    if isinstance(dtype, (LongType, IntegerType)):
        try:
            number = float(value)
        except ValueError:
            return None
        return int(number) if number.is_integer() else None
    if isinstance(dtype, DoubleType):
        try:
            return float(value)
        except ValueError:
            return None
    if isinstance(dtype, DateType):
        return DAY_ZERO + dt.timedelta(days=int(value)) if isinstance(value, float) else None
    if isinstance(dtype, BooleanType):
        return value if isinstance(value, bool) else None
    return value


def decode_workbook(content: bytes, schema: StructType) -> list[tuple]:
    """Rows of the first sheet under its header row, in ``schema``'s columns and types."""
    rows = first_sheet_rows(content)
    if not rows:
        return []
    header = [("" if h is None else str(h)).strip().lower() for h in rows[0]]
    where = [header.index(f.name.lower()) if f.name.lower() in header else None for f in schema.fields]
    out = []
    for row in rows[1:]:
        if all(v is None or v == "" for v in row):
            continue
        out.append(tuple(
            None if i is None or i >= len(row) else _convert(row[i], f.dataType)
            for i, f in zip(where, schema.fields)
        ))
    return out


def read_workbooks(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """First sheets of the ``.xlsx`` workbooks at ``path`` as one DataFrame in ``schema``."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("content")

    def decode(batches):
        import pyarrow as pa

        arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        for batch in batches:
            for content in batch.column("content").to_pylist():
                rows = decode_workbook(content, schema)
                columns = [pa.array([r[i] for r in rows], type=arrow_schema.field(i).type)
                           for i in range(len(schema.fields))]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return files.mapInArrow(decode, schema)


def _arrow_type(dtype):
    import pyarrow as pa

    return {
        "string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
        "date": pa.date32(), "boolean": pa.bool_(),
    }[dtype.simpleString()]
