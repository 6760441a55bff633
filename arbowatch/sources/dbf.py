"""DBF (dBase III) extract files as a Spark data source.

Older case extracts arrive as DBF files: a header naming fixed-width fields,
then fixed-length records.  Because every record has the same length, a file
is split into record ranges and each range is decoded by its own task, so a
large file spreads over the cluster instead of landing in one task.  Only
headers are read when the plan is built.

Field types: ``C`` text (trailing blanks removed, blank is null), ``N`` and
``F`` numbers (whole numbers without decimals as bigint, others double; blank
or malformed is null), ``D`` dates written ``yyyymmdd`` (blank or impossible
is null), ``L`` logical (``T``/``Y`` true, ``F``/``N`` false, else null).
Records flagged deleted (``*``) are skipped.  Text is in the code page that a
``.cpg`` file beside the DBF declares, else latin-1.  Paths may lie on shared
storage (see ``arbowatch.sources.storage``).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from arbowatch.sources.storage import declared_encoding, list_paths, open_binary

FORMAT_NAME = "dbf"
# Records decoded per task; about 100-500 MB of a typical extract.
DEFAULT_RECORDS_PER_PARTITION = 500_000
# Text encoding of older extracts, where no code page is declared.
DEFAULT_ENCODING = "latin-1"

HEADER_SIZE = 32
FIELD_SIZE = 32
FIELD_END = 0x0D
DELETED = ord("*")


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str
    offset: int
    width: int
    decimals: int


@dataclass(frozen=True)
class DbfHeader:
    records: int
    header_length: int
    record_length: int
    fields: tuple


def read_header(path: str) -> DbfHeader:
    """Field layout and record count of one DBF file."""
    with open_binary(path) as f:
        head = f.read(HEADER_SIZE)
        if len(head) < HEADER_SIZE:
            raise ValueError(f"{path}: not a DBF file")
        records, header_length, record_length = struct.unpack("<IHH", head[4:12])
        raw = f.read(header_length - HEADER_SIZE)
    fields, offset = [], 1  # byte 0 of a record is the deletion flag
    for start in range(0, len(raw), FIELD_SIZE):
        desc = raw[start:start + FIELD_SIZE]
        if not desc or desc[0] == FIELD_END or len(desc) < FIELD_SIZE:
            break
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii").strip()
        width, decimals = desc[16], desc[17]
        fields.append(DbfField(name, chr(desc[11]), offset, width, decimals))
        offset += width
    return DbfHeader(records, header_length, record_length, tuple(fields))


def _spark_type(field: DbfField):
    if field.kind == "D":
        return DateType()
    if field.kind in ("N", "F"):
        return LongType() if field.decimals == 0 and field.width < 19 else DoubleType()
    if field.kind == "L":
        return BooleanType()
    return StringType()


def dbf_schema(header: DbfHeader, lower_names: bool = True) -> StructType:
    return StructType([
        StructField(f.name.lower() if lower_names else f.name, _spark_type(f), True) for f in header.fields
    ])


class DbfRange(InputPartition):
    """Records ``start`` to ``stop`` (exclusive) of one file."""

    def __init__(self, path: str, start: int, stop: int):
        super().__init__((path, start, stop))
        self.path, self.start, self.stop = path, start, stop


def _whole_number(text):
    """A whole number written as text, exactly (no detour through a double); else None."""
    if text is None:
        return None
    digits = text[1:] if text[:1] in "+-" else text
    if digits.isdigit():
        return int(text)
    try:
        number = float(text)
    except ValueError:
        return None
    return int(number) if number.is_integer() else None


def _decode_block(block: bytes, header: DbfHeader, encoding: str, skip_deleted: bool = True):
    """Arrow batch of the records in ``block`` (whole records, flag byte first)."""
    import numpy as np
    import pandas as pd
    import pyarrow as pa

    n = len(block) // header.record_length
    rec = np.frombuffer(block, dtype=np.uint8, count=n * header.record_length).reshape(n, header.record_length)
    if skip_deleted:
        rec = rec[rec[:, 0] != DELETED]
    columns = []
    for f in header.fields:
        raw = np.ascontiguousarray(rec[:, f.offset:f.offset + f.width]).view(f"S{f.width}").ravel()
        # Most fields hold few distinct values; each is decoded once.
        places, values = pd.factorize(raw.astype(object))
        decoded = pd.Series(values, dtype=object).map(lambda b: b.decode(encoding, errors="replace"))
        stripped = decoded.str.strip()
        blank = stripped == ""
        text = stripped.where(~blank, None)
        kind = _spark_type(f)
        if isinstance(kind, DateType):
            parsed = pd.to_datetime(text, format="%Y%m%d", errors="coerce")
            columns.append(pa.array([None if pd.isna(v) else v.date() for v in parsed], type=pa.date32()))
        elif isinstance(kind, LongType):
            columns.append(pa.array(text.map(_whole_number), type=pa.int64()))
        elif isinstance(kind, DoubleType):
            columns.append(pa.array(pd.to_numeric(text, errors="coerce"), type=pa.float64(), from_pandas=True))
        elif isinstance(kind, BooleanType):
            up = text.str.upper()
            flag = up.map(lambda v: True if v in ("T", "Y") else (False if v in ("F", "N") else None))
            columns.append(pa.array(flag, type=pa.bool_()))
        else:
            columns.append(pa.array(decoded.str.rstrip().where(~blank, None), type=pa.string()))
        columns[-1] = columns[-1].take(pa.array(places))
    names = [f.name.lower() for f in header.fields]
    return pa.RecordBatch.from_arrays(columns, names=names)


class DbfReader(DataSourceReader):
    def __init__(self, files: list[str], headers: list[DbfHeader], records_per_partition: int, encoding: str | None):
        self.files, self.headers = files, headers
        self.records_per_partition, self.encoding = records_per_partition, encoding

    def partitions(self):
        parts = []
        for path, header in zip(self.files, self.headers):
            for start in range(0, header.records, self.records_per_partition):
                parts.append(DbfRange(path, start, min(start + self.records_per_partition, header.records)))
        return parts or [DbfRange(self.files[0], 0, 0)]

    def read(self, partition: DbfRange):
        header = read_header(partition.path)
        encoding = self.encoding or declared_encoding(partition.path, DEFAULT_ENCODING)
        step = max(1, (64 << 20) // max(1, header.record_length))  # decode about 64 MB at a time
        with open_binary(partition.path) as f:
            for start in range(partition.start, partition.stop, step):
                stop = min(start + step, partition.stop)
                f.seek(header.header_length + start * header.record_length)
                block = f.read((stop - start) * header.record_length)
                if block:
                    yield _decode_block(block, header, encoding)


class DbfDataSource(DataSource):
    """``spark.read.format("dbf").load(path)`` over DBF files of one layout.

    Options: ``encoding`` (default: the declared one) and ``recordsPerPartition``
    (default 500,000).  Column names are lower-cased.
    """

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def _files(self):
        path = self.options.get("path")
        if not path:
            raise ValueError("a DBF path is required")
        files = list_paths(path, ".dbf")
        headers = [read_header(p) for p in files]
        first = dbf_schema(headers[0])
        for p, h in zip(files, headers):
            if dbf_schema(h) != first:
                raise ValueError(f"{p}: fields differ from {files[0]}")
        return files, headers

    def schema(self):
        files, headers = self._files()
        return dbf_schema(headers[0])

    def reader(self, schema):
        files, headers = self._files()
        return DbfReader(
            files, headers,
            int(self.options.get("recordsPerPartition", DEFAULT_RECORDS_PER_PARTITION)),
            self.options.get("encoding"),
        )


def read_dbf(spark: SparkSession, path: str, encoding: str | None = None,
             records_per_partition: int = DEFAULT_RECORDS_PER_PARTITION) -> DataFrame:
    """DBF files at ``path`` as a DataFrame, one task per record range."""
    spark.dataSource.register(DbfDataSource)
    options = {"recordsPerPartition": str(int(records_per_partition))} | ({"encoding": encoding} if encoding else {})
    return spark.read.format(FORMAT_NAME).options(**options).load(path)
