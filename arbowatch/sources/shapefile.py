"""Municipality outlines delivered as polygon shapefiles, as a Spark data source.

A shapefile is three files with one stem: ``.shp`` (shapes), ``.shx`` (the
byte offset of every shape) and ``.dbf`` (one attribute record per shape).
The index gives each shape's position without reading the shapes, so a
file is split into record ranges and each range is decoded by its own task,
attributes and shapes together.  The output has the attribute columns (see
``arbowatch.sources.dbf``) and ``geometry``: the shape as well-known binary
(little endian, longitude/latitude as stored), null for a null shape.

Rings follow the shapefile rule: a clockwise ring is an exterior, a
counter-clockwise ring a hole, which belongs to the exterior containing it.
Exterior rings are written counter-clockwise and holes as stored; one
exterior gives a Polygon, several a MultiPolygon.  Z and M values are
dropped.  Names are in the code page that a ``.cpg`` file of the set declares,
else latin-1.  Paths may lie on shared storage.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, StructField, StructType

from arbowatch.sources.dbf import DEFAULT_ENCODING, _decode_block, dbf_schema, read_header
from arbowatch.sources.storage import beside, declared_encoding, file_size, list_paths, open_binary

FORMAT_NAME = "shapefile"
DEFAULT_RECORDS_PER_PARTITION = 50_000
FILE_HEADER = 100
NULL_SHAPE = 0
POLYGON_TYPES = (5, 15, 25)  # Polygon, PolygonZ, PolygonM
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6


def _signed_area(ring) -> float:
    n = len(ring) // 2
    return sum(ring[2 * i] * ring[2 * i + 3] - ring[2 * i + 2] * ring[2 * i + 1] for i in range(n - 1)) / 2.0


def _reversed_ring(ring) -> tuple:
    n = len(ring) // 2
    return tuple(v for i in range(n - 1, -1, -1) for v in (ring[2 * i], ring[2 * i + 1]))


def _contains(ring, x: float, y: float) -> bool:
    """Even-odd test of the point (x, y) against a closed ring."""
    inside, n = False, len(ring) // 2
    for i in range(n - 1):
        x1, y1, x2, y2 = ring[2 * i], ring[2 * i + 1], ring[2 * i + 2], ring[2 * i + 3]
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _wkb_polygon(rings) -> bytes:
    out = bytearray(struct.pack("<BII", 1, WKB_POLYGON, len(rings)))
    for ring in rings:
        out += struct.pack(f"<I{len(ring)}d", len(ring) // 2, *ring)
    return bytes(out)


def polygon_wkb(content: bytes) -> bytes | None:
    """Well-known binary of one shape record's content (after the record header)."""
    shape_type = struct.unpack_from("<i", content, 0)[0]
    if shape_type == NULL_SHAPE:
        return None
    if shape_type not in POLYGON_TYPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    parts_count, points_count = struct.unpack_from("<2i", content, 36)
    parts = struct.unpack_from(f"<{parts_count}i", content, 44)
    coords = struct.unpack_from(f"<{2 * points_count}d", content, 44 + 4 * parts_count)
    bounds = list(parts) + [points_count]
    rings = [coords[2 * a:2 * b] for a, b in zip(bounds, bounds[1:]) if b > a]
    exteriors = [r for r in rings if _signed_area(r) <= 0]
    holes = [r for r in rings if _signed_area(r) > 0]
    if not exteriors:  # orientation not followed: every ring is an exterior
        exteriors, holes = holes, []
    polygons = [[_reversed_ring(r)] for r in exteriors]
    for hole in holes:
        owner = next((p for p, r in zip(polygons, exteriors) if _contains(r, hole[0], hole[1])), polygons[0])
        owner.append(hole)
    if len(polygons) == 1:
        return _wkb_polygon(polygons[0])
    return struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(polygons)) + b"".join(_wkb_polygon(p) for p in polygons)


def _sibling(shp: str, ext: str) -> str:
    found = beside(shp, ext)
    if found is None:
        raise FileNotFoundError(f"no {ext} file beside {shp}")
    return found


def shape_count(shp: str) -> int:
    return (file_size(_sibling(shp, ".shx")) - FILE_HEADER) // 8


class ShapeRange(InputPartition):
    """Shapes ``start`` to ``stop`` (exclusive) of one shapefile."""

    def __init__(self, path: str, start: int, stop: int):
        super().__init__((path, start, stop))
        self.path, self.start, self.stop = path, start, stop


class ShapefileReader(DataSourceReader):
    def __init__(self, files: list[str], records_per_partition: int, encoding: str | None):
        self.files, self.records_per_partition, self.encoding = files, records_per_partition, encoding

    def partitions(self):
        parts = []
        for path in self.files:
            n = shape_count(path)
            parts += [ShapeRange(path, s, min(s + self.records_per_partition, n))
                      for s in range(0, n, self.records_per_partition)]
        return parts or [ShapeRange(self.files[0], 0, 0)]

    def read(self, partition: ShapeRange):
        import pyarrow as pa

        if partition.stop <= partition.start:
            return
        count = partition.stop - partition.start
        with open_binary(_sibling(partition.path, ".shx")) as f:
            f.seek(FILE_HEADER + 8 * partition.start)
            index = struct.unpack(f">{2 * count}i", f.read(8 * count))
        shapes = []
        with open_binary(partition.path) as f:
            for i in range(count):
                offset, length = index[2 * i] * 2, index[2 * i + 1] * 2
                f.seek(offset + 8)
                shapes.append(polygon_wkb(f.read(length)))
        dbf = _sibling(partition.path, ".dbf")
        header = read_header(dbf)
        with open_binary(dbf) as f:
            f.seek(header.header_length + partition.start * header.record_length)
            block = f.read(count * header.record_length)
        encoding = self.encoding or declared_encoding(partition.path, DEFAULT_ENCODING)
        attributes = _decode_block(block, header, encoding, skip_deleted=False)
        yield attributes.append_column("geometry", pa.array(shapes, type=pa.binary()))


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(path)`` over polygon shapefiles of one layout.

    Options: ``encoding`` of the attributes (default: the declared one) and
    ``recordsPerPartition`` (default 50,000 shapes).
    """

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        first = list_paths(self.options["path"], ".shp")[0]
        attributes = dbf_schema(read_header(_sibling(first, ".dbf")))
        return StructType(attributes.fields + [StructField("geometry", BinaryType(), True)])

    def reader(self, schema):
        return ShapefileReader(
            list_paths(self.options["path"], ".shp"),
            int(self.options.get("recordsPerPartition", DEFAULT_RECORDS_PER_PARTITION)),
            self.options.get("encoding"),
        )


def read_shapefile(spark: SparkSession, path: str, encoding: str | None = None,
                   records_per_partition: int = DEFAULT_RECORDS_PER_PARTITION) -> DataFrame:
    """Polygon shapefiles at ``path`` (a ``.shp`` file, folder or glob) with attributes and WKB geometry."""
    spark.dataSource.register(ShapefileDataSource)
    options = {"recordsPerPartition": str(int(records_per_partition))} | ({"encoding": encoding} if encoding else {})
    return spark.read.format(FORMAT_NAME).options(**options).load(path)
