"""Area outlines from shapefiles, the format in which they are published.

A shapefile is a group of files with one name: ``.shp`` holds the outlines, ``.shx`` where each of them begins,
``.dbf`` their attributes in records of fixed width, and ``.prj`` the coordinate system.  The index lets every task read
its own stretch of records from all of them.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Ship this module's code with the source, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Polygons, and polygons with heights or measures, which come after the plane coordinates.
POLYGONS = (5, 15, 25)
HEADER = 100
RECORDS_PER_TASK = 4096
Ring = np.ndarray


def read_range(path: str, start: int, length: int | None = None) -> bytes:
    """Bytes of a file on any file system that Arrow knows; to its end without a length."""
    system, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    with system.open_input_file(inner) as file:
        file.seek(start)
        return file.read(length)


def signed_area(ring: Ring) -> float:
    """Plane area inside a closed ring; negative if it runs clockwise, as outer rings do in this format."""
    x, y = (ring - ring[0]).T
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1])) / 2


def contains(ring: Ring, point: np.ndarray) -> bool:
    """Whether a point lies inside a closed ring."""
    (x1, y1), (x2, y2) = ring[:-1].T, ring[1:].T
    crossed = (y1 > point[1]) != (y2 > point[1])
    at = x1[crossed] + (point[1] - y1[crossed]) * (x2[crossed] - x1[crossed]) / (y2[crossed] - y1[crossed])
    return bool(np.count_nonzero(at > point[0]) % 2)


def polygons_of(rings: list[Ring]) -> list[list[Ring]]:
    """Outer rings, each followed by its holes: a hole belongs to the smallest outer ring around it."""
    areas = [signed_area(r) for r in rings]
    outer = [i for i, a in enumerate(areas) if a <= 0] or [max(range(len(rings)), key=lambda i: areas[i])]
    made = {i: [rings[i]] for i in outer}
    for i in (i for i in range(len(rings)) if i not in made):
        # A hole may touch its outer ring in single points, so most of its points decide.
        around = [o for o in outer if 2 * sum(contains(rings[o], p) for p in rings[i][:-1]) > len(rings[i]) - 1]
        made[min(around or outer, key=lambda o: abs(areas[o]))].append(rings[i])
    return list(made.values())


def to_wkb(polygons: list[list[Ring]]) -> bytes:
    """A polygon, or a multipolygon of several, as little-endian WKB."""
    one = lambda rings: struct.pack("<BII", 1, 3, len(rings)) + b"".join(struct.pack("<I", len(r)) + r.astype("<f8").tobytes() for r in rings)
    return one(polygons[0]) if len(polygons) == 1 else struct.pack("<BII", 1, 6, len(polygons)) + b"".join(map(one, polygons))


def outline(content: bytes) -> tuple[int, int, float, bytes] | None:
    """Rings, points, plane area (holes subtracted) and WKB of a polygon record; None for an empty one."""
    kind = struct.unpack_from("<i", content)[0]
    if kind == 0:
        return None
    if kind not in POLYGONS:
        raise ValueError(f"only polygons can be read, not shapes of type {kind}")
    parts, points = struct.unpack_from("<ii", content, 36)
    starts = np.frombuffer(content, "<i4", parts, 44)
    places = np.frombuffer(content, "<f8", 2 * points, 44 + 4 * parts).reshape(-1, 2)
    rings = [r for r in np.split(places, starts[1:]) if len(r)]
    polygons = polygons_of(rings)
    area = sum(abs(signed_area(p[0])) - sum(abs(signed_area(hole)) for hole in p[1:]) for p in polygons)
    return len(rings), points, area, to_wkb(polygons)


class Stretch(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str):
        self.base = path.removesuffix(".shp")
        head = read_range(f"{self.base}.dbf", 0, 32)
        self.count, self.start, self.width = struct.unpack_from("<IHH", head, 4)
        fields, at = read_range(f"{self.base}.dbf", 32, self.start - 33), 1
        self.fields = {}
        for i in range(0, len(fields) // 32 * 32, 32):
            name, size = fields[i : i + 11].partition(b"\0")[0].decode(), fields[i + 16]
            self.fields[name] = slice(at, at + size)
            at += size

    def partitions(self) -> list[Stretch]:
        return [Stretch(i, min(i + RECORDS_PER_TASK, self.count)) for i in range(0, self.count, RECORDS_PER_TASK)]

    def read(self, stretch: Stretch) -> Iterator[tuple]:
        n = stretch.last - stretch.first
        index = np.frombuffer(read_range(f"{self.base}.shx", HEADER + 8 * stretch.first, 8 * n), ">i4").reshape(-1, 2).astype(np.int64) * 2
        start = int(index[:, 0].min())
        shapes = read_range(f"{self.base}.shp", start, int((index[:, 0] + 8 + index[:, 1]).max()) - start)
        rows = read_range(f"{self.base}.dbf", self.start + stretch.first * self.width, n * self.width)
        for i, (at, size) in enumerate((index - [start, 0]).tolist()):
            row = rows[i * self.width : (i + 1) * self.width]
            if row[:1] != b"*":  # a deleted record
                values = {name: row[place].rstrip(b" \0").decode("utf-8", "ignore") for name, place in self.fields.items()}
                yield ({k: v for k, v in values.items() if v}, *(outline(shapes[at + 8 : at + 8 + size]) or (None,) * 4))


class Shapefile(DataSource):
    """``spark.read.format("shapefile").load(path)``: attributes as text, measures and WKB of each outline."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        return "attributes map<string, string>, rings int, points int, area double, geometry binary"

    def reader(self, schema) -> ShapefileReader:
        return ShapefileReader(self.options["path"])


def read_outlines(spark: SparkSession, path: str) -> DataFrame:
    """The outlines of the shapefile at ``path`` with its coordinate system as metadata of ``geometry``."""
    spark.dataSource.register(Shapefile)
    crs = read_range(path.removesuffix(".shp") + ".prj", 0).decode().strip()
    table = spark.read.format("shapefile").load(path)
    return table.withColumn("geometry", F.col("geometry").alias("geometry", metadata={"encoding": "WKB", "crs": crs}))
