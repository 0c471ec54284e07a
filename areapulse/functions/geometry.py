"""Well-known binary (WKB) outlines to well-known text (WKT).

Outlines are carried as WKB bytes and never computed on; the text export needs
them as WKT.  Spark has no WKB-to-WKT function, so a vectorised (Arrow batch)
pandas UDF decodes each value; coordinates are read with numpy in one call per
ring.  Handles the 2D, Z, M and ZM forms of the seven simple-feature types in
ISO and extended (SRID-flagged) WKB, in either byte order.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAMES = {1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT", 5: "MULTILINESTRING",
          6: "MULTIPOLYGON", 7: "GEOMETRYCOLLECTION"}


def _num(x: float) -> str:
    # Shortest text that reads back as the same double.
    return repr(float(x))


class _Reader:
    def __init__(self, data: bytes):
        self.data = memoryview(data)
        self.pos = 0

    def _take(self, n: int) -> memoryview:
        chunk = self.data[self.pos:self.pos + n]
        if len(chunk) < n:
            raise ValueError("truncated WKB")
        self.pos += n
        return chunk

    def geometry(self) -> str:
        little = self._take(1)[0] == 1
        order = "<" if little else ">"
        code = struct.unpack(order + "I", self._take(4))[0]
        dims = 2
        suffix = ""
        if code & 0x20000000:
            self._take(4)  # SRID of extended WKB; the coordinate system is kept as table metadata
        has_z = bool(code & 0x80000000)
        has_m = bool(code & 0x40000000)
        code &= 0x0FFFFFFF
        if code >= 1000:
            kind = code // 1000
            code %= 1000
            has_z = has_z or kind in (1, 3)
            has_m = has_m or kind in (2, 3)
        dims += int(has_z) + int(has_m)
        suffix = " ZM" if has_z and has_m else " Z" if has_z else " M" if has_m else ""
        name = _NAMES.get(code)
        if name is None:
            raise ValueError(f"unknown WKB geometry type {code}")
        body = self._body(code, order, dims)
        return f"{name}{suffix} {body}" if body != "EMPTY" else f"{name}{suffix} EMPTY"

    def _points(self, order: str, dims: int, n: int) -> str:
        raw = self._take(8 * dims * n)
        coords = np.frombuffer(raw, dtype=np.dtype(order + "f8")).reshape(n, dims)
        return ", ".join(" ".join(_num(v) for v in row) for row in coords)

    def _count(self, order: str) -> int:
        return struct.unpack(order + "I", self._take(4))[0]

    def _body(self, code: int, order: str, dims: int) -> str:
        if code == 1:
            raw = self._take(8 * dims)
            coords = np.frombuffer(raw, dtype=np.dtype(order + "f8"))
            if np.all(np.isnan(coords)):
                return "EMPTY"
            return "(" + " ".join(_num(v) for v in coords) + ")"
        if code == 2:
            n = self._count(order)
            return "EMPTY" if n == 0 else "(" + self._points(order, dims, n) + ")"
        if code == 3:
            rings = self._count(order)
            if rings == 0:
                return "EMPTY"
            parts = ["(" + self._points(order, dims, self._count(order)) + ")" for _ in range(rings)]
            return "(" + ", ".join(parts) + ")"
        n = self._count(order)
        if n == 0:
            return "EMPTY"
        members = [self.geometry() for _ in range(n)]
        if code == 7:
            return "(" + ", ".join(members) + ")"
        # Multi types list member bodies without their type names.
        return "(" + ", ".join(m.split(" ", 1)[1] if not m.split(" ", 1)[1].startswith(("Z ", "M ", "ZM "))
                               else m.split(" ", 2)[2] for m in members) + ")"


def wkb_to_wkt_value(data: bytes | None) -> str | None:
    """WKT of one WKB value (None stays None)."""
    if data is None:
        return None
    return _Reader(bytes(data)).geometry()


@F.pandas_udf(T.StringType())
def _wkb_to_wkt_udf(values: pd.Series) -> pd.Series:
    return values.map(wkb_to_wkt_value)


def wkb_to_wkt(c: Column | str) -> Column:
    """Column of WKT text for a column of WKB bytes."""
    return _wkb_to_wkt_udf(F.col(c) if isinstance(c, str) else c)
