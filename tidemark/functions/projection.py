"""Map projections of boundary geometries as nested ``transform`` expressions.

Supported: geographic coordinates (EPSG:4269 NAD83 and EPSG:4326 WGS84, treated
as equal, which is within a metre or two over North America) and Lambert
conformal conic with two standard parallels on the GRS80 ellipsoid, such as
Statistics Canada's Lambert (EPSG:3347).  The inverse projection's latitude
iteration runs as an ``aggregate`` over a fixed number of steps, inside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

GRS80_A = 6378137.0
GRS80_E = 0.0818191910428158


@dataclass(frozen=True)
class LambertConic:
    lat_1: float
    lat_2: float
    lat_0: float
    lon_0: float
    x_0: float
    y_0: float
    a: float = GRS80_A
    e: float = GRS80_E

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi):
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    @property
    def constants(self):
        p1, p2, p0 = map(math.radians, (self.lat_1, self.lat_2, self.lat_0))
        n = (math.log(self._m(p1)) - math.log(self._m(p2))) / (math.log(self._t(p1)) - math.log(self._t(p2)))
        f = self._m(p1) / (n * self._t(p1) ** n)
        rho0 = self.a * f * self._t(p0) ** n
        return n, f, rho0


# Statistics Canada Lambert, NAD83 (EPSG:3347).
STATCAN_LAMBERT = LambertConic(49.0, 77.0, 63.390675, -91.86666666666666, 6200000.0, 3000000.0)
GEOGRAPHIC = ("EPSG:4269", "EPSG:4326", "EPSG:4617")
PROJECTIONS = {"EPSG:3347": STATCAN_LAMBERT}


def _map_vertices(geom: str, x_expr: str, y_expr: str) -> str:
    return (f"transform({geom}, poly -> transform(poly, r -> transform(r, p -> "
            f"named_struct('x', {x_expr}, 'y', {y_expr}))))")


def lcc_inverse_sql(geom: str, lcc: LambertConic, iterations: int = 8) -> str:
    """Projected metres to longitude/latitude degrees."""
    n, f, rho0 = lcc.constants
    e, a = lcc.e, lcc.a
    dx = f"(p.x - {lcc.x_0!r})"
    dy = f"({rho0!r} - (p.y - {lcc.y_0!r}))"
    rho = f"(signum({n!r}) * sqrt({dx} * {dx} + {dy} * {dy}))"
    t = f"pow({rho} / ({a!r} * {f!r}), {1 / n!r})"
    theta = f"atan2(signum({n!r}) * {dx}, signum({n!r}) * {dy})"
    lon = f"degrees({theta} / {n!r}) + {lcc.lon_0!r}"
    lat = (f"degrees(aggregate(sequence(1, {iterations}), pi() / 2 - 2 * atan({t}), "
           f"(phi, i) -> pi() / 2 - 2 * atan({t} * pow((1 - {e!r} * sin(phi)) / (1 + {e!r} * sin(phi)), {e / 2!r}))))")
    return _map_vertices(geom, lon, lat)


def to_lonlat_sql(geom: str, source_crs: str) -> str:
    """Expression converting ``geom`` from ``source_crs`` to longitude/latitude."""
    crs = source_crs.upper()
    if crs in GEOGRAPHIC:
        return geom
    if crs in PROJECTIONS:
        return lcc_inverse_sql(geom, PROJECTIONS[crs])
    raise ValueError(f"unsupported source projection {source_crs}")
