"""Albers equal-area conic projection on one ellipsoid, as SQL column
expressions (Snyder, Map Projections: A Working Manual, 1987, ch. 14).

`reproject_rings_sql` maps every vertex of a rings column from one Albers
system to another through geographic coordinates, with `transform` over the
nested arrays, so a layer is reprojected row by row without exploding its
vertices.  The inverse uses the authalic-latitude series followed by one
Newton step, which is accurate to well below a millimetre.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# GRS80 ellipsoid: semi-major axis (m) and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101


@dataclass(frozen=True)
class Albers:
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    a: float = GRS80_A
    inv_f: float = GRS80_INV_F

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    def _q(self, phi: float) -> float:
        e, e2, s = self.e, self.e2, math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    @property
    def constants(self) -> dict[str, float]:
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1) if self.lat1 != self.lat2 else math.sin(p1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        qp = self._q(math.pi / 2)
        return {"n": n, "C": c, "rho0": rho0, "qp": qp, "lam0": math.radians(self.lon0)}


# Conterminous United States Albers (EPSG:5070), the raster's system.
CONUS_ALBERS = Albers(29.5, 45.5, 23.0, -96.0)
# California Albers (EPSG:3310).
CALIFORNIA_ALBERS = Albers(34.0, 40.5, 0.0, -120.0, 0.0, -4000000.0)


def _let(value: str, name: str, body: str) -> str:
    """Bind `value` to `name` inside `body` (evaluated once)."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _q_sql(p: Albers, phi: str) -> str:
    e, e2 = repr(p.e), repr(p.e2)
    s = f"sin({phi})"
    return f"((1 - {e2}) * ({s} / (1 - {e2} * {s} * {s}) - (1 / (2 * {e})) * ln((1 - {e} * {s}) / (1 + {e} * {s}))))"


def inverse_sql(p: Albers, pt: str) -> str:
    """SQL struct<phi, lam> (radians) of projected point `pt` (struct x, y)."""
    k = p.constants
    n, c, rho0, qp, lam0 = (repr(k[v]) for v in ("n", "C", "rho0", "qp", "lam0"))
    a, e, e2 = repr(p.a), repr(p.e), repr(p.e2)
    fe, fn = repr(p.false_easting), repr(p.false_northing)
    xx = f"({pt}.x - {fe})"
    dy = f"({rho0} - ({pt}.y - {fn}))"
    rho2 = f"({xx} * {xx} + {dy} * {dy})"
    theta = f"atan2({xx}, {dy})"
    q = f"(({c} - {rho2} * {n} * {n} / ({a} * {a})) / {n})"
    e4, e6 = p.e2 ** 2, p.e2 ** 3
    c2 = repr(p.e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040)
    c4 = repr(23 * e4 / 360 + 251 * e6 / 3780)
    c6 = repr(761 * e6 / 45360)
    series = f"(b + {c2} * sin(2 * b) + {c4} * sin(4 * b) + {c6} * sin(6 * b))"
    s = "sin(f)"
    newton = (
        f"(f + power(1 - {e2} * {s} * {s}, 2) / (2 * cos(f)) * "
        f"(g.q / (1 - {e2}) - {s} / (1 - {e2} * {s} * {s}) + (1 / (2 * {e})) * ln((1 - {e} * {s}) / (1 + {e} * {s}))))"
    )
    phi = _let(f"asin(greatest(-1D, least(1D, g.q / {qp})))", "b", series)
    phi = _let(phi, "f", newton)
    body = f"named_struct('phi', {phi}, 'lam', {lam0} + g.theta / {n})"
    return _let(f"named_struct('q', {q}, 'theta', {theta})", "g", body)


def forward_sql(p: Albers, geo: str) -> str:
    """SQL struct<x, y> of geographic point `geo` (struct phi, lam)."""
    k = p.constants
    n, c, rho0, lam0 = (repr(k[v]) for v in ("n", "C", "rho0", "lam0"))
    a = repr(p.a)
    fe, fn = repr(p.false_easting), repr(p.false_northing)
    rho = f"({a} * sqrt({c} - {n} * {_q_sql(p, geo + '.phi')}) / {n})"
    theta = f"({n} * ({geo}.lam - {lam0}))"
    return _let(
        f"named_struct('rho', {rho}, 'theta', {theta})", "h",
        f"named_struct('x', h.rho * sin(h.theta) + {fe}, 'y', {rho0} - h.rho * cos(h.theta) + {fn})",
    )


def reproject_point_sql(src: Albers, dst: Albers, pt: str) -> str:
    return _let(inverse_sql(src, pt), "geo", forward_sql(dst, "geo"))


def reproject_rings_sql(src: Albers, dst: Albers, rings: str = "rings") -> str:
    """SQL mapping every vertex of `rings` from `src` to `dst`."""
    return f"transform({rings}, r -> transform(r, p -> {reproject_point_sql(src, dst, 'p')}))"
