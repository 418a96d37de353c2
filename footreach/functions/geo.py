"""Projection and distance as native Column expressions (no Python in the executors).

The working plane is an Albers equal-area conic on the WGS84 ellipsoid,
computed with the ellipsoidal formulas of Snyder, *Map Projections: A Working
Manual* (1987), chapter 14. Its constants are derived once on the driver from
the parameters and then inlined as literals, so the per-row work is a handful
of trigonometric calls inside whole-stage codegen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle lengths, in metres.
EARTH_RADIUS_M = 6371008.8


@dataclass(frozen=True)
class AlbersParams:
    """Albers equal-area conic parameters. The defaults suit Russia."""

    lat1: float = 52.0
    lat2: float = 64.0
    lat0: float = 0.0
    lon0: float = 105.0
    false_easting: float = 18_500_000.0
    false_northing: float = 0.0
    a: float = 6_378_137.0
    inv_f: float = 298.257223563

    @cached_property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return f * (2.0 - f)

    @cached_property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _q(self, phi: float) -> float:
        e, e2, s = self.e, self.e2, math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    @cached_property
    def n(self) -> float:
        p1, p2 = math.radians(self.lat1), math.radians(self.lat2)
        m1, m2 = self._m(p1), self._m(p2)
        if abs(p1 - p2) < 1e-12:
            return math.sin(p1)
        return (m1 * m1 - m2 * m2) / (self._q(p2) - self._q(p1))

    @cached_property
    def c(self) -> float:
        m1 = self._m(math.radians(self.lat1))
        return m1 * m1 + self.n * self._q(math.radians(self.lat1))

    @cached_property
    def rho0(self) -> float:
        return self.a * math.sqrt(self.c - self.n * self._q(math.radians(self.lat0))) / self.n

    @cached_property
    def q_pole(self) -> float:
        e, e2 = self.e, self.e2
        return 1 - ((1 - e2) / (2 * e)) * math.log((1 - e) / (1 + e))


DEFAULT_ALBERS = AlbersParams()


def wrap_lon(delta_deg: Column) -> Column:
    """Bring a longitude difference into [-180, 180)."""
    return F.pmod(delta_deg + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def albers_xy(lon: Column, lat: Column, p: AlbersParams = DEFAULT_ALBERS) -> tuple[Column, Column]:
    """Forward projection: (lon, lat) in degrees to (x, y) in metres."""
    e, e2 = p.e, p.e2
    s = F.sin(F.radians(lat))
    q = F.lit(1 - e2) * (
        s / (F.lit(1.0) - F.lit(e2) * s * s)
        - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
    )
    rho = F.lit(p.a / p.n) * F.sqrt(F.lit(p.c) - F.lit(p.n) * q)
    theta = F.lit(p.n) * F.radians(wrap_lon(lon - F.lit(p.lon0)))
    x = F.lit(p.false_easting) + rho * F.sin(theta)
    y = F.lit(p.false_northing + p.rho0) - rho * F.cos(theta)
    return x, y


def albers_lonlat(x: Column, y: Column, p: AlbersParams = DEFAULT_ALBERS) -> tuple[Column, Column]:
    """Inverse projection: (x, y) in metres to (lon, lat) in degrees.

    Latitude comes from the authalic latitude by Snyder's series (3-18), taken one
    term further.
    """
    e2 = p.e2
    dx = x - F.lit(p.false_easting)
    dy = F.lit(p.rho0) - (y - F.lit(p.false_northing))
    rho = F.sqrt(dx * dx + dy * dy)
    side = F.signum(F.lit(p.n))
    theta = F.atan2(side * dx, side * dy)
    q = (F.lit(p.c) - rho * rho * F.lit(p.n * p.n / (p.a * p.a))) / F.lit(p.n)
    ratio = F.least(F.greatest(q / F.lit(p.q_pole), F.lit(-1.0)), F.lit(1.0))
    beta = F.asin(ratio)
    c2 = e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040 + 120389 * e2**4 / 1814400
    c4 = 23 * e2**2 / 360 + 251 * e2**3 / 3780 + 102287 * e2**4 / 1814400
    c6 = 761 * e2**3 / 45360 + 47561 * e2**4 / 1814400
    c8 = 6059 * e2**4 / 1209600
    phi = beta
    for times, share in ((2.0, c2), (4.0, c4), (6.0, c6), (8.0, c8)):
        phi = phi + F.lit(share) * F.sin(F.lit(times) * beta)
    lon = wrap_lon(F.lit(p.lon0) + F.degrees(theta / F.lit(p.n)))
    return lon, F.degrees(phi)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def round_half_away(v: Column, digits: int = 5) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as coordinates are sent to a router.

    Works on the decimal value, so 0.000015 becomes 0.00002 and not 0.00001 as
    binary floating point would give.
    """
    return F.round(v.cast("decimal(38,18)"), digits).cast("double")


def valid_point(lon: Column, lat: Column) -> Column:
    """True when the point can be used: both set, not NaN, in range, and not (0, 0)."""
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
        & ~((lon == 0.0) & (lat == 0.0))
    )


def invalid_point_reason(lon: Column, lat: Column) -> Column:
    """Why a point cannot be used, or null when it can."""
    return (
        F.when(lon.isNull() | lat.isNull(), F.lit("null_coordinate"))
        .when(F.isnan(lon) | F.isnan(lat), F.lit("nan_coordinate"))
        .when(~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0), F.lit("out_of_range"))
        .when((lon == 0.0) & (lat == 0.0), F.lit("null_island"))
    )


def circle_ring(x: Column, y: Column, dist: float, resolution: int = 16) -> Column:
    """Closed counter-clockwise ring of ``4 * resolution`` vertices at ``dist`` round (x, y).

    Vertex k sits at angle ``k * 90 / resolution`` degrees; the first vertex is
    repeated at the end to close the ring.
    """
    n = 4 * resolution
    step = 2 * math.pi / n
    ks = F.sequence(F.lit(0), F.lit(n))
    return F.transform(
        ks,
        lambda k: F.struct(
            (x + F.lit(dist) * F.cos(F.when(k == n, 0).otherwise(k) * F.lit(step))).alias("x"),
            (y + F.lit(dist) * F.sin(F.when(k == n, 0).otherwise(k) * F.lit(step))).alias("y"),
        ),
    )


def with_albers(df, lon: str = "lon", lat: str = "lat", p: AlbersParams = DEFAULT_ALBERS, x: str = "x", y: str = "y"):
    """Add plane coordinates ``x``, ``y`` to a frame with ``lon``/``lat``."""
    cx, cy = albers_xy(F.col(lon), F.col(lat), p)
    return df.withColumns({x: cx, y: cy})


def normalize_crs(df, crs: str | None = None, p: AlbersParams = DEFAULT_ALBERS):
    """Bring a point table into the working coordinates: ``lon``/``lat`` (WGS84) and plane ``x``/``y``.

    ``crs`` None, ``"EPSG:4326"`` or ``"WGS84"``: ``lon``/``lat`` are given
    (a missing CRS means WGS84) and ``x``/``y`` are added by the Albers
    projection. ``"albers"``: ``x``/``y`` are given in that plane and
    ``lon``/``lat`` are added by the inverse. ``"planar"``: ``x``/``y`` are
    metres on a local plane, kept as they are, with null ``lon``/``lat``.
    Any other CRS is refused rather than guessed.
    """
    key = (crs or "EPSG:4326").strip().upper()
    if key in ("EPSG:4326", "WGS84", "WGS 84", "OGC:CRS84"):
        return with_albers(df, p=p)
    if key == "ALBERS":
        lon, lat = albers_lonlat(F.col("x"), F.col("y"), p)
        return df.withColumns({"lon": lon, "lat": lat})
    if key == "PLANAR":
        return df.withColumns({"lon": F.lit(None).cast("double"), "lat": F.lit(None).cast("double")})
    raise ValueError(f"unsupported coordinate reference system {crs!r}")
