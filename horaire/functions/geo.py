"""Map projections as native column expressions.

French Lambert conformal conic zones (IGN's published constants) and the
NTF <-> WGS84 datum change, written as closed-form math on columns so that a
whole table is reprojected in one stage without Python. Iterative latitude
solutions are replaced by the conformal-latitude series (Snyder 1987, eq. 3-5)
and the geocentric return trip by Bowring's formula. Intermediate values are
bound once with ``_let`` so the expression tree stays linear in the number of
steps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaire.functions.bind import let as _let


@dataclass(frozen=True)
class Ellipsoid:
    a: float
    e: float


@dataclass(frozen=True)
class LambertZone:
    n: float
    c: float
    xs: float
    ys: float
    lon0_deg: float
    ellipsoid: Ellipsoid
    ntf: bool  # True when the zone is on the NTF datum and needs the WGS84 shift


# Ellipsoids: Clarke 1880 (IGN) for NTF, and GRS80/WGS84 (same a and e to the digits used here).
CLARKE_1880_IGN = Ellipsoid(a=6378249.2, e=0.08248325676)
WGS84 = Ellipsoid(a=6378137.0, e=0.08181919106)

# Paris meridian east of Greenwich in degrees, the origin of the NTF zones.
PARIS_MERIDIAN_DEG = 2.337229167

# Zone constants n, C, Xs, Ys of IGN's Lambert zones I, II, III, IV, II extended and 93.
LAMBERT_I = LambertZone(0.7604059656, 11603796.98, 600000.0, 5657616.674, PARIS_MERIDIAN_DEG, CLARKE_1880_IGN, True)
LAMBERT_II = LambertZone(0.7289686274, 11745793.39, 600000.0, 6199695.768, PARIS_MERIDIAN_DEG, CLARKE_1880_IGN, True)
LAMBERT_III = LambertZone(0.6959127966, 11947992.52, 600000.0, 6791905.085, PARIS_MERIDIAN_DEG, CLARKE_1880_IGN, True)
LAMBERT_IV = LambertZone(0.6712679322, 12136281.99, 234.358, 7239161.542, PARIS_MERIDIAN_DEG, CLARKE_1880_IGN, True)
LAMBERT_II_EXTENDED = LambertZone(0.7289686274, 11745793.39, 600000.0, 8199695.768, PARIS_MERIDIAN_DEG, CLARKE_1880_IGN, True)
LAMBERT_93 = LambertZone(0.7256077650, 11754255.426, 700000.0, 12655612.050, 3.0, WGS84, False)

ZONES = {
    "I": LAMBERT_I,
    "II": LAMBERT_II,
    "III": LAMBERT_III,
    "IV": LAMBERT_IV,
    "II_EXTENDED": LAMBERT_II_EXTENDED,
    "93": LAMBERT_93,
}

# Geocentric translation from NTF to WGS84 in metres (X, Y, Z).
NTF_TO_WGS84 = (-168.0, -60.0, 320.0)


def _conformal_series(chi: Column, e: float) -> Column:
    """Geodetic latitude from conformal latitude (Snyder 1987, eq. 3-5), error about e^10."""
    e2, e4, e6, e8 = e**2, e**4, e**6, e**8
    k2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    k4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    k6 = 7 * e6 / 120 + 81 * e8 / 1120
    k8 = 4279 * e8 / 161280
    return (
        chi
        + F.lit(k2) * F.sin(2 * chi)
        + F.lit(k4) * F.sin(4 * chi)
        + F.lit(k6) * F.sin(6 * chi)
        + F.lit(k8) * F.sin(8 * chi)
    )


def _inverse(zone: LambertZone, xy: Column) -> Column:
    """struct(x, y) in Lambert metres -> struct(phi, lam) radians on the zone's ellipsoid."""
    e = zone.ellipsoid.e

    def polar(v):
        dx = v["x"] - F.lit(zone.xs)
        dy = v["y"] - F.lit(zone.ys)
        return F.struct(F.hypot(dx, dy).alias("r"), F.atan2(dx, -dy).alias("gamma"))

    def geographic(v):
        iso = -F.log(v["r"] / F.lit(zone.c)) / F.lit(zone.n)
        return F.struct(
            _let(2 * F.atan(F.exp(iso)) - F.lit(math.pi / 2), lambda chi: _conformal_series(chi, e)).alias("phi"),
            (F.lit(math.radians(zone.lon0_deg)) + v["gamma"] / F.lit(zone.n)).alias("lam"),
        )

    return _let(_let(xy, polar), geographic)


def _forward(zone: LambertZone, pl: Column) -> Column:
    """struct(phi, lam) radians on the zone's ellipsoid -> struct(x, y) Lambert metres."""
    e = zone.ellipsoid.e

    def polar(v):
        es = F.lit(e) * F.sin(v["phi"])
        iso = F.log(F.tan(F.lit(math.pi / 4) + v["phi"] / 2)) + F.lit(e / 2) * F.log((1 - es) / (1 + es))
        return F.struct(
            (F.lit(zone.c) * F.exp(F.lit(-zone.n) * iso)).alias("r"),
            (F.lit(zone.n) * (v["lam"] - F.lit(math.radians(zone.lon0_deg)))).alias("gamma"),
        )

    def planar(v):
        return F.struct(
            (F.lit(zone.xs) + v["r"] * F.sin(v["gamma"])).alias("x"),
            (F.lit(zone.ys) - v["r"] * F.cos(v["gamma"])).alias("y"),
        )

    return _let(_let(pl, polar), planar)


def _datum_shift(pl: Column, src: Ellipsoid, dst: Ellipsoid, shift: tuple[float, float, float]) -> Column:
    """Geographic radians at height 0 on ``src`` -> translated geocentric -> geographic on ``dst``.

    The return trip uses Bowring's (1976) closed form.
    """
    a, e = src.a, src.e
    a2, e2 = dst.a, dst.e
    b2 = a2 * math.sqrt(1 - e2 * e2)
    ep2 = (a2 * a2 - b2 * b2) / (b2 * b2)

    def trig(v):
        return F.struct(
            F.sin(v["phi"]).alias("sp"), F.cos(v["phi"]).alias("cp"),
            F.sin(v["lam"]).alias("sl"), F.cos(v["lam"]).alias("cl"),
        )

    def geocentric(v):
        n = F.lit(a) / F.sqrt(1 - F.lit(e * e) * v["sp"] * v["sp"])
        return _let(n, lambda nn: F.struct(
            (nn * v["cp"] * v["cl"] + F.lit(shift[0])).alias("X"),
            (nn * v["cp"] * v["sl"] + F.lit(shift[1])).alias("Y"),
            (nn * F.lit(1 - e * e) * v["sp"] + F.lit(shift[2])).alias("Z"),
        ))

    def aux(v):
        p = F.hypot(v["X"], v["Y"])
        return _let(p, lambda pp: F.struct(
            v["X"].alias("X"), v["Y"].alias("Y"), v["Z"].alias("Z"), pp.alias("p"),
            F.atan2(v["Z"] * a2, pp * b2).alias("th"),
        ))

    def geographic(v):
        return F.struct(
            F.atan2(
                v["Z"] + F.lit(ep2 * b2) * F.pow(F.sin(v["th"]), 3),
                v["p"] - F.lit(e2 * e2 * a2) * F.pow(F.cos(v["th"]), 3),
            ).alias("phi"),
            F.atan2(v["Y"], v["X"]).alias("lam"),
        )

    return _let(_let(_let(_let(pl, trig), geocentric), aux), geographic)


def lambert_to_wgs84(
    df: DataFrame, x: str, y: str, zone: LambertZone = LAMBERT_II_EXTENDED, unit: str = "deg",
    lat: str = "lat", lon: str = "lon",
) -> DataFrame:
    """Add WGS84 ``lat``/``lon`` for Lambert metres in columns ``x`` (easting), ``y`` (northing).

    NTF zones go through geocentric coordinates on Clarke 1880 at height 0,
    shifted onto WGS84; Lambert-93 is already on the WGS84 ellipsoid. Rows with
    a NULL coordinate get NULL results.
    """
    xy = F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    pl = _inverse(zone, xy)
    if zone.ntf:
        pl = _datum_shift(pl, zone.ellipsoid, WGS84, NTF_TO_WGS84)
    to_unit = F.degrees if unit == "deg" else (lambda c: c)
    ok = F.col(x).isNotNull() & F.col(y).isNotNull()
    out = df.withColumn("_pl", F.when(ok, pl))
    return out.withColumns({lat: to_unit(F.col("_pl.phi")), lon: to_unit(F.col("_pl.lam"))}).drop("_pl")


def lambert93_to_wgs84(df: DataFrame, x: str, y: str, unit: str = "deg", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Lambert-93 metres to WGS84 latitude and longitude (no datum shift)."""
    return lambert_to_wgs84(df, x, y, LAMBERT_93, unit, lat, lon)


def wgs84_to_lambert(
    df: DataFrame, lat: str, lon: str, zone: LambertZone = LAMBERT_II_EXTENDED, unit: str = "deg",
    x: str = "x", y: str = "y",
) -> DataFrame:
    """Add Lambert metres ``x``/``y`` for WGS84 ``lat``/``lon``: the true inverse of :func:`lambert_to_wgs84`."""
    to_rad = F.radians if unit == "deg" else (lambda c: c)
    pl = F.struct(to_rad(F.col(lat).cast("double")).alias("phi"), to_rad(F.col(lon).cast("double")).alias("lam"))
    if zone.ntf:
        pl = _datum_shift(pl, WGS84, zone.ellipsoid, tuple(-v for v in NTF_TO_WGS84))
    ok = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    out = df.withColumn("_xy", F.when(ok, _forward(zone, pl)))
    return out.withColumns({x: F.col("_xy.x"), y: F.col("_xy.y")}).drop("_xy")


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = 6371008.8) -> Column:
    """Great-circle distance in metres between two points given in degrees; NULL if a coordinate is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))
