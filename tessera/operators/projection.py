"""Reprojection between the British National Grid (EPSG:27700) and WGS84 (EPSG:4326).

The formulas are Ordnance Survey's published transverse Mercator projection
on the Airy 1830 ellipsoid and the seven-parameter Helmert datum shift
between OSGB36 and WGS84, as in *A Guide to Coordinate Systems in Great
Britain*.  The shift is good to a few metres, far inside 1e-4 degrees.

The same code runs on NumPy arrays (for checking) and on Spark columns.  On
Spark every intermediate value becomes its own column, so iterations never
nest expressions; Spark keeps such non-trivial columns as separate
projections instead of inlining them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.model import GRID_SRID, LONLAT_SRID

# Airy 1830 ellipsoid (OSGB36) semi-major and semi-minor axes, metres.
AIRY_A, AIRY_B = 6377563.396, 6356256.909
# GRS80 ellipsoid (WGS84) semi-major and semi-minor axes, metres.
GRS80_A, GRS80_B = 6378137.000, 6356752.314140
# National Grid: scale on the central meridian, true origin (49N, 2W), false origin (E, N).
F0 = 0.9996012717
PHI0 = math.radians(49.0)
LAM0 = math.radians(-2.0)
E0, N0 = 400000.0, -100000.0
# Helmert shift OSGB36 -> WGS84: translations (m), scale (ppm), rotations (arc seconds).
HELMERT_TO_WGS84 = (446.448, -125.157, 542.060, -20.4894, 0.1502, 0.2470, 0.8421)

# Fixed iteration counts (each converges well below a millimetre).
_LAT_ITERATIONS = 6
_GEODETIC_ITERATIONS = 4


@dataclass
class _Math:
    sin: object
    cos: object
    tan: object
    sqrt: object
    atan2: object


_NP = _Math(np.sin, np.cos, np.tan, np.sqrt, np.arctan2)
_SPARK = _Math(F.sin, F.cos, F.tan, F.sqrt, F.atan2)


class _ArrayStage:
    m = _NP

    def __call__(self, name, value):
        return value


class _ColumnStage:
    m = _SPARK

    def __init__(self, df: DataFrame, prefix: str):
        self.df = df
        self.prefix = prefix
        self.names: list[str] = []

    def __call__(self, name, value):
        col = f"{self.prefix}{name}"
        self.df = self.df.withColumn(col, value)
        self.names.append(col)
        return F.col(col)


def _meridian_arc(m, phi, a, b):
    n = (a - b) / (a + b)
    n2, n3 = n * n, n * n * n
    d, s = phi - PHI0, phi + PHI0
    return (b * F0) * (
        (1 + n + 1.25 * n2 + 1.25 * n3) * d
        - (3 * n + 3 * n2 + (21.0 / 8) * n3) * m.sin(d) * m.cos(s)
        + ((15.0 / 8) * n2 + (15.0 / 8) * n3) * m.sin(d * 2) * m.cos(s * 2)
        - (35.0 / 24) * n3 * m.sin(d * 3) * m.cos(s * 3)
    )


def _grid_to_osgb36(st, east, north):
    """National Grid easting/northing to OSGB36 latitude/longitude (radians)."""
    m = st.m
    a, b = AIRY_A, AIRY_B
    e2 = (a * a - b * b) / (a * a)
    phi = st("phi0", (north - N0) / (a * F0) + PHI0)
    for i in range(_LAT_ITERATIONS):
        arc = _meridian_arc(m, phi, a, b)
        phi = st(f"phi{i + 1}", (north - N0 - arc) / (a * F0) + phi)
    sp = st("sp", m.sin(phi))
    t = st("t", m.tan(phi))
    sec = st("sec", 1 / m.cos(phi))
    w = st("w", 1 - e2 * sp * sp)
    nu = st("nu", (a * F0) / m.sqrt(w))
    rho = st("rho", (a * F0) * (1 - e2) / (w * m.sqrt(w)))
    eta2 = st("eta2", nu / rho - 1)
    t2 = t * t
    t4 = t2 * t2
    de = st("de", east - E0)
    vii = t / (2 * rho * nu)
    viii = t / (24 * rho * nu**3) * (5 + 3 * t2 + eta2 - 9 * t2 * eta2)
    ix = t / (720 * rho * nu**5) * (61 + 90 * t2 + 45 * t4)
    x = sec / nu
    xi = sec / (6 * nu**3) * (nu / rho + 2 * t2)
    xii = sec / (120 * nu**5) * (5 + 28 * t2 + 24 * t4)
    xiia = sec / (5040 * nu**7) * (61 + 662 * t2 + 1320 * t4 + 720 * t4 * t2)
    lat = st("lat36", phi - vii * de**2 + viii * de**4 - ix * de**6)
    lon = st("lon36", LAM0 + x * de - xi * de**3 + xii * de**5 - xiia * de**7)
    return lat, lon


def _osgb36_to_grid(st, lat, lon):
    """OSGB36 latitude/longitude (radians) to National Grid easting/northing."""
    m = st.m
    a, b = AIRY_A, AIRY_B
    e2 = (a * a - b * b) / (a * a)
    sp = st("fsp", m.sin(lat))
    cp = st("fcp", m.cos(lat))
    t = st("ft", m.tan(lat))
    w = st("fw", 1 - e2 * sp * sp)
    nu = st("fnu", (a * F0) / m.sqrt(w))
    rho = st("frho", (a * F0) * (1 - e2) / (w * m.sqrt(w)))
    eta2 = st("feta2", nu / rho - 1)
    arc = st("farc", _meridian_arc(m, lat, a, b))
    t2 = t * t
    t4 = t2 * t2
    i = arc + N0
    ii = nu / 2 * sp * cp
    iii = nu / 24 * sp * cp**3 * (5 - t2 + 9 * eta2)
    iiia = nu / 720 * sp * cp**5 * (61 - 58 * t2 + t4)
    iv = nu * cp
    v = nu / 6 * cp**3 * (nu / rho - t2)
    vi = nu / 120 * cp**5 * (5 - 18 * t2 + t4 + 14 * eta2 - 58 * t2 * eta2)
    dl = st("fdl", lon - LAM0)
    north = st("fnorth", i + ii * dl**2 + iii * dl**4 + iiia * dl**6)
    east = st("feast", E0 + iv * dl + v * dl**3 + vi * dl**5)
    return east, north


def _helmert(st, lat, lon, a_from, b_from, a_to, b_to, params, tag):
    """Move latitude/longitude (radians) between datums through Cartesian coordinates."""
    m = st.m
    tx, ty, tz, s_ppm, rx_s, ry_s, rz_s = params
    e2 = (a_from**2 - b_from**2) / a_from**2
    sp = st(f"{tag}sp", m.sin(lat))
    cp = st(f"{tag}cp", m.cos(lat))
    nu = st(f"{tag}nu", a_from / m.sqrt(1 - e2 * sp * sp))
    x = st(f"{tag}x", nu * cp * m.cos(lon))
    y = st(f"{tag}y", nu * cp * m.sin(lon))
    z = st(f"{tag}z", (1 - e2) * nu * sp)
    s = s_ppm * 1e-6
    rx, ry, rz = (math.radians(r / 3600.0) for r in (rx_s, ry_s, rz_s))
    x2 = st(f"{tag}x2", tx + (1 + s) * x - rz * y + ry * z)
    y2 = st(f"{tag}y2", ty + rz * x + (1 + s) * y - rx * z)
    z2 = st(f"{tag}z2", tz - ry * x + rx * y + (1 + s) * z)
    e2t = (a_to**2 - b_to**2) / a_to**2
    p = st(f"{tag}p", m.sqrt(x2 * x2 + y2 * y2))
    phi = st(f"{tag}phi0", m.atan2(z2, p * (1 - e2t)))
    for i in range(_GEODETIC_ITERATIONS):
        spi = m.sin(phi)
        nui = a_to / m.sqrt(1 - e2t * spi * spi)
        phi = st(f"{tag}phi{i + 1}", m.atan2(z2 + e2t * nui * spi, p))
    lam = st(f"{tag}lam", m.atan2(y2, x2))
    return phi, lam


def _grid_to_wgs84(st, east, north):
    lat36, lon36 = _grid_to_osgb36(st, east, north)
    return _helmert(st, lat36, lon36, AIRY_A, AIRY_B, GRS80_A, GRS80_B, HELMERT_TO_WGS84, "h")


def _wgs84_to_grid(st, lat, lon):
    inverse = tuple(-p for p in HELMERT_TO_WGS84)
    lat36, lon36 = _helmert(st, lat, lon, GRS80_A, GRS80_B, AIRY_A, AIRY_B, inverse, "g")
    return _osgb36_to_grid(st, lat36, lon36)


def grid_to_lonlat_array(east, north):
    """NumPy: easting/northing arrays to (lon, lat) in degrees."""
    lat, lon = _grid_to_wgs84(_ArrayStage(), np.asarray(east, float), np.asarray(north, float))
    return np.degrees(lon), np.degrees(lat)


def lonlat_to_grid_array(lon, lat):
    east, north = _wgs84_to_grid(_ArrayStage(), np.radians(np.asarray(lat, float)), np.radians(np.asarray(lon, float)))
    return east, north


def grid_to_osgb36_array(east, north):
    """NumPy: easting/northing to OSGB36 (lon, lat) degrees, before any datum shift."""
    lat, lon = _grid_to_osgb36(_ArrayStage(), np.asarray(east, float), np.asarray(north, float))
    return np.degrees(lon), np.degrees(lat)


def check_srid(srid: int, expected: int) -> None:
    if srid != expected:
        raise ValueError(f"unsupported SRID {srid}; this conversion reads EPSG:{expected}")


def with_lonlat(df: DataFrame, x: str, y: str, lon_out: str = "lon", lat_out: str = "lat") -> DataFrame:
    """Add WGS84 longitude/latitude (degrees) of grid columns ``x``, ``y``; NULL stays NULL."""
    st = _ColumnStage(df, "_pj_")
    lat, lon = _grid_to_wgs84(st, F.col(x).cast("double"), F.col(y).cast("double"))
    out = st.df.withColumn(lon_out, F.degrees(lon)).withColumn(lat_out, F.degrees(lat))
    return out.drop(*st.names)


def with_grid(df: DataFrame, lon: str, lat: str, x_out: str = "x", y_out: str = "y") -> DataFrame:
    """Add grid easting/northing of WGS84 columns ``lon``, ``lat`` (degrees)."""
    st = _ColumnStage(df, "_pj_")
    east, north = _wgs84_to_grid(st, F.radians(F.col(lat)), F.radians(F.col(lon)))
    out = st.df.withColumn(x_out, east).withColumn(y_out, north)
    return out.drop(*st.names)


def reproject_vertices(df: DataFrame, geometry: str, from_srid: int, to_srid: int) -> DataFrame:
    """Move every vertex of a geometry column between EPSG:27700 and EPSG:4326.

    Vertices are exploded with their positions, converted as plain columns and
    gathered back in the same nesting and order per row.
    """
    if {from_srid, to_srid} != {GRID_SRID, LONLAT_SRID}:
        raise ValueError(f"unsupported SRID pair {from_srid} -> {to_srid}")
    keyed = df.withColumn("_row", F.monotonically_increasing_id())
    parts = keyed.select("_row", F.posexplode(geometry).alias("_p", "_poly"))
    rings = parts.select("_row", "_p", F.posexplode("_poly").alias("_r", "_ring"))
    verts = rings.select("_row", "_p", "_r", F.posexplode("_ring").alias("_v", "_pt"))
    verts = verts.select("_row", "_p", "_r", "_v", F.col("_pt.x").alias("_x"), F.col("_pt.y").alias("_y"))
    if from_srid == GRID_SRID:
        moved = with_lonlat(verts, "_x", "_y", "_nx", "_ny")
    else:
        moved = with_grid(verts, "_x", "_y", "_nx", "_ny")
    moved = moved.select("_row", "_p", "_r", "_v", F.struct(F.col("_nx").alias("x"), F.col("_ny").alias("y")).alias("_pt"))
    ring_back = moved.groupBy("_row", "_p", "_r").agg(
        F.array_sort(F.collect_list(F.struct("_v", "_pt"))).alias("_vs")
    )
    ring_back = ring_back.select("_row", "_p", "_r", F.transform("_vs", lambda s: s["_pt"]).alias("_ring"))
    poly_back = ring_back.groupBy("_row", "_p").agg(F.array_sort(F.collect_list(F.struct("_r", "_ring"))).alias("_rs"))
    poly_back = poly_back.select("_row", "_p", F.transform("_rs", lambda s: s["_ring"]).alias("_poly"))
    geom_back = poly_back.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_p", "_poly"))).alias("_ps"))
    geom_back = geom_back.select("_row", F.transform("_ps", lambda s: s["_poly"]).alias("_geom"))
    out = keyed.drop(geometry).join(geom_back, "_row", "left")
    return out.withColumnRenamed("_geom", geometry).drop("_row")
