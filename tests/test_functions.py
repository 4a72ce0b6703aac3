import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.measures import percent_label, round2
from tessera.functions.postcodes import base36_key, clean_postcode, normalise_postcode, screen_status
from tessera.operators.projection import grid_to_lonlat_array, grid_to_osgb36_array, lonlat_to_grid_array, with_lonlat
from tessera.sources.points import parse_count


def test_postcode_keys(spark):
    df = spark.createDataFrame([("AB10 1AB",), ("b1 1aa",)], "p string")
    keys = [r.k for r in df.select(base36_key(clean_postcode(F.col("p"))).alias("k")).collect()]
    assert keys == [22434632579, 18524098]


def test_screening(spark):
    rows = [
        ("ab1 2cd",), (" AB12CD\t",), ("AB1 2CD",), ("",), ("AB10",), ("GIR 0AA",), ("BT1 1AA",), (" BT1 1AA",), (None,),
    ]
    df = spark.createDataFrame(rows, "raw string")
    got = [r.s for r in df.select(screen_status(F.col("raw")).alias("s")).collect()]
    assert got == ["valid", "valid", "valid", "malformed", "malformed", "malformed", "excluded", "excluded", "missing"]


def test_normalise(spark):
    df = spark.createDataFrame([("ab12cd",), ("B1  2CD",), ("a1 2bc ",)], "p string")
    assert [r.n for r in df.select(normalise_postcode(F.col("p")).alias("n")).collect()] == ["AB1 2CD", "B1 2CD", "A1 2BC"]


def test_rounding_matches_binary_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (0.575,), (None,)], "v double")
    assert [r.r for r in df.select(round2(F.col("v")).alias("r")).collect()] == [0.12, 1.01, 0.55, 0.57, None]


def test_percent_labels(spark):
    df = spark.createDataFrame([(478,), (155,), (13,), (0,)], "n long")
    assert [r.l for r in df.select(percent_label(F.col("n"), 650).alias("l")).collect()] == ["74%", "24%", "2%", "0%"]


def test_parse_counts(spark):
    df = spark.createDataFrame([("1,200",), (" 2,031 ",), ("0",), ("",), (None,), ("n/a",)], "t string")
    assert [r.v for r in df.select(parse_count(F.col("t")).alias("v")).collect()] == [1200, 2031, 0, None, None, None]


def test_projection_control_point():
    lon, lat = grid_to_osgb36_array([651409.903], [313177.270])
    assert lat[0] == pytest.approx(52 + 39 / 60 + 27.2531 / 3600, abs=1e-8)
    assert lon[0] == pytest.approx(1 + 43 / 60 + 4.5177 / 3600, abs=1e-8)


def test_projection_round_trip_and_columns(spark):
    e, n = np.array([400000.0, 530000.0, 651409.903]), np.array([200000.0, 180000.0, 313177.27])
    lon, lat = grid_to_lonlat_array(e, n)
    e2, n2 = lonlat_to_grid_array(lon, lat)
    assert np.allclose(e2, e, atol=0.01) and np.allclose(n2, n, atol=0.01)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(e, n)] + [(None, None)], "x double, y double")
    rows = with_lonlat(df, "x", "y").collect()
    assert np.allclose([r.lon for r in rows[:3]], lon, atol=1e-9)
    assert rows[3].lon is None and rows[3].lat is None
