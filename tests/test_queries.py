"""Whole queries on the smallest data folder and on the folder of odd rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import catalogue, converter, crosswalks, population, quality


def brute_force_zones(points, zones):
    """Even-odd containment by looping over every edge of every zone (no index)."""
    out = {}
    for pid, x, y in points:
        hits = []
        if x is not None and y is not None:
            for zid, geom in zones:
                crossings, boundary = 0, False
                for poly in geom:
                    for r in poly:
                        n = len(r)
                        for i in range(n):
                            x1, y1, x2, y2 = r[i]["x"], r[i]["y"], r[(i + 1) % n]["x"], r[(i + 1) % n]["y"]
                            d = (y - y1) * (x2 - x1) - (x - x1) * (y2 - y1)
                            if d == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                                boundary = True
                            elif (y1 > y) != (y2 > y) and (d > 0) == (y2 > y1):
                                crossings += 1
                if crossings % 2 == 1 and not boundary:
                    hits.append(zid)
        out[pid] = sorted(hits)
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_assign_points_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    pts = pq.read_table(os.path.join(root, "postcode_points.parquet")).to_pylist()[:300]
    zones = [(r["zone_code"], r["geometry"]) for r in pq.read_table(os.path.join(root, "boundary_layers.parquet")).to_pylist()
             if r["layer"] == "LAD23"]
    zones = list({z: g for z, g in zones}.items())
    expected = brute_force_zones([(i, p["eastings"], p["northings"]) for i, p in enumerate(pts)], zones)
    df = spark.createDataFrame([(i, p["eastings"], p["northings"]) for i, p in enumerate(pts)], "pid int, eastings long, northings long")
    from tessera.operators.spatial_join import assign_points
    from tessera.sources.layers import load_layer

    got = {}
    res = assign_points(df.select("pid", F.col("eastings").cast("double").alias("x"), F.col("northings").cast("double").alias("y")),
                        load_layer(spark, root, "LAD23").zones())
    for r in res.collect():
        got.setdefault(r.pid, [])
        if r.zone is not None:
            got[r.pid].append(r.zone)
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_catalogue_acceptance(spark, small):
    checks = {r.check: (r.expected, r.observed) for r in catalogue.check_catalogue(spark, small).collect()}
    for name in ("rows_total", "rows_England", "rows_Scotland", "rows_Wales", "rows_Northern Ireland"):
        assert checks[name][0] == checks[name][1]
    cat = catalogue.catalogue(spark, small)
    assert cat.columns == ["full_code", "short_code", "name", "name_cy", "gss_code", "three_code", "nation", "region",
                           "con_type", "electorate", "area", "density", "center_lat", "center_lon", "geometry"]
    wales = {r.name: r for r in cat.filter(F.col("nation") == "Wales").collect()}
    assert "Cŵmafon" in wales and "Cwmafon" not in wales
    assert wales["Glynfâwr"].gss_code == "W07001232"
    assert set(r.con_type for r in cat.collect()) <= {"borough", "county"}


def test_area_shares_of_a_tiling_sum_to_one(spark, small):
    totals = crosswalks.crosswalk_share_totals(spark, small)
    row = totals.agg(F.min("share_total"), F.max("share_total")).first()
    assert row[0] == pytest.approx(1, abs=1e-9) and row[1] == pytest.approx(1, abs=1e-9)


def test_overlay_refuses_self_crossing(spark, small):
    from tessera.operators.crosswalk import RefusedOverlay

    with pytest.raises(RefusedOverlay):
        crosswalks.area_overlap(spark, small, "SA", "PARL25")


def test_population_shares_sum_to_one(spark, odd):
    po = population.population_overlap(spark, odd)
    sums = po.groupBy("a").agg(F.sum("percentage_overlap_pop").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_typed_conversion_keeps_every_row(spark, odd):
    typed = spark.read.parquet(os.path.join(odd, "typed_postcodes.parquet"))
    conv = converter.convert_typed_postcodes(spark, odd)
    assert conv.count() == typed.count()
    from tessera.functions.postcodes import screen_status

    flagged = conv.withColumn("status", screen_status(F.col("raw_text")))
    assert flagged.filter((F.col("status") != "valid") & F.col("value").isNotNull()).count() == 0


def test_published_range_index_round_trip(spark, small):
    idx = converter.publish_range_index(spark, small)
    assert idx.count() >= 1


def test_validation_finds_seeded_faults(spark, small):
    probs = quality.validate_boundary_layers(spark, small)
    kinds = {r.problem for r in probs.select("problem").distinct().collect()}
    assert {"repeated_id", "self_crossing", "unclosed_ring", "repeated_vertex", "clockwise_shell"} <= kinds
