import pytest

from tessera.operators import population as P


def test_hand_worked_population(spark):
    # Made-up lookup rows (postcode, small area, a, b) and population text.
    lookup = spark.createDataFrame(
        [("p1", "s1", "a1", "b1"), ("p2", "s1", "a1", "b2"), ("p3", "s1", "a2", "b2"), ("p4", "s1", None, "b1"),
         ("p5", "s2", "a2", "b2"), ("p6", "s2", "a2", None), ("p7", "s3", "a1", "b1")],
        "postcode string, sa string, a string, b string",
    )
    pop = spark.createDataFrame([("s1", 1200), ("s2", 0)], "lsoa string, pop long")
    weights = P.point_weights(P.points_per_area(lookup, "sa"), pop)
    pairs = P.pair_population(lookup, weights, "a", "b")
    got = {(r.a, r.b): (r.overlap_pop, r.original_pop, r.percentage_overlap_pop) for r in P.population_overlap(pairs).collect()}
    assert got[("a1", "b1")] == pytest.approx((300, 600, 0.5))
    assert got[("a1", "b2")] == pytest.approx((300, 600, 0.5))
    assert got[("a2", "b2")] == pytest.approx((301, 302, 301 / 302))
    assert got[("a2", None)] == pytest.approx((1, 302, 1 / 302))
    assert len(got) == 4
