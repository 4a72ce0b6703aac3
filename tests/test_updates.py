"""Change files, merged lookups, partial postcodes, converted statistics and table profiles on small made-up rows."""

from collections import Counter

import pytest

from tessera.operators import population as P
from tessera.operators.lookups import merge_lookups, wide_lookup
from tessera.operators.updates import changed_entries, latest_updates, points_of, update_points, updated_positions
from tessera.plans.converter import resolve_prefixes
from tessera.sources.layers import read_boundaries

from shapes import ring, zones


def box(x0, x1):
    return [[ring((x0, 0), (x1, 0), (x1, 10), (x0, 10))]]


POINTS = "postcode string, eastings long, northings long, source_file string"
UPDATES = "update_id long, postcode string, terminated boolean, eastings long, northings long"


@pytest.fixture
def change(spark):
    points = [("AB1 1AA", 5, 5, "f"), ("AB11AA", 15, 5, "f"), ("AB1 1AB", 6, 5, "f"), ("AB1 1AC", 15, 5, "f"), ("AB1 1AD", 25, 5, "f"), ("AB1 1AF", 15, 6, "f")]
    updates = [
        (3, "ab11aa", False, 15, 5),  # two points before, one now
        (1, "AB1 1AA", True, None, None),
        (4, "AB1 1AB", True, None, None),  # terminated
        (5, "AB1  1AD", False, 5, 6),  # moved
        (6, "AB1 1AE", False, 25, 6),  # new
        (7, "AB1 1AF", False, None, 6),  # no position
        (8, "AB1 1ZZ", True, None, None),  # never known
    ]
    return spark.createDataFrame(points, POINTS), spark.createDataFrame(updates, UPDATES)


def test_updates_replace_the_points_of_a_postcode(change):
    points, updates = change
    latest = latest_updates(updates)
    after = update_points(points, latest)
    assert {tuple(row)[:3] for row in after.collect()} == {
        ("AB1 1AA", 15, 5), ("AB1 1AC", 15, 5), ("AB1 1AD", 5, 6), ("AB1 1AE", 25, 6), ("AB1 1AF", None, 6),
    }
    assert after.columns == points.columns
    assert sorted(map(str, update_points(after, latest).collect())) == sorted(map(str, after.collect()))


def test_changed_entries_name_both_codes(spark):
    old = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "X")], "postcode string, short_code string")
    new = spark.createDataFrame([("a", "X"), ("b", "Y"), ("d", "Y")], "postcode string, short_code string")
    assert {tuple(row) for row in changed_entries(old, new).collect()} == {("b", "X", "Y"), ("c", "X", None), ("d", None, "Y")}


def test_updated_population_equals_a_full_rebuild(spark, change):
    points, updates = change
    small = read_boundaries(zones(spark, S1=box(0, 10), S2=box(10, 30)), "id", "sa")
    left = read_boundaries(zones(spark, A=box(0, 20), B=box(20, 30)), "id", "a")
    right = read_boundaries(zones(spark, X=box(0, 12), Y=box(12, 24)), "id", "b")
    people = spark.createDataFrame([("S1", 90), ("S2", 70)], "lsoa string, pop long")

    def lookup(rows):
        return wide_lookup(rows, [small, left, right])

    def count(rows):
        return P.population_counts(lookup(rows), "a", "b")

    def rebuilt(rows):
        found = lookup(rows)
        return {(r.a, r.b): r.population for r in P.pair_population(found, P.point_weights(P.points_per_area(found), people), "a", "b").collect()}

    latest = latest_updates(updates)
    counts = P.update_counts(count(points), count(points_of(points, latest)), count(updated_positions(latest)))
    updated = {(r.a, r.b): r.population for r in P.pair_population_from_counts(counts, people).collect()}
    assert updated == pytest.approx(rebuilt(update_points(points, latest))) and updated != pytest.approx(rebuilt(points))


def test_merged_lookups_multiply_repeats_and_keep_strays(spark):
    hot = 9000  # more than one piece
    a = spark.createDataFrame([("p", "1")] * hot + [("q", "2"), ("q", None), (None, "3"), (None, "3")], "postcode string, sa string")
    b = spark.createDataFrame([("p", "x"), ("p", "x"), ("p", "y"), (None, "z"), ("r", "w")], "postcode string, lad string")
    c = spark.createDataFrame([("r", "k"), ("q", "m")], "postcode string, old string")
    merged = merge_lookups([a, b, c])
    assert merged.columns == ["postcode", "sa", "lad", "old"]
    assert Counter(map(tuple, merged.collect())) == Counter({
        ("p", "1", "x", None): 2 * hot, ("p", "1", "y", None): hot, ("q", "2", None, "m"): 1, ("q", None, None, "m"): 1,
        (None, "3", None, None): 2, (None, None, "z", None): 1, ("r", None, "w", "k"): 1,
    })
    assert merge_lookups([a.limit(0), b]).count() == 5
    with pytest.raises(ValueError):
        merge_lookups([])


def test_beginnings_of_postcodes(spark):
    known = spark.createDataFrame([("A1 2BC", "U.1"), ("A12 3BC", "U.2"), ("A12 3BD", "U.2")], "postcode string, short_code string")
    texts = [(1, "a1"), (1, "A 1"), (2, " a1\t"), (3, "A12"), (4, "a123"), (5, "B1"), (6, ""), (7, None), (8, "BT1"), (9, "A1 2BC"), (10, "A1 2BCD")]
    rows = resolve_prefixes(spark.createDataFrame(texts, "request_id long, raw_text string"), known).collect()
    assert {tuple(row) for row in rows} == {("A1", 2, 3, 2, None), ("A12", 1, 3, 2, None), ("A123", 1, 2, 1, "U.2")}
