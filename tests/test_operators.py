"""Operators against brute force, including a key that holds most of the rows."""

import random


from patrolstat.operators.aggregates import positions_within
from patrolstat.operators.nearest import ranked_site_pairs
from patrolstat.plans import common


def _rows_with_hot_key(seed=7):
    rng = random.Random(seed)
    uniq = {}
    for k in range(30):
        n = 1500 if k == 0 else rng.randint(1, 5)
        for _ in range(n):
            uniq[(f"k{k:02d}", round(rng.random() * 10, 3), rng.choice("ABCDE"))] = rng.randint(1, 3)
    return [(k, d, s, w) for (k, d, s), w in uniq.items()]


def test_positions_within_matches_brute_force_with_a_hot_key(spark):
    rows = _rows_with_hot_key()
    df = spark.createDataFrame(rows, "key string, d double, s string, w long")
    got = {(r.key, r.d, r.s): r.first_rn for r in positions_within(df, "key", ["d", "s"], "w", partitions=7).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        pos = 1
        for k, d, s, w in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            expected[(k, d, s)] = pos
            pos += w
    assert got == expected


def test_ranked_pairs_expand_large_copy_groups_in_chunks(spark, odd):
    points = common.located(common.crimes(spark, odd), ["dr_no"])
    stations = common.stations(spark, odd)
    plain = ranked_site_pairs(points, stations, "dr_no").collect()
    chunked = ranked_site_pairs(points, stations, "dr_no", expand_chunk=1).collect()
    as_set = lambda rows: sorted((r.dr_no, r.division, round(r.distance, 9), r.rn) for r in rows)
    assert as_set(plain) == as_set(chunked)


def test_ranked_pairs_number_copies_consecutively(spark):
    # Made-up points: one report with five identical rows and one other row.
    pts = spark.createDataFrame(
        [("A", 34.0, -118.0)] * 5 + [("A", 34.5, -118.0), ("B", 35.0, -118.0)], "dr_no string, lat double, lon double"
    )
    sites = spark.createDataFrame(
        [("S", -118.0, 34.0), ("N", -118.0, 35.0)], "division string, station_lon double, station_lat double"
    )
    got = ranked_site_pairs(pts, sites, "dr_no", expand_chunk=2).collect()
    a = sorted((r.rn, r.division) for r in got if r.dr_no == "A")
    assert [rn for rn, _ in a] == list(range(1, 13))
    assert [d for _, d in a[:5]] == ["S"] * 5
    assert sorted((r.rn, r.division) for r in got if r.dr_no == "B") == [(1, "N"), (2, "S")]
