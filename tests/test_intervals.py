"""Points in intervals of any length, compared with a comparison of all pairs."""

import random

import pytest

from lineflow.operators.intervals import join_covering


@pytest.mark.parametrize("narrowest", [1, 16, 1 << 18])
def test_covering_intervals_of_any_length(spark, narrowest):
    rng = random.Random(narrowest)
    most = 2**63 - 1
    intervals = [(i, rng.choice("ab"), *sorted(rng.randint(-200, 200) for _ in "12")) for i in range(80)]
    intervals += [(90, "a", -most - 1, most), (91, "b", 0, most), (92, "a", 5, 5), (93, None, -9, 9), (94, "a", 0, 2**40)]
    points = [(i, rng.choice(["a", "b", "c", None]), rng.randint(-250, 250)) for i in range(150)] + [(900, "b", most), (901, "a", -most - 1)]
    found = join_covering(
        spark.createDataFrame(points, "point int, key string, at long"),
        spark.createDataFrame(intervals, "interval int, key string, start long, end long"),
        ["key"],
        narrowest,
    )
    want = [(p, i) for p, key, at in points for i, of, start, end in intervals if key is not None and key == of and start <= at <= end]
    assert sorted((r.point, r.interval) for r in found.collect()) == sorted(want)
