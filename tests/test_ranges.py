import random

from pyspark.sql import functions as F

from shelftide.operators.ranges import (
    BLOCK_COLUMNS,
    explode_point_blocks,
    explode_range_blocks,
    min_value_as_of,
)
from tests.support.compare import collect_tuples
from tests.support.exports import at
from tests.support.frames import make_df


def test_point_shares_exactly_one_block_with_each_containing_range(spark):
    size = 19
    ranges = [(start, end) for start in range(size + 1) for end in range(size + 1)]
    range_blocks_df = explode_range_blocks(
        make_df(spark, "start int, end int", ranges), F.col("start"), F.col("end")
    )
    point_blocks_df = explode_point_blocks(spark.range(size), F.col("id"), F.lit(size))
    matches = collect_tuples(
        range_blocks_df.join(point_blocks_df, list(BLOCK_COLUMNS)), "start", "end", "id"
    )
    assert matches == [
        (start, end, point) for start, end in ranges for point in range(start, end)
    ]


def test_large_range_uses_logarithmic_block_count(spark):
    blocks = collect_tuples(
        explode_range_blocks(spark.range(1), F.lit(3), F.lit(2**40 - 5)), *BLOCK_COLUMNS
    )
    assert sum(2**level for level, _ in blocks) == 2**40 - 8
    assert len(blocks) <= 80


def test_min_value_as_of_matches_brute_force(spark, either_path):
    rng = random.Random(0)
    key_by_series = {series: rng.choice([1, 1, 1, 2]) for series in range(12)}
    updated_series = rng.choices([0, 0, *key_by_series], k=150)
    updates = [
        (
            key_by_series[series],
            series,
            at(rng.randrange(5, 40)),
            serial,
            rng.choice([None, float(serial)]),
        )
        for serial, series in enumerate(updated_series)
    ]
    probes = [(rng.choice([1, 1, 2, 3]), at(rng.randrange(45)), i) for i in range(120)]
    min_values_df = min_value_as_of(
        make_df(
            spark,
            "key int, series int, at timestamp_ntz, serial int, value double",
            updates,
        ),
        make_df(spark, "key int, at timestamp_ntz, probe_id int", probes),
        "key",
        "series",
        ["serial"],
    )
    expected = {}
    for probe_key, as_of, probe_id in probes:
        current = {
            series: value
            for key, series, ts, _, value in sorted(updates)
            if key == probe_key and ts <= as_of
        }
        if values := [value for value in current.values() if value is not None]:
            expected[probe_id] = min(values)
    assert collect_tuples(min_values_df) == sorted(expected.items())
