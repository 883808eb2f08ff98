import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shelftide.operators import timeline
from shelftide.operators.timeline import Timeline, forward_as_of_join
from tests.support.compare import collect_tuples
from tests.support.exports import at
from tests.support.frames import make_df

SCHEMA = "id int, key string, time int, value int"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows with two hot keys (one null), many tied times, and long runs of null values."""
    rng = random.Random(0)
    keys = (
        ["hot"] * 240 + [None] * 160 + ["warm"] * 40 + [f"cold{n}" for n in range(40)]
    )
    return [
        (
            i,
            rng.choice(keys),
            rng.choice([None, 1, 1, 1, i]),
            rng.choice([None] * 12 + [-i, i]),
        )
        for i in range(900)
    ]


def group_into_timelines(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[1]), -1 if row[2] is None else row[2], row[0])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])]


def test_scans_match_sequential_reference_per_key(spark, rows, either_path):
    scanned = Timeline.of(make_df(spark, SCHEMA, rows), ["key"], ["time", "id"]).add(
        last=timeline.last_before("value"),
        first=timeline.first_after("value"),
        below=timeline.sum_before("value"),
        above=timeline.sum_after("value"),
        lowest=timeline.min_before("value"),
        earlier=timeline.count_before(),
        later=timeline.count_after(F.col("value") > 0),
    )
    expected = []
    for group in group_into_timelines(rows):
        for index, row in enumerate(group):
            before, after = (
                [r[3] for r in part if r[3] is not None]
                for part in (group[:index], group[index + 1 :])
            )
            nearest = (before[-1] if before else None, after[0] if after else None)
            counts = (index, sum(value > 0 for value in after))
            expected.append(
                (
                    *row,
                    *nearest,
                    sum(before),
                    sum(after),
                    min(before, default=None),
                    *counts,
                )
            )
    assert collect_tuples(scanned.rows) == sorted(expected)


def test_scans_can_be_chained_with_a_filter(spark, rows, either_path):
    numbered = Timeline.of(make_df(spark, SCHEMA, rows), ["key"], ["time", "id"]).add(
        index=timeline.count_before()
    )
    filtered = numbered.where("index % 100 = 0").add(total=timeline.sum_before("index"))
    expected = [
        (row[0], sum(range(0, 100 * step, 100)))
        for group in group_into_timelines(rows)
        for step, row in enumerate(group[::100])
    ]
    assert collect_tuples(filtered.rows, "id", "total") == sorted(expected)


def test_hot_key_with_identical_times_is_split_across_partitions(spark, hot_keys):
    skewed_df = spark.range(4000).selectExpr("id", "id DIV 4000 AS key", "0 AS time")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scanned_df = (
            Timeline.of(skewed_df, ["key"], ["time", "id"])
            .add(index=timeline.count_before())
            .rows
        )
        actual = collect_tuples(scanned_df, "id", "index", F.spark_partition_id())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(row_id == index for row_id, index, _ in actual)
    partition_ids = [partition_id for _, _, partition_id in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_forward_as_of_join_matches_first_event_at_or_after_each_probe(
    spark, either_path
):
    rng = random.Random(1)
    probes = [
        (i, rng.choice([1, 1, 1, 2, 3]), at(rng.randrange(30))) for i in range(200)
    ]
    events = [(i, rng.choice([1, 1, 2, 4]), at(rng.randrange(25))) for i in range(40)]
    joined_df = forward_as_of_join(
        make_df(spark, "probe int, key int, at timestamp_ntz", probes),
        make_df(spark, "event int, key int, at timestamp_ntz", events),
        ["key"],
        "at",
        "next",
    )
    expected = [
        (
            probe,
            *min(
                ((t, event) for event, k, t in events if k == key and t >= time),
                default=(None, None),
            ),
        )
        for probe, key, time in probes
    ]
    assert collect_tuples(joined_df, "probe", "next.at", "next.event") == expected
