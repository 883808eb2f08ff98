import random
from datetime import timedelta

from pyspark.sql import functions as F

from shelftide.functions.times import interval_hours
from shelftide.operators.cooldown import apply_cooldown
from tests.support.compare import collect_tuples
from tests.support.exports import at
from tests.support.frames import make_df


def brute_force_cooldown(timestamps, gap_hours):
    accepted = []
    for ts in sorted(timestamps):
        if not accepted or ts > accepted[-1] + timedelta(hours=gap_hours):
            accepted.append(ts)
    return accepted


def test_cooldown_includes_boundary_and_is_not_extended_by_suppressed_events(spark):
    timestamps = [at(0), at(0), at(23), at(24), at(24, 0.000001), at(48), at(49)]
    accepted_df = apply_cooldown(
        make_df(spark, "key int, at timestamp_ntz", [(1, ts) for ts in timestamps]),
        ["key"],
        interval_hours(24),
    )
    assert collect_tuples(accepted_df, "at") == [
        (at(0),),
        (at(24, 0.000001),),
        (at(49),),
    ]


def test_cooldown_supports_per_key_gap(spark, either_path):
    rng = random.Random(0)
    timestamps = {
        gap: [at(rng.randrange(300)) for _ in range(count)]
        for gap, count in {6: 400, 24: 300, 72: 9}.items()
    }
    events_df = make_df(
        spark,
        "gap int, at timestamp_ntz",
        [(gap, ts) for gap in timestamps for ts in timestamps[gap]],
    )
    expected = [
        (gap, ts)
        for gap in timestamps
        for ts in brute_force_cooldown(timestamps[gap], gap)
    ]
    assert (
        collect_tuples(
            apply_cooldown(events_df, ["gap"], interval_hours(F.col("gap"))),
            "gap",
            "at",
        )
        == expected
    )


def test_cooldown_is_independent_per_start_time(spark, either_path):
    rng = random.Random(1)
    event_counts = {1: 90, 2: 6, 3: 5}
    timestamps = {
        key: sorted({at(rng.randrange(200)) for _ in range(count)})
        for key, count in event_counts.items()
    }
    start_times = [(key, since) for key in (1, 2) for since in timestamps[key][1::3]]
    accepted_df = apply_cooldown(
        make_df(
            spark,
            "key int, at timestamp_ntz",
            [(key, ts) for key in timestamps for ts in timestamps[key]],
        ),
        ["key"],
        interval_hours(24),
        make_df(spark, "key int, since timestamp_ntz", start_times),
    )
    expected = [
        (key, since, ts)
        for key, since in start_times
        for ts in brute_force_cooldown(
            [ts for ts in timestamps[key] if ts >= since], 24
        )
    ]
    assert collect_tuples(accepted_df, "key", "since", "at") == expected
