"""Per-key throttling: admit the first event, then each event more than an interval after the last admitted one.

Each decision depends on the previous one, so neither ``lag`` nor a session window can express this.
Keys with few events are folded over a sorted array. Hot keys are never collected into an array and
use pointer doubling instead: each event points to the first event after its cooldown, and following
1, 2, 4, ... pointers at once finds the admitted events in a number of joins logarithmic in their count.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.functions.times import next_microsecond
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.timeline import forward_as_of_join
from shelftide.session import get_hot_key_threshold, run_concurrently
from shelftide.sources.scratch import materialize

# Each key is folded once per start time. A fold step over plain timestamps is far cheaper than a row in a window.
FOLD_STEPS_PER_ROW = 50


def apply_cooldown(
    events: DataFrame,
    key: Sequence[str],
    interval: Column,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Return the key and timestamp ``at`` of each admitted event, and ``since``, the start of its cooldown chain.

    By default each key has one chain, starting at its first event. With ``starts`` (distinct rows of
    key and ``since``, each one of the key's event times) it has a separate chain per start instead.
    ``interval`` may be an expression over the key columns. Both inputs are read more than once.
    """
    key = list(key)
    events = events.select(*key, "at")
    if starts is None:
        fold_input = events
        num_folds = F.lit(1)
        start_times = F.array(F.min("at"))
    else:
        fold_input = union_all([events, starts])
        num_folds = F.count("since")
        start_times = F.collect_list("since")

    is_hot_key = (
        F.count("at").cast("double") * num_folds
        > get_hot_key_threshold(events.sparkSession) * FOLD_STEPS_PER_ROW
    )
    hot_keys = materialize(
        fold_input.groupBy(*key)
        .agg(is_hot_key.alias("is_crowded"))
        .where("is_crowded")
        .select(*key)
    )
    if hot_keys.isEmpty():
        return _admit_by_fold(fold_input, start_times, key, interval)

    events = materialize(skew_join(events, hot_keys, key, "left_semi").distinct())
    if starts is None:
        starts = events.groupBy(*key).agg(F.min("at").alias("since"))
    hot_admitted = _admit_by_pointer_doubling(
        events, skew_join(starts, hot_keys, key, "left_semi"), key, interval
    )
    return _admit_by_fold(
        skew_join(fold_input, hot_keys, key, "left_anti"), start_times, key, interval
    ).unionByName(hot_admitted)


def _admit_by_fold(
    df: DataFrame, start_times: Column, key: list[str], interval: Column
) -> DataFrame:
    def append_if_admitted(acc: Column, event_time: Column) -> Column:
        return F.when(
            event_time > F.element_at(acc, -1) + interval,
            F.concat(acc, F.array(event_time)),
        ).otherwise(acc)

    def build_chain(start_time: Column) -> Column:
        return F.aggregate("times", F.array(start_time), append_if_admitted)

    grouped = df.groupBy(*key).agg(
        F.sort_array(F.collect_list("at")).alias("times"), start_times.alias("starts")
    )
    chains = grouped.select(
        *key, F.explode(F.transform("starts", build_chain)).alias("chain")
    )
    return chains.select(
        *key, F.col("chain")[0].alias("since"), F.explode("chain").alias("at")
    )


def _admit_by_pointer_doubling(
    events: DataFrame, starts: DataFrame, key: list[str], interval: Column
) -> DataFrame:
    def follow_pointers(df: DataFrame, pointers: DataFrame) -> DataFrame:
        sources = df.withColumnRenamed("at", "via")
        return materialize(
            sources.join(
                pointers.withColumnRenamed("since", "via"), [*key, "via"]
            ).drop("via")
        )

    cooldown_ends = events.select(
        *key,
        F.col("at").alias("since"),
        next_microsecond(F.col("at") + interval).alias("at")
    )
    successors = forward_as_of_join(cooldown_ends, events, key, "at", "next").where(
        "next IS NOT NULL"
    )
    pointers = materialize(successors.select(*key, "since", "next.at"))
    admitted_dfs = [materialize(starts.withColumn("at", F.col("since")))]
    while not pointers.isEmpty():
        jobs = (
            partial(follow_pointers, df, pointers)
            for df in (union_all(admitted_dfs), pointers)
        )
        newly_admitted, pointers = run_concurrently(events.sparkSession, *jobs)
        admitted_dfs.append(newly_admitted)
    return union_all(admitted_dfs)
