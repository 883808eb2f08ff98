"""Mix sources to target weights using only built-in DataFrame functions.

Each source is allocated a share of a word budget. That share divided by the source's size is its sampling
rate. Each document is emitted ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide.llm.frames import (
    join_lookup,
    uniform_hash,
    unique_column_name,
    sanitize_text,
    with_exclusive_cumsum,
)
from shelftide.sources.scratch import materialize


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (None is the null source; unlisted sources get 0)
    or a sequence cycled over the sources in code point order, nulls last. ``budget`` is the ratio of
    output size to corpus size. Each source's target is capped at ``max_repeats`` times its size, and
    the excess is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Add each document's ``size`` and number of ``copies``, and its source's ``source_size`` and ``target``.

    Null or empty texts have size 0, and a source with no words gets no copies. Null is treated as a
    regular source. Duplicate rows are all counted and get the same number of copies. Very long texts
    are counted in full and are never split or truncated.
    """
    planned_df, plan_col = _with_plan(docs.withColumn("size", word_count()), config)
    return planned_df.withColumns(
        {name: F.col(plan_col)[name] for name in ("source_size", "target", "copies")}
    ).drop(plan_col)


def mix_sources(docs: DataFrame, config: Recipe) -> DataFrame:
    """Repeat each document, with its columns unchanged, the number of times computed by :func:`plan_mix`."""
    planned_df, plan_col = _with_plan(docs, config)
    return planned_df.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def compute_source_targets(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` and ``rate``."""
    sizes_df = docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))
    sources_df = materialize(_with_weights(sizes_df, config.weights))
    size = F.col("source_size")
    allocation = _solve_words_per_weight(sources_df, config) * F.col("weight")
    rate = F.when(
        size > 0, F.least(allocation / size, F.lit(float(config.max_repeats)))
    ).otherwise(0.0)
    return sources_df.withColumns(
        {"target": F.least(allocation, size * config.max_repeats), "rate": rate}
    )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _with_plan(docs: DataFrame, config: Recipe) -> tuple[DataFrame, str]:
    """Add a struct column with the source statistics and ``copies``. Return the DataFrame and the column name."""
    plan_col = unique_column_name(docs, "plan")
    hash_col = unique_column_name(docs, "luck")
    source_stats = F.struct("source_size", "target", "rate").alias(plan_col)
    targets_df = compute_source_targets(docs, config).select(
        F.struct("source").alias("key"), source_stats
    )
    # Hash before the join so that computing only the plan never shuffles text, however many sources there are.
    hashed_df = docs.withColumn(
        hash_col, uniform_hash(F.lit(config.seed), "doc_id", "text")
    )
    planned_df = join_lookup(
        hashed_df,
        F.struct("source"),
        targets_df,
        F.coalesce(F.octet_length("key.source"), F.lit(0)) + 64,
    )
    rate = F.col(plan_col)["rate"]
    copies = F.floor(rate).cast("int") + (F.col(hash_col) < rate - F.floor(rate)).cast(
        "int"
    )
    return (
        planned_df.withColumn(
            plan_col, F.col(plan_col).withField("copies", copies)
        ).drop(hash_col),
        plan_col,
    )


def _with_weights(
    sizes_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sizes_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    sizes_df = sizes_df.withColumn("is_null", F.isnull("source"))
    ranked_df = with_exclusive_cumsum(sizes_df, ["is_null", "source"], "rank", F.lit(1))
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked_df.select("source", "source_size", weight.alias("weight"))


def _solve_words_per_weight(sources_df: DataFrame, config: Recipe) -> float:
    """Solve for words per unit weight, redistributing the excess of capped sources. One aggregation per iteration."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col(
            "source_size"
        ) * config.max_repeats <= words_per_weight * F.col("weight")
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (total_size * config.budget - capped_size * config.max_repeats)
            / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
