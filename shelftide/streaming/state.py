"""Stateful operators that track each variant's latest observation and each product's cooldown in Spark's state store.

Spark passes all rows of a key to the state function unordered and in a single task. Rows are therefore
pre-aggregated map-side, so the function receives and stores only a bounded summary. It emits one row
per key, which the batch operators then use to evaluate the individual rows, since they can split a hot key.
"""

from collections.abc import Iterator
from json import loads

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelftide import rules
from shelftide.functions import json
from shelftide.functions.times import from_micros, to_epoch_micros
from shelftide.operators.changes import VARIANT_KEY_COLUMNS
from shelftide.session import get_hot_key_threshold

# Timestamps are epoch microseconds, which cover a wider range than pandas timestamps. This sentinel sorts first.
_NEVER_SENTINEL = -(2**62)
# The event-time range that both Spark watermarks and pandas support.
_FIRST_EVENT_TIME = 1000
_LAST_EVENT_TIME = 9 * 10**15
# A product with more price drop timestamps than this in one micro-batch falls back to the batch operator.
_MAX_TIMESTAMPS = 1000


def decode_state_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds from the state to a timestamp, or to null for ``_NEVER_SENTINEL``."""
    return from_micros(F.nullif(micros, F.lit(_NEVER_SENTINEL)))


def get_previous_observations(observations: DataFrame) -> DataFrame:
    """Return the last ``seen`` ``price`` and ``stock`` for each variant in a micro-batch that also appeared earlier.

    The state holds only the latest observation in crawl order and never expires.
    """
    key_columns = list(VARIANT_KEY_COLUMNS)
    state_columns = ["at", "fetch_id", "price", "stock"]
    state_schema = "at long, fetch_id long, price double, stock int"
    output_schema = ", ".join(
        [*(f"{name} string" for name in key_columns), state_schema]
    )

    def keep_latest_per_variant(
        chunks: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield chunk.sort_values(state_columns[:2]).drop_duplicates(
                key_columns, keep="last"
            )

    def parse_observation(observation: str) -> tuple:
        fetched_at, fetch_id, price, stock = loads(observation).values()
        # An infinite price is encoded as a string in JSON.
        return (
            _NEVER_SENTINEL if fetched_at is None else fetched_at,
            fetch_id,
            float(price),
            stock,
        )

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(
            parse_observation(observation)
            for chunk in chunks
            for observation in chunk["sighting"]
        )
        if state.exists:
            previous = state.get
            state.update(max(previous, latest))
            yield pd.DataFrame([(*key, *previous)], columns=key_columns + state_columns)
        else:
            state.update(latest)

    projected = observations.select(
        *key_columns,
        to_epoch_micros(F.col("fetched_at")),
        "fetch_id",
        "new_price",
        "new_stock",
    )
    preaggregated = projected.toDF(*key_columns, *state_columns).mapInPandas(
        keep_latest_per_variant, output_schema
    )
    # Pack values into one column: Spark converts each column to pandas per key, which costs far more than the function.
    by_variant = preaggregated.select(
        *key_columns, json.encode(*state_columns).alias("sighting")
    ).groupBy(*key_columns)
    previous = by_variant.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    seen = F.struct(
        decode_state_timestamp(F.col("at")).alias("fetched_at"), "fetch_id"
    ).alias("seen")
    return previous.select(*key_columns, seen, "price", "stock")


def evaluate_cooldowns(price_drops: DataFrame, max_lateness_hours: int) -> DataFrame:
    """Return the price drop timestamps (``at``) ``admitted`` by the cooldown, per ``product_id`` in a micro-batch.

    ``fired_at`` is the product's last admitted timestamp before the batch. Drops before ``on_time_from``
    are late, as are all drops of a product with no output row: either a later drop of that product was
    already processed, or the stream is ``max_lateness_hours`` past them. State is evicted once no on-time
    drop can fall within the product's cooldown, so only products with a drop in the last few days have state.

    ``admitted`` is null for a hot key (a product with too many timestamps to collect) and stays null
    until its state expires. The caller must compute and persist the cooldown for such products.
    """
    cooldown_micros = rules.COOLDOWN_HOURS * 3600 * 10**6
    max_timestamps = min(
        _MAX_TIMESTAMPS, get_hot_key_threshold(price_drops.sparkSession)
    )

    def collect_timestamps(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in filter(len, chunks):
            deduplicated = chunk.drop_duplicates().sort_values(["product_id", "at"])
            product_ids, start_indices = np.unique(
                deduplicated["product_id"], return_index=True
            )
            timestamp_groups = np.split(
                deduplicated["at"].to_numpy(), start_indices[1:]
            )
            summaries = [
                (group, False) if len(group) <= max_timestamps else (group[-1:], True)
                for group in timestamp_groups
            ]
            yield pd.DataFrame(summaries, columns=["times", "is_crowded"]).assign(
                product_id=product_ids
            )

    def apply_cooldown(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        fired_at, latest, is_hot_key = (
            state.get if state.exists else (_NEVER_SENTINEL, _NEVER_SENTINEL, False)
        )
        watermark_ms = state.getCurrentWatermarkMs()
        on_time_from = max(
            latest, watermark_ms * 1000 + 1 if watermark_ms else _NEVER_SENTINEL
        )
        timestamps = set()
        for chunk in chunks:
            for group, exceeds_limit in zip(chunk["times"], chunk["is_crowded"]):
                latest = max(latest, int(group[-1]))
                is_hot_key = (
                    is_hot_key
                    or bool(exceeds_limit)
                    or len(timestamps) + len(group) > max_timestamps
                )
                timestamps.update(() if is_hot_key else group.tolist())
        admitted = [fired_at]
        for timestamp in () if is_hot_key else sorted(timestamps):
            if timestamp >= on_time_from and timestamp > admitted[-1] + cooldown_micros:
                admitted.append(timestamp)
        state.update((admitted[-1], latest, is_hot_key))
        state.setTimeoutTimestamp(
            max((latest + cooldown_micros) // 1000, watermark_ms) + 1
        )
        output_row = (
            *key,
            on_time_from,
            fired_at,
            None if is_hot_key else admitted[1:],
        )
        yield pd.DataFrame(
            [output_row], columns=["product_id", "on_time_from", "fired_at", "admitted"]
        )

    projected = price_drops.select(
        "product_id", to_epoch_micros(F.col("at")).alias("at")
    )
    preaggregated = projected.mapInPandas(
        collect_timestamps, "times array<long>, is_crowded boolean, product_id long"
    )
    clamped_max_time = F.least(
        F.greatest(F.array_max("times"), F.lit(_FIRST_EVENT_TIME)),
        F.lit(_LAST_EVENT_TIME),
    )
    with_event_time = preaggregated.withColumn(
        "last", F.timestamp_micros(clamped_max_time)
    )
    by_product = with_event_time.withWatermark(
        "last", f"{max_lateness_hours} hours"
    ).groupBy("product_id")
    cooldowns = by_product.applyInPandasWithState(
        apply_cooldown,
        "product_id long, on_time_from long, fired_at long, admitted array<long>",
        "fired_at long, latest long, is_crowded boolean",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    timestamp_columns = {
        name: decode_state_timestamp(F.col(name))
        for name in ("on_time_from", "fired_at")
    }
    return cooldowns.withColumns(
        timestamp_columns | {"admitted": F.transform("admitted", from_micros)}
    )
