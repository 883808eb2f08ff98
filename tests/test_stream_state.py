"""Tests for streaming state retention, state eviction, and batch metrics."""

import logging
import os
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from logging.handlers import BufferingHandler
from math import inf
from pathlib import Path
from time import time

import pytest

from shelftide import monitoring, streaming
from shelftide.operators import normalize
from shelftide.session import HOT_KEY_ROWS_CONF
from shelftide.sources.arrivals import late_table_name
from shelftide.sources.schemas import ALERTS_TOPIC, LOG_SCHEMAS, UPDATES_TOPIC
from shelftide.sources.store import Store
from shelftide.streaming import alerts, changes, closing, messages, state
from shelftide.streaming.runner import Feed
from tests.support.compare import assert_matches_sql, collect_records, collect_tuples
from tests.support.exports import LONG_AGO, at, message, price_change, response
from tests.test_streams import ONE_FOLLOWED_PRODUCT


def read_state(spark, target, stream_name):
    return spark.read.format("statestore").load(f"{target}/_streams/{stream_name}")


@contextmanager
def reports_on(target):
    """Capture per-batch metrics logged by streams on ``target``. The yielded list is populated on exit."""
    logger = logging.getLogger(monitoring.__name__)
    handler = BufferingHandler(10**6)
    batch_metrics = []
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    yield batch_metrics
    logger.removeHandler(handler)
    batch_metrics.extend(
        record.figures for record in handler.buffer if record.query.endswith(target)
    )


def test_processes_files_regardless_of_modification_time(spark, export, target):
    source = export(price_histories=[price_change(1, -5, at(0))])
    streaming.stream_daily_trends(spark, source, target)
    source.add(price_histories=[price_change(2, -5, at(0))])
    os.utime(
        max(Path(source, "price_histories.parquet").iterdir()),
        (0, time() - 900 * 86_400),
    )
    assert collect_tuples(
        streaming.stream_daily_trends(spark, source, target), "total_changes"
    ) == [(2,)]


def test_stream_raises_when_checkpoint_is_missing(spark, export, target):
    streaming.stream_dead_letters(
        spark, export(topic_messages=[message(0, "gossip", {})]), target
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streaming.stream_dead_letters(spark, target, f"{target}-copy")


def test_hot_key_keeps_one_observation_in_state_without_losing_changes(
    spark, export, target
):
    def make_responses(fetch_ids):
        return [
            response(
                n,
                {"id": "p1", "variants": [{"id": "v1", "price": n // 3}]},
                at(seconds=n),
            )
            for n in fetch_ids
        ]

    spark = spark.newSession()
    spark.conf.set(HOT_KEY_ROWS_CONF, "100")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    source = export(
        **ONE_FOLLOWED_PRODUCT, crawl_responses=make_responses(range(2999, -1, -1))
    )
    streaming.stream_variant_changes(spark, source, target)
    for start in (2990, 2991):
        source.add(crawl_responses=make_responses(range(start, 4000, 2)))
    assert_matches_sql(
        streaming.stream_variant_changes(spark, source, target),
        source,
        "stream_variant_changes",
    )
    assert collect_tuples(
        read_state(spark, target, changes.VARIANT_CHANGES), "value.groupState.fetch_id"
    ) == [(3999,)]


def test_state_function_receives_one_non_key_column(spark, tmp_path):
    responses_df = spark.readStream.schema(LOG_SCHEMAS["crawl_responses"]).parquet(
        str(tmp_path)
    )
    previous_df = state.get_previous_observations(
        normalize.extract_variant_observations(normalize.documents(responses_df))
    )
    [columns] = re.findall(
        r"WithState exchange\((.*?)\)",
        previous_df._jdf.queryExecution().analyzed().toString(),
    )
    assert len(columns.split(", ")) == 3


def test_state_preserves_edge_case_values_exactly(spark, export, target):
    def make_response(fetch_id, hour, *prices):
        variants = ", ".join(
            f'{{"id": "v{n}", "price": {price}}}' for n, price in enumerate(prices)
        )
        return response(
            fetch_id,
            f'{{"id": "p1", "variants": [{variants}, {{"id": null}}]}}',
            at(hour),
        )

    # The prices and the null body are synthetic. The fetch ID cannot be represented exactly as a double.
    first = make_response(2**62 + 1, 1, "1e999", 0.1 + 0.2, "null")
    source = export(crawl_responses=[first, first, response(1, None)])
    assert (
        collect_tuples(
            streaming.stream_variant_state(spark, source, target), "fetch_id"
        )
        == [(2**62 + 1,)] * 3
    )
    source.add(crawl_responses=[first, make_response(2**62 + 2, 1, 5, 5, 5)])
    changes_df = streaming.stream_variant_changes(spark, source, target)
    assert collect_tuples(changes_df, "variant_external_id", "previous_price") == [
        ("v0", inf),
        ("v1", 0.1 + 0.2),
        ("v2", 0),
    ]
    assert Store(spark, target).read(changes.LATE_OBSERVATIONS).isEmpty()


def test_cooldown_state_expires_and_drops_behind_watermark_are_recorded_as_late(
    spark, export, target
):
    def process_drops(*drops):
        source.add(
            price_histories=[
                price_change(n, -50, at(hour), product) for n, hour, product in drops
            ]
        )
        return streaming.stream_drop_cooldown(
            spark, source, target, max_lateness_hours=48
        )

    source = export(
        products=[{"id": n} for n in range(60)],
        variants=[{"id": 1, "product_id": 1}],
        user_favorites=[{"id": n, "user_id": 7, "product_id": n} for n in range(60)],
    )
    for days in (range(20), range(20, 60)):
        process_drops(*((day, 24 * day, day) for day in days))
        assert collect_tuples(
            read_state(spark, target, alerts.DROP_ALERTS), "key.product_id"
        ) == [(day,) for day in days[-4:]]
    late = (100, 24 * 5 + 1, 5)
    in_cooldown = (101, 24 * 58, 57)
    after_cooldown = (102, 24 * 58, 5)
    assert collect_tuples(
        process_drops(late, in_cooldown, after_cooldown), "history_id"
    ) == [(n,) for n in (*range(60), 102)]
    assert collect_tuples(
        Store(spark, target).read(late_table_name("drop_alerts_changes")), "history_id"
    ) == [(100,)]


def test_cooldown_continues_while_product_exceeds_hot_key_threshold(
    spark, export, target
):
    spark = spark.newSession()
    spark.conf.set(HOT_KEY_ROWS_CONF, "3")
    source = export(**ONE_FOLLOWED_PRODUCT)
    for batch_index, hours in enumerate([(0, 10), range(20, 71, 5), (70, 79, 81)]):
        source.add(
            price_histories=[
                price_change(1000 * batch_index + hour, -50, at(hour)) for hour in hours
            ]
        )
        alerts_df = streaming.stream_drop_cooldown(spark, source, target)
    assert collect_tuples(alerts_df, "alerted_at") == [
        (at(hour),) for hour in (0, 25, 50, 79)
    ]


@pytest.mark.parametrize("window", [None, "14 days"])
def test_deduplicates_across_batches_without_dropping_late_first_deliveries(
    spark, export, target, window
):
    first = message(5, ALERTS_TOPIC, {"user_id": 7})
    feed = Feed(redelivery_window=window)
    source = export(topic_messages=[first, first])
    streaming.notification_ingest_job(spark, source, target, feed)
    source.add(
        topic_messages=[
            first,
            message(1, ALERTS_TOPIC, {"user_id": 7}, datetime(1960, 1, 1)),
        ]
    )
    assert collect_tuples(
        streaming.notification_ingest_job(spark, source, target, feed), "msg_offset"
    ) == [(1,), (5,)]


def test_closed_day_is_written_once_and_late_rows_become_corrections(
    spark, export, target
):
    def run_day_closing(*rows):
        source.add(price_histories=list(rows))
        return streaming.stream_day_closing(spark, source, target, wait_minutes=30)

    def read_closed_days():
        return spark.read.parquet(f"{target}/{closing.CLOSED_DAYS}/price")

    source = export()
    earliest_time = datetime(1900, 1, 1)
    run_day_closing(
        price_change(1, 1, earliest_time),
        price_change(2, -10, at(5)),
        price_change(3, 5, at(24.5, -0.000001)),
    )
    assert collect_tuples(read_closed_days(), "change_date", "closed_by_id") == [
        (earliest_time.date(), 2)
    ]
    late_rows = [price_change(7, -90, at(23)), price_change(4, 1, LONG_AGO)]
    run_day_closing(
        price_change(5, -20, at(6)), price_change(6, 5, at(24.5)), late_rows[0]
    )
    published = collect_records(read_closed_days())
    files = set(read_closed_days().inputFiles())
    assert collect_tuples(
        run_day_closing(late_rows[1]),
        "change_date",
        "status",
        "closed_by_id",
        "avg_change",
        "total_changes",
    ) == [
        (earliest_time.date(), "published", 2, 1, 1),
        (LONG_AGO.date(), "correction", 2, 1, 1),
        (at(0).date(), "correction", 6, -90, 1),
        (at(0).date(), "published", 6, -15, 2),
        (at(24).date(), "open", None, 5, 2),
    ]
    assert (
        collect_records(read_closed_days()) == published
        and len(published) == 2
        and files <= set(read_closed_days().inputFiles())
    )
    corrections_df = Store(spark, target).read(closing.corrections_table("price"))
    assert collect_records(corrections_df) == collect_records(
        Store(spark, export(price_histories=late_rows)).read("price_histories")
    )
    with pytest.raises(ValueError, match="wait"):
        streaming.stream_day_closing(spark, source, target)


@pytest.mark.parametrize("name", ["stream_intake_report", "price_drop_alert_job"])
def test_each_batch_reports_input_rejected_and_late_counts(spark, export, target, name):
    def make_update(offset, hour):
        return message(offset, UPDATES_TOPIC, {"external_id": "p1"}, at(hour))

    # The truncated payload is synthetic.
    first_batch = [
        make_update(0, 1),
        make_update(0, 1),
        message(1, UPDATES_TOPIC, '{"exter', at(1)),
        make_update(2, 9),
    ]
    source = export(**ONE_FOLLOWED_PRODUCT)
    with reports_on(target) as batch_metrics:
        for rows in (
            first_batch,
            [first_batch[2], make_update(3, 2), make_update(4, 9)],
        ):
            source.add(topic_messages=rows)
            result_df = getattr(streaming, name)(spark, source, target)
    assert [tuple(metrics.values()) for metrics in batch_metrics] == [
        (4, 1, 1, 0),
        (3, 1, 0, 1),
    ]
    if name == "stream_intake_report":
        stored_df = (
            Store(spark, target)
            .read(messages.INTAKE_BATCHES)
            .orderBy("batch")
            .select(*monitoring.METRIC_NAMES)
        )
        assert [row.asDict() for row in stored_df.collect()] == batch_metrics
        hourly_metrics = collect_records(result_df.select(*monitoring.METRIC_NAMES))
        assert sum(map(Counter, hourly_metrics), Counter()) == sum(
            map(Counter, batch_metrics), Counter()
        )
        assert collect_tuples(
            result_df.where("late > 0"), "hour_start", "max_delay_seconds"
        ) == [(at(2), 7 * 3600)]
