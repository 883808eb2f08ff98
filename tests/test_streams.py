"""Tests that streaming results are independent of batch boundaries and restarts."""

import json
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from time import monotonic, sleep

import pytest

from shelftide import streaming
from shelftide.plans import crawl, maintenance
from shelftide.sources.arrivals import BEHIND_WATERMARK, late_table_name
from shelftide.sources.schemas import (
    ALERTS_TOPIC,
    PAYLOAD_SCHEMAS,
    PRIORITIES_TOPIC,
    UPDATES_TOPIC,
)
from shelftide.sources.store import Store
from shelftide.streaming import alerts, chain, changes, messages
from shelftide.streaming.runner import Feed, Stream
from tests.support.awkward import generate_edge_case_tables
from tests.support.background import start_background_checks
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.exports import Export, at, message, price_change, request, response
from tests.support.failures import stopping_at_commit

TIME_SORT_KEYS = {
    "crawl_responses": itemgetter("fetched_at", "fetch_id"),
    "topic_messages": itemgetter("published_at", "msg_offset"),
    "price_histories": itemgetter("created_at", "id"),
    "api_requests": itemgetter("received_at", "request_id"),
}
TIME_ORDERED_JOBS = {
    "price_drop_alert_job": ["topic_messages"],
    "stream_custom_alerts": ["topic_messages"],
    "stream_drop_cooldown": ["price_histories"],
    "stream_variant_changes": ["crawl_responses"],
    "stream_unannounced_changes": ["price_histories", "topic_messages"],
    "stream_day_closing": ["price_histories", "stock_histories"],
    "stream_intake_report": ["topic_messages"],
}
# These jobs use arrival order rather than event-time order.
SEQUENCE_KEYS = {
    "stream_day_closing": itemgetter("id"),
    "stream_intake_report": itemgetter("msg_offset"),
}
TOTALLY_ORDERED_JOBS = {
    "personal_notification_job": ["crawl_responses"],
    "notification_service_job": ["api_requests"],
}
ORDER_INDEPENDENT_JOBS = {
    "notification_ingest_job": ["topic_messages"],
    "stream_current_priorities": ["topic_messages"],
    "stream_dead_letters": ["topic_messages"],
    "stream_daily_trends": ["price_histories", "stock_histories"],
    "stream_anomaly_windows": ["price_histories", "stock_histories"],
    "stream_trend_flags": ["price_histories", "stock_histories"],
    "stream_variant_state": ["crawl_responses"],
}
ONE_FOLLOWED_PRODUCT = {
    "products": [{"id": 1}],
    "variants": [{"id": 1, "product_id": 1, "price": 100.0, "stock_count": 0}],
    "users": [{"id": 7}, {"id": 8}],
    "user_favorites": [{"id": 1, "user_id": 7, "product_id": 1}],
}


def make_price_response(hour, price):
    return response(
        hour, {"id": "p1", "name": "Lamp", "variants": [{"id": "v1", "price": price}]}
    )


def split_into_batches(tables, job_name):
    """Pop a job's streaming inputs from ``tables`` and split them into three batches.

    Two inputs are split at different points so that each runs ahead of the other in turn.
    """
    batches = [{}, {}, {}]
    for table, split_points in zip(
        (TIME_ORDERED_JOBS | ORDER_INDEPENDENT_JOBS)[job_name],
        [(0, 0.5, 0.6, 1), (0, 0.3, 0.8, 1)],
    ):
        rows = tables.pop(table)
        if job_name in TIME_ORDERED_JOBS:
            rows.sort(key=SEQUENCE_KEYS.get(job_name) or TIME_SORT_KEYS[table])
        for batch, start, end in zip(batches, split_points, split_points[1:]):
            batch[table] = rows[int(start * len(rows)) : int(end * len(rows))]
    return batches


@pytest.fixture(scope="module")
def run_with_stops(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run(name):
        tables = generate_edge_case_tables(8)
        first, second, third = split_into_batches(tables, name)
        source = Export.create(base_dir / name / "source", **tables, **first)
        target = str(base_dir / name / "store")
        job = getattr(streaming, name)
        with stopping_at_commit(target, after_publishing=True):
            job(spark, source, target)
        source.add(**second)
        with stopping_at_commit(target):
            job(spark, source, target)
        source.add(**third)
        assert_matches_sql(job(spark, source, target), source, name)

    yield from start_background_checks(request, run)


@pytest.fixture(scope="module")
def run_file_by_file(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("unsorted")

    def run(name):
        tables = generate_edge_case_tables(8)
        stream_inputs = {
            table: tables.pop(table)
            for table in (TIME_ORDERED_JOBS | TOTALLY_ORDERED_JOBS)[name]
        }
        first, *remaining = (
            {table: rows[part::3] for table, rows in stream_inputs.items()}
            for part in range(3)
        )
        source = Export.create(base_dir / name / "source", **tables, **first)
        target = str(base_dir / name / "store")
        for batch in remaining:
            source.add(**batch)
        job = getattr(streaming, name)
        with stopping_at_commit(target, 1 if name == "stream_variant_changes" else 2):
            job(spark, source, target, Feed(batch_limit=1))
        assert_matches_sql(
            job(spark, source, target, Feed(batch_limit=1)), source, name
        )

    yield from start_background_checks(request, run)


@pytest.mark.parametrize("name", TOTALLY_ORDERED_JOBS | TIME_ORDERED_JOBS)
def test_batch_limit_on_unsorted_files_does_not_change_result(run_file_by_file, name):
    run_file_by_file(name=name)


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "topic_messages.parquet").mkdir()
    assert streaming.stream_current_priorities(spark, str(tmp_path)).isEmpty()


def test_batch_is_retried_after_concurrent_write_conflict(spark, export, target):
    store = Store.for_job(spark, export(users=[{"id": 1}]), target)
    concurrent_writers = [store.reopen()]

    def append_user_ids(batch_store, users_df):
        batch_store.stage(append={"notes": users_df.select("id")})
        if concurrent_writers:
            concurrent_writers.pop().commit(append={"notes": spark.range(7, 8)})

    stream = Stream(store, "noting")
    final_store = stream.run(stream.table("users"), append_user_ids)
    assert collect_tuples(final_store.read("notes")) == [(1,), (7,)]


def test_stream_with_trigger_interval_picks_up_new_files_and_commits(
    spark, export, target
):
    def wait_for_batch(batch_id):
        deadline = monotonic() + 120
        while (
            Store(spark, target).mark(f"{messages.CURRENT_PRIORITIES.name} batch")
            != batch_id
        ):
            assert monotonic() < deadline and not future.done()
            sleep(0.2)

    source = export(
        topic_messages=[
            message(0, PRIORITIES_TOPIC, {"product_id": "p1", "priority": 1})
        ]
    )
    session = spark.newSession()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_current_priorities,
            session,
            source,
            target,
            Feed(every="1 second"),
        )
        try:
            wait_for_batch(0)
            source.add(
                topic_messages=[
                    message(1, PRIORITIES_TOPIC, {"product_id": "p1", "priority": 9})
                ]
            )
            wait_for_batch(1)
            record = message(2, PRIORITIES_TOPIC, {"product_id": "p2", "priority": 3})
            queued_df = Store(spark, export(topic_messages=[record])).read(
                "topic_messages"
            )
            Store(spark, target).commit(append={PRIORITIES_TOPIC: queued_df})
            wait_for_batch(2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_tuples(future.result(), "priority", "tier") == [
        (3, "regular"),
        (9, "high"),
    ]


def test_late_observation_is_routed_to_late_table(spark, export, target):
    def make_response(hour, price):
        return response(hour, {"id": "p1", "variants": [{"id": "v1", "price": price}]})

    source = export(crawl_responses=[make_response(1, 10), make_response(3, 30)])
    streaming.stream_variant_changes(spark, source, target)
    source.add(
        crawl_responses=[
            make_response(2, 20),
            make_response(3, 30),
            make_response(4, 40),
        ]
    )
    result_df = streaming.stream_variant_changes(spark, source, target)
    assert collect_tuples(result_df, "previous_price", "new_price") == [
        (10, 30),
        (30, 40),
    ]
    assert collect_tuples(
        Store(spark, target).read(changes.LATE_OBSERVATIONS), "fetch_id"
    ) == [(2,)]


def test_alert_job_publishes_alerts_and_quarantines_invalid_updates(
    spark, export, target
):
    payloads = [
        {"external_id": "p1"},
        {"external_id": "gone"},
        {"external_id": "p1", "last_updated": "soon"},
    ]
    source = export(
        products=[{"id": 1}],
        variants=[{"id": 1, "product_id": 1}],
        user_favorites=[{"id": 1, "user_id": 7, "product_id": 1}],
        price_histories=[price_change(1, -50, at(-20)), price_change(2, -10, at(-15))]
        + [price_change(n, -9.99, at(-n)) for n in range(3, 12)],
        topic_messages=[
            message(n, UPDATES_TOPIC, payload) for n, payload in enumerate(payloads)
        ],
    )
    assert collect_tuples(
        streaming.price_drop_alert_job(spark, source, target), "history_id"
    ) == [(2,)]
    store = Store(spark, target)
    [(key, payload)] = collect_tuples(store.read(ALERTS_TOPIC), "msg_key", "payload")
    assert (
        key == "price-drop-7-1"
        and list(json.loads(payload)) == PAYLOAD_SCHEMAS[ALERTS_TOPIC].names
    )
    rejected = collect_tuples(
        store.read(alerts.REJECTED_UPDATES), "msg_offset", "reason"
    )
    assert rejected == [(1, "unknown_product"), (2, "malformed")]


def test_ingested_notifications_get_unique_ids(spark, export, target):
    alert = {"user_id": 7, "product_id": 1}
    first_batch = [message(n, ALERTS_TOPIC, alert) for n in range(3)]
    source = export(notifications=[{"id": 40, **alert}], topic_messages=first_batch)
    source.add(topic_messages=[message(n, ALERTS_TOPIC, alert) for n in range(2, 5)])
    streaming.notification_ingest_job(spark, source, target, Feed(batch_limit=1))
    ids = collect_tuples(Store(spark, target).read("notifications"), "id")
    assert len(set(ids)) == len(ids) == 6 and min(ids) == (40,)


def test_valid_messages_are_written_to_a_typed_table_per_topic(spark, export, target):
    priority = message(0, PRIORITIES_TOPIC, {"product_id": "p1"})
    update = message(
        0,
        UPDATES_TOPIC,
        {"external_id": "p2", "last_updated": "2025-06-20T03:00:00+03:00"},
    )
    assert streaming.stream_dead_letters(
        spark, export(topic_messages=[priority, priority, update]), target
    ).isEmpty()
    store = Store(spark, target)
    assert collect_tuples(
        store.read(messages.decoded_table(PRIORITIES_TOPIC)), "product_id", "priority"
    ) == [("p1", 0)]
    assert collect_tuples(
        store.read(messages.decoded_table(UPDATES_TOPIC)), "external_id", "last_updated"
    ) == [("p2", at(0))]


def test_anomalies_are_counted_regardless_of_lateness(spark, export, target):
    source = export(
        price_histories=[price_change(1, -40, at(0)), price_change(2, -40, at(2400))]
    )
    streaming.stream_anomaly_windows(spark, source, target)
    source.add(price_histories=[price_change(3, -90, at(0))])
    windows_df = streaming.stream_anomaly_windows(spark, source, target)
    expected = [(at(hour), 2, -90) for hour in range(24)] + [
        (at(2400 + hour), 1, -40) for hour in range(24)
    ]
    assert (
        collect_tuples(windows_df, "window_end", "anomaly_count", "extreme") == expected
    )


@pytest.mark.parametrize(
    "name, step, row_id",
    [
        ("price_drop_alert_job", "update_alerts_updates", "id"),
        ("stream_custom_alerts", "custom_alerts_updates", "id"),
        ("stream_drop_cooldown", "drop_alerts_changes", "history_id"),
        ("stream_unannounced_changes", "announceable_changes", "history_id"),
    ],
)
def test_late_table_records_late_rows_but_not_duplicates(
    spark, export, target, name, step, row_id
):
    def make_batch(*hours):
        updates = [
            message(hour, UPDATES_TOPIC, {"external_id": "p1"}) for hour in hours
        ]
        return {
            "topic_messages": updates,
            "price_histories": [price_change(hour, -50, at(hour)) for hour in hours],
        }

    source = export(**ONE_FOLLOWED_PRODUCT, **make_batch(0, 60))
    getattr(streaming, name)(spark, source, target)
    source.add(**make_batch(30, 90))
    source.add(topic_messages=make_batch(0)["topic_messages"])
    getattr(streaming, name)(spark, source, target)
    assert collect_tuples(
        Store(spark, target).read(late_table_name(step)), row_id, "reason"
    ) == [(30, BEHIND_WATERMARK)]


def test_streams_consume_job_commits_across_restarts_and_compaction(
    spark, export, target
):
    source = export(
        **ONE_FOLLOWED_PRODUCT, crawl_responses=[make_price_response(1, 80)]
    )
    crawl.product_crawl_ingest(spark, source, target)
    for job in (streaming.price_drop_alert_job, streaming.notification_ingest_job):
        for after_publishing in (False, True):
            with stopping_at_commit(target, after_publishing=after_publishing):
                job(spark, target, target)

    source.add(crawl_responses=[make_price_response(30, 40)])
    with stopping_at_commit(target):
        crawl.product_crawl_ingest(spark, source, target)
    crawl.product_crawl_ingest(spark, source, target)
    maintenance.store_compaction(spark, target)
    streaming.price_drop_alert_job(spark, target, target)
    first = "Price drop alert: Lamp is now 80.00 (was 100.00, 20.0% discount)"
    second = "Price drop alert: Lamp is now 40.00 (was 80.00, 50.0% discount)"
    notifications_df = streaming.notification_ingest_job(spark, target, target)
    assert collect_tuples(notifications_df, "delivered_at", "message") == [
        (at(1), first),
        (at(30), second),
        (at(30), first),
    ]
    assert (
        len(collect_tuples(streaming.stream_daily_trends(spark, target), "change_date"))
        == 2
    )


def test_notifications_use_alerts_active_at_event_time(spark, export, target):
    def make_create_request(request_id, user_id, percent):
        return request(
            request_id,
            "create_alert",
            user_id=user_id,
            product_id=1,
            discount_percent=percent,
        )

    source = export(
        **ONE_FOLLOWED_PRODUCT,
        api_requests=[make_create_request(0, 8, 40.0)],
        crawl_responses=[make_price_response(1, 80)],
    )
    # Each attempt commits one more stage before it is interrupted.
    for _ in range(3):
        with stopping_at_commit(target, after_publishing=True):
            streaming.personal_notification_job(spark, source, target)
    delete_request = request(2, "delete_alert", user_id=7, product_id=1)
    source.add(
        api_requests=[delete_request, make_create_request(-1, 7, 90.0)],
        crawl_responses=[make_price_response(30, 40), make_price_response(0, 1)],
    )
    notifications_df = streaming.personal_notification_job(spark, source, target)
    assert collect_tuples(
        notifications_df, "fetch_id", "recency", "user_id", "threshold"
    ) == [(1, 1, 7, 10.0), (30, 1, 8, 40.0)]

    store = Store(spark, target)
    assert collect_tuples(
        store.live("price_alerts"), "user_id", "discount_percent"
    ) == [(7, 90.0), (8, 40.0)]
    assert collect_tuples(store.read(chain.LATE_REQUESTS), "request_id") == [(-1,)]
    assert collect_tuples(
        store.read(late_table_name("personal_alerts_documents")), "fetch_id"
    ) == [(0,)]
    assert (
        store.read(ALERTS_TOPIC).count() == 2
        and streaming.notification_ingest_job(spark, source, target).isEmpty()
    )
