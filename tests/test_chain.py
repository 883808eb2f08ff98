"""Tests for streaming stages chained through Spark's file sink."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import monotonic, sleep

import pytest

from shelftide import streaming
from shelftide.plans import crawl
from shelftide.sources.files import Folder
from shelftide.sources.readers import get_reader_positions
from shelftide.sources.schemas import ALERTS_TOPIC, GENERATED_ID_RANGE, UPDATES_TOPIC
from shelftide.sources.store import Store
from shelftide.streaming.chain import TOPICS
from shelftide.streaming.runner import Feed
from tests.support.compare import collect_tuples
from tests.support.exports import at, request, response
from tests.support.frames import get_final_plan
from tests.test_streams import ONE_FOLLOWED_PRODUCT, make_price_response


def test_chain_tolerates_replayed_batches_and_orphaned_files(spark, export, target):
    source = export(
        **ONE_FOLLOWED_PRODUCT, crawl_responses=[make_price_response(1, 80)]
    )
    streaming.personal_notification_job(spark, source, target)
    # Simulate each query crashing just before its checkpoint commit, and a lost task leaving an orphaned file.
    commit_dirs = list(Path(target).glob("_streams/*/commits"))
    assert len(commit_dirs) == 5
    for file in [file for commit_dir in commit_dirs for file in commit_dir.iterdir()]:
        file.unlink()
    for file in list(Path(target, TOPICS).glob("*/*.parquet")):
        file.with_stem(f"{file.stem}-stray").write_bytes(file.read_bytes())

    source.add(crawl_responses=[make_price_response(30, 79)])
    notifications_df = streaming.personal_notification_job(spark, source, target)
    assert collect_tuples(notifications_df, "fetch_id", "recency", "user_id") == [
        (1, 1, 7),
        (30, 2, 7),
    ]
    updates_df, alerts_df = (
        spark.read.parquet(f"{target}/{TOPICS}/{topic}")
        for topic in (UPDATES_TOPIC, ALERTS_TOPIC)
    )
    assert collect_tuples(updates_df, "msg_key", "published_at") == [
        ("p1", at(1)),
        ("p1", at(30)),
    ]
    published = [
        (key, json.loads(payload)["new_price"])
        for key, payload in collect_tuples(alerts_df, "msg_key", "payload")
    ]
    assert published == [("price-drop-7-1", 80.0)] * 2


def test_imported_notifications_are_filtered_at_file_scan(spark, export, target):
    # The duplicate response and the null body are synthetic cases added for this test.
    responses = [
        make_price_response(1, 80),
        make_price_response(1, 80),
        response(2, None),
    ]
    imported_notification = {"id": 1, "user_id": 7, "product_id": 1}
    source = export(
        **ONE_FOLLOWED_PRODUCT,
        crawl_responses=responses,
        notifications=[imported_notification],
    )
    notifications_df = streaming.personal_notification_job(spark, source, target)
    scans = [
        line
        for line in get_final_plan(notifications_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all(f">= {GENERATED_ID_RANGE.start}" in scan for scan in scans)
    assert collect_tuples(notifications_df, "fetch_id", "recency", "user_id") == [
        (1, 1, 7)
    ]


def test_batch_limit_preserves_order_of_requests_and_documents_from_another_job(
    spark, export, target
):
    source = export(
        **ONE_FOLLOWED_PRODUCT,
        crawl_responses=[make_price_response(hour, 100) for hour in (1, 2, 3)],
    )
    source.add(
        api_requests=[request(9, "delete_alert", user_id=7, product_id=1)],
        crawl_responses=[make_price_response(10, 50)],
    )
    crawl.product_crawl_ingest(spark, source, target)
    assert streaming.personal_notification_job(
        spark, source, target, Feed(batch_limit=1)
    ).isEmpty()


def test_topic_folder_is_shared_across_stores_and_rejects_second_publisher(
    spark, export, target
):
    source = export(crawl_responses=[make_price_response(1, 80)])
    feed = Feed(topic_folder=f"{target}-topics")
    published_df = streaming.stream_product_updates(spark, source, target, feed)
    assert collect_tuples(published_df) == [(1, "p1", "Lamp", False, at(1))]
    intake_df = streaming.stream_intake_report(
        spark, export(), f"{target}-elsewhere", feed
    )
    assert collect_tuples(intake_df, "topic", "on_time") == [(UPDATES_TOPIC, 1)]
    with pytest.raises(FileExistsError, match="Another query"):
        streaming.stream_product_updates(spark, source, f"{target}-rival", feed)


def test_long_running_chain_notifies_on_new_response(spark, export, target):
    def wait_until(condition):
        deadline = monotonic() + 400
        while not condition():
            assert monotonic() < deadline and not job_future.done()
            sleep(1)

    source = export(**ONE_FOLLOWED_PRODUCT)
    session = spark.newSession()
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            streaming.personal_notification_job,
            session,
            source,
            target,
            Feed(every="2 seconds"),
        )
        try:
            wait_until(lambda: len(session.streams.active) == 5)
            source.add(crawl_responses=[make_price_response(1, 80)])
            wait_until(lambda: not Store(spark, target).read("notifications").isEmpty())
            last_run = Store(spark, target).run
            wait_until(
                lambda: min(
                    run for *_, run in get_reader_positions(Folder(spark, target))
                )
                >= last_run
            )
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_tuples(job_future.result(), "fetch_id", "user_id") == [(1, 7)]
