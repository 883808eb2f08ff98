"""Tests for streaming reports: handover audits, state store contents, and findings from running totals."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelftide import streaming
from shelftide.plans import analysis, crawl, maintenance
from shelftide.plans.crawl.cycle import claim_analysis
from shelftide.session import HOT_KEY_ROWS_CONF, SETTINGS
from shelftide.sources.schemas import ALERTS_TOPIC, UPDATES_TOPIC
from shelftide.sources.store import Store
from shelftide.streaming.runner import Feed
from shelftide.streaming.totals import PRICES
from tests.support.compare import assert_same_records, collect_records, collect_tuples
from tests.support.exports import at, message, price_change
from tests.support.failures import stopping_at_commit
from tests.support.frames import get_final_plan
from tests.test_streams import ONE_FOLLOWED_PRODUCT, make_price_response

ANALYZER = "crawl_alerts analyzer"
NOTIFIER = "crawl_alerts notifier"
UPDATE_PUBLISHER = f"{UPDATES_TOPIC} publisher"
ALERT_PUBLISHER = f"{ALERTS_TOPIC} publisher"


def get_audit_discrepancies(spark, target):
    """Return the audit's nonzero discrepancy counts, keyed by (stage, metric)."""
    metrics = "waiting", "repeated", "unexpected", "erased"
    totals_df = (
        streaming.handover_audit(spark, target)
        .groupBy("stage")
        .agg(*(F.sum(n).alias(n) for n in metrics))
    )
    return {
        (row["stage"], name): row[name]
        for row in collect_records(totals_df)
        for name in metrics
        if row[name]
    }


def test_audit_reports_backlog_by_stage_until_pipeline_catches_up(
    spark, export, target
):
    source = export(
        **ONE_FOLLOWED_PRODUCT,
        crawl_responses=[make_price_response(1, 80), make_price_response(30, 80)],
    )
    crawl.product_crawl_ingest(spark, source, target)
    backlog_df = streaming.handover_audit(spark, target).where("waiting > 0")
    assert collect_tuples(backlog_df, "stage", "oldest_waiting_at") == [
        (UPDATE_PUBLISHER, at(1)),
        (UPDATE_PUBLISHER, at(30)),
    ]
    for commit, stage in enumerate((ANALYZER, NOTIFIER), 1):
        with stopping_at_commit(target, commit):
            streaming.crawl_to_notification(spark, source, target)
        assert get_audit_discrepancies(spark, target) == {(stage, "waiting"): 2}
    streaming.crawl_to_notification(spark, source, target)
    stages = sorted(("crawler", UPDATE_PUBLISHER, ANALYZER, ALERT_PUBLISHER, NOTIFIER))
    expected = [
        (stage, at(hour).date(), 1, 1, 0, 0, 0, 0, None)
        for stage in stages
        for hour in (1, 30)
    ]
    assert collect_tuples(streaming.handover_audit(spark, target)) == expected


def test_audit_detects_duplicate_and_modified_records(spark, export, target):
    streaming.crawl_to_notification(
        spark,
        export(**ONE_FOLLOWED_PRODUCT, crawl_responses=[make_price_response(1, 80)]),
        target,
    )
    # Simulate corruption: duplicate a notification and change a queued record after it was published.
    store = Store(spark, target)
    modified_df = store.read(UPDATES_TOPIC).withColumn("payload", F.lit("{}"))
    store.commit(
        {UPDATES_TOPIC: modified_df},
        append={"notified_crawl_alerts": store.read("notified_crawl_alerts")},
    )
    expected = (
        (NOTIFIER, "repeated"),
        (UPDATE_PUBLISHER, "waiting"),
        (UPDATE_PUBLISHER, "unexpected"),
    )
    assert get_audit_discrepancies(spark, target) == dict.fromkeys(expected, 1)


def test_audit_parses_each_alert_once_without_encoding_records(spark, export, target):
    streaming.crawl_to_notification(
        spark,
        export(**ONE_FOLLOWED_PRODUCT, crawl_responses=[make_price_response(1, 80)]),
        target,
    )
    audit_df = streaming.handover_audit(spark, target)
    plan = get_final_plan(audit_df)
    assert plan.count("from_json(") == 1 and "md5(" not in plan
    assert collect_tuples(audit_df, "sent", "passed_on") == [(1, 1)] * 5


def test_audit_distinguishes_erased_account_records_from_lost_records(
    spark, export, target
):
    streaming.crawl_to_notification(
        spark,
        export(**ONE_FOLLOWED_PRODUCT, crawl_responses=[make_price_response(1, 80)]),
        target,
    )
    maintenance.erasure_sweep_job(
        spark,
        export(users=[{"id": 7, "updated_at": at(5), "deleted_at": at(5)}]),
        target,
    )
    assert get_audit_discrepancies(spark, target) == {(ALERT_PUBLISHER, "erased"): 1}


def test_state_keeps_latest_observation_regardless_of_arrival_order(
    spark, export, target
):
    spark = spark.newSession()
    provider_conf = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider_conf, SETTINGS[provider_conf])
    source = export(
        crawl_responses=[make_price_response(1, 90), make_price_response(9, 70)]
    )
    streaming.stream_variant_changes(spark, source, target)
    source.add(crawl_responses=[make_price_response(5, 80)])
    assert collect_tuples(streaming.stream_variant_state(spark, source, target)) == [
        ("p1", "v1", 9, 70, 0, at(9))
    ]
    assert streaming.remembered_variants(spark, target, ["p2"]).isEmpty()
    assert collect_tuples(
        streaming.stream_state_sizes(spark, target), "stream", "keys"
    ) == [("variant_changes", 1)]


def test_running_cooldowns_include_hot_keys_and_expire_after_one_day(
    spark, export, target
):
    spark = spark.newSession()
    spark.conf.set(HOT_KEY_ROWS_CONF, "3")
    drop_hours = {1: [0, 25], 2: [26], 3: [20, 40], 4: range(0, 51, 10)}
    drops = [
        price_change(100 * product + n, -50, at(n), product)
        for product, hours in drop_hours.items()
        for n in hours
    ]
    source = export(
        products=[{"id": n} for n in drop_hours],
        variants=[{"id": 1, "product_id": 1}],
        price_histories=drops,
    )
    streaming.stream_drop_cooldown(spark, source, target)
    assert collect_tuples(streaming.running_cooldowns(spark, target)) == [
        (2, at(26), at(50)),
        (4, at(30), at(54)),
    ]
    assert collect_tuples(
        streaming.running_cooldowns(spark, target, [1, 2]), "product_id"
    ) == [(2,)]
    sizes_df = streaming.stream_state_sizes(spark, target)
    assert collect_tuples(sizes_df, "keys", "keys_with_timeout", "next_timeout_at") == [
        (4, 4, at(49, 0.001))
    ]


@pytest.mark.parametrize("window, expiring", [(None, 0), ("14 days", 3)])
def test_state_sizes_report_whether_deduplication_keys_expire(
    spark, export, target, window, expiring
):
    source = export(
        topic_messages=[
            message(offset, ALERTS_TOPIC, {"user_id": 7}) for offset in (1, 2, 2, 3)
        ]
    )
    streaming.notification_ingest_job(
        spark, source, target, Feed(redelivery_window=window)
    )
    [size] = collect_records(streaming.stream_state_sizes(spark, target))
    assert (size["partitions"], size["keys"], size["keys_with_timeout"]) == (
        8,
        3,
        expiring,
    )


@pytest.mark.parametrize(
    "name",
    [
        "handover_audit",
        "remembered_variants",
        "running_cooldowns",
        "stream_state_sizes",
    ],
)
def test_report_raises_when_no_job_has_run(spark, export, name):
    with pytest.raises(FileNotFoundError):
        getattr(streaming, name)(spark, export())


def test_incremental_hourly_analysis_does_not_read_old_partitions(
    spark, export, target
):
    history = [price_change(n, 10, at(-24 * n)) for n in range(3, 12)]
    maintenance.store_migration(
        spark, export(products=[{"id": 1}], price_histories=history), target
    )
    assert collect_tuples(
        streaming.stream_hourly_analysis(spark, target, target, at(0)), "measure"
    ) == [(10,)]

    # Corrupt the old daily partitions so that reading any of them would fail the job.
    old_files = list(Path(target).glob("run=*/table=price_histories/*/day=*/*.parquet"))
    assert len(old_files) == 9
    for file in old_files:
        file.write_bytes(bytes(file.stat().st_size))
    incoming_store = Store(
        spark,
        export(
            price_histories=[
                price_change(20, -40, at(0.5)),
                price_change(21, 16, at(-1000)),
            ]
        ),
    )
    Store(spark, target).commit(
        append={"price_histories": incoming_store.read("price_histories")}
    )
    findings_df = streaming.stream_hourly_analysis(spark, target, target, at(1))
    assert collect_tuples(findings_df, "finding", "measure") == [
        ("rising_price", 6),
        ("sudden_drop", -40),
    ]
    assert [claim_analysis(Store(spark, target), at(hour)) for hour in (1.5, 2)] == [
        False,
        True,
    ]


def test_running_totals_match_full_scan_after_upserts_and_for_earlier_as_of(
    spark, export, target
):
    history = [price_change(n, n, at(n), product_id=n % 4) for n in range(12)]
    history.append(price_change(12, 0, at(0), product_id=4, change_percent=None))
    streaming.stream_trend_flags(
        spark,
        export(products=[{"id": n} for n in range(6)], price_histories=history),
        target,
    )
    corrected = price_change(1, -80, at(1), updated_at=at(50))
    reassigned = price_change(2, 2, at(2), 5, updated_at=at(50))
    next_export = export(
        price_histories=[
            corrected,
            reassigned,
            price_change(13, 30, at(3), product_id=3),
        ]
    )
    maintenance.export_merge(spark, next_export, target)
    maintenance.store_compaction(spark, target)
    for as_of in (at(11), at(6)):
        flags_df = streaming.stream_trend_flags(spark, next_export, target, as_of=as_of)
        assert_same_records(
            collect_records(flags_df),
            collect_records(analysis.product_trend_flags(spark, target, as_of)),
        )
    assert collect_tuples(Store(spark, target).read(PRICES.restated)) == [
        (1,),
        (2,),
        (5,),
    ]
