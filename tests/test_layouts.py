"""On a compacted store, queries for a few keys or days read few files, and pruning does not change results."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelftide import streaming
from shelftide.cli import COMMANDS
from shelftide.plans import analysis, catalog, crawl, maintenance
from shelftide.plans.crawl.tracking import RECORDED_OBSERVATIONS
from shelftide.session import FILE_BYTES_CONF, LOOKUP_KEYS_CONF
from shelftide.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_records, collect_tuples
from tests.support.exports import at, price_change, response
from tests.support.frames import get_final_plan, make_df, sum_scan_metric

_NON_ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def session(spark, **settings):
    new_session = spark.newSession()
    for name, value in settings.items():
        new_session.conf.set(name, value)
    return new_session


def make_compacted_store(spark, source, target, *tables):
    store = Store.for_job(spark, source, target)
    for table in tables:
        store.compact(table)
    store.commit()
    return store


def get_input_files(df):
    return {Path(urlparse(file).path) for file in df.inputFiles()}


def test_incremental_ingest_reads_only_matching_buckets(spark, export, target):
    def make_response(fetch_id, number, price):
        children = {
            "variants": [{"id": f"v{number}", "price": price}],
            "images": [{"id": f"i{number}"}],
        }
        return response(
            fetch_id, {"id": f"p{number}", "name": f"Lamp {price}"} | children
        )

    spark = session(spark, **{FILE_BYTES_CONF: "500"})
    updated_ids = range(0, 1200, 100)
    source = export(crawl_responses=[make_response(n, n, 10) for n in range(2000)])
    crawl.product_crawl_ingest(spark, source, target)
    prefixes = {
        "products": "p",
        "variants": "v",
        "images": "i",
        RECORDED_OBSERVATIONS.name: "v",
    }
    store = make_compacted_store(spark, source, target, *prefixes)

    # Deliberately corrupt the files of all other buckets so that reading any of them fails the job.
    original_contents = {}
    for table, prefix in prefixes.items():
        key = (
            "variant_external_id"
            if table == RECORDED_OBSERVATIONS.name
            else "external_id"
        )
        matching_df = store.read(table).where(
            F.col(key).isin([f"{prefix}{number}" for number in updated_ids])
        )
        required_files = {
            Path(urlparse(file).path)
            for (file,) in collect_tuples(matching_df.select(F.input_file_name()))
        }
        other_files = get_input_files(store.read(table)) - required_files
        assert len(other_files) > 5 * len(required_files)
        original_contents |= {file: file.read_bytes() for file in other_files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    source.add(
        crawl_responses=[
            make_response(5000 + number, number, 8) for number in updated_ids
        ]
    )
    outcomes_df = crawl.product_crawl_ingest(spark, source, target).where(
        "fetch_id >= 5000"
    )
    assert (
        collect_tuples(outcomes_df, "outcome", "price_changes") == [("updated", 1)] * 12
    )

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_tuples(store.reopen().read("variants").groupBy("price").count()) == [
        (8, 12),
        (10, 1988),
    ]
    [product] = collect_records(catalog.product_lookup(spark, target, ["p100"]))
    assert (
        product["name"],
        product["variants"][0]["price"],
        len(product["images"]),
    ) == ("Lamp 8", 8, 1)


def test_small_lookup_prunes_buckets_and_large_lookup_joins_without_shuffling_table(
    spark, export, target
):
    settings = {
        FILE_BYTES_CONF: "2000",
        LOOKUP_KEYS_CONF: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    spark = session(spark, **settings, **_NON_ADAPTIVE_CONF)
    store = make_compacted_store(
        spark, export(products=[{"id": n} for n in range(2000)]), target, "products"
    )

    def lookup_products(*product_ids):
        return store.read(
            "products",
            among=make_df(
                spark, "external_id string", [(n and f"p{n}",) for n in product_ids]
            ),
        )

    assert (
        collect_tuples(lookup_products(7, 7, None, 9999), "id") == [(7,)]
        and lookup_products().isEmpty()
    )
    assert re.search(
        r"SelectedBucketsCount: [12] out of \d\d", get_final_plan(lookup_products(7, 8))
    )
    large_lookup_df = lookup_products(*range(1, 500))
    assert large_lookup_df.count() == 499
    assert (
        "Bucketed: true" in get_final_plan(large_lookup_df)
        and get_final_plan(large_lookup_df).count("Exchange") == 1
    )


def test_changed_keys_are_broadcast_only_below_threshold(spark, export, target):
    store = Store.for_job(spark, export(), target)

    def upsert_and_check_broadcast(run, key_count):
        store.commit(
            change={"visits": spark.range(key_count).withColumn("visit", F.lit(run))}
        )
        return "Broadcast" in get_final_plan(
            store.read("visits").groupBy("visit").count()
        )

    upsert_and_check_broadcast(1, 150_000)
    assert upsert_and_check_broadcast(2, 10)
    assert not upsert_and_check_broadcast(3, 100_000)
    store.compact("visits")
    store.commit()
    assert upsert_and_check_broadcast(4, 10)
    assert collect_tuples(store.read("visits").groupBy("visit").count()) == [
        (1, 50_000),
        (3, 99_990),
        (4, 10),
    ]


def test_reports_prune_day_partitions_and_compaction_rewrites_only_affected_days(
    spark, export, target
):
    spark = session(spark, **_NON_ADAPTIVE_CONF)
    source = export(
        products=[{"id": 1}],
        price_histories=[price_change(n, -n, at(-12 * n)) for n in range(1, 181)],
    )
    store = make_compacted_store(spark, source, target, "price_histories")
    trend_df = analysis.daily_price_trend(spark, target, at(seconds=-0.000001))
    assert sum_scan_metric(trend_df, "numFiles") == 30
    assert collect_records(trend_df) == collect_records(
        analysis.daily_price_trend(spark, source, at(seconds=-0.000001))
    )
    assert re.search(
        r"PartitionFilters: \[isnotnull\(day",
        get_final_plan(analysis.biggest_price_drops(spark, target)),
    )

    def write_and_get_rewritten_partitions(**row_by_mode):
        files_before = get_input_files(store.reopen().read("price_histories"))
        [(mode, row)] = row_by_mode.items()
        df = Store(spark, export(price_histories=[row])).read("price_histories")
        store.reopen().commit(**{mode: {"price_histories": df}})
        expected = collect_records(
            store.reopen().during("price_histories", at(-500), at(0))
        )
        maintenance.store_compaction(spark, target)
        assert (
            collect_records(store.reopen().during("price_histories", at(-500), at(0)))
            == expected
        )
        return sorted(
            file.parent.name
            for file in get_input_files(store.reopen().read("price_histories"))
            - files_before
        )

    assert write_and_get_rewritten_partitions(append=price_change(900, 5, at(-30))) == [
        "day=2025-06-18"
    ]
    assert write_and_get_rewritten_partitions(change=price_change(1, 5, at(-1000))) == [
        "day=2025-05-09",
        "day=2025-06-19",
    ]
    assert store.reopen().read("price_histories").count() == 181


def test_lookup_skips_row_groups_using_min_max_stats_and_bloom_filters(
    spark, export, target
):
    spark = session(spark, **{FILE_BYTES_CONF: "200000"}, **_NON_ADAPTIVE_CONF)
    history = [
        price_change(n, -5, at(seconds=n), product_id=n * 7919 % 10_000 * 2)
        for n in range(10_000)
    ]
    make_compacted_store(
        spark, export(price_histories=history), target, "price_histories"
    )
    match_df = analysis.product_price_history(spark, target, [7919 * 2])
    assert (
        collect_tuples(match_df, "history_id") == [(1,)]
        and 0 < sum_scan_metric(match_df, "numOutputRows") < 1000
    )
    # No product has an odd ID, but nearly all of these fall within some row group's min/max range.
    no_match_df = analysis.product_price_history(spark, target, range(1, 20_000, 1000))
    assert (
        no_match_df.isEmpty() and sum_scan_metric(no_match_df, "numOutputRows") < 2500
    )


def test_state_keyed_by_timestamp_survives_compaction(spark, export, target):
    source = export(price_histories=[price_change(1, -40, at(0))])
    streaming.stream_anomaly_windows(spark, source, target)
    maintenance.store_compaction(spark, target)
    source.add(price_histories=[price_change(2, -90, at(0))])
    assert (
        collect_tuples(
            streaming.stream_anomaly_windows(spark, source, target), "anomaly_count"
        )
        == [(2,)] * 24
    )


@pytest.mark.parametrize(
    "name",
    "alert_request_job notification_service_job price_drop_alert_job product_lookup_job stream_day_closing".split(),
)
def test_job_returns_same_result_on_migrated_store(spark, export, target, name):
    spark = session(spark, **{FILE_BYTES_CONF: "2000"})
    source = export(**generate_edge_case_tables(7))
    maintenance.store_migration(spark, source, target)
    assert_matches_sql(COMMANDS[name](spark, target, target), source, name)
