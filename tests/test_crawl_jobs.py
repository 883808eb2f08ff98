import json
import re
from datetime import timedelta

import pytest

from shelftide.plans import alerts, catalog, crawl
from shelftide.plans.analysis.findings import SUMMARIES_TABLE
from shelftide.plans.crawl import discovery, fetch_list, ingest, scheduling, upserts
from shelftide.plans.crawl.tracking import RECORDED_OBSERVATIONS
from shelftide.plans.notifications.upkeep import CLEANUPS_TABLE
from shelftide.sources.arrivals import late_table_name
from shelftide.sources.responses import decode_responses, materialize_decoded
from shelftide.sources.schemas import (
    CRAWLED_SCHEMAS,
    LINK_SCHEMAS,
    PRIORITIES_TOPIC,
    UPDATES_TOPIC,
)
from shelftide.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_records,
    collect_records,
    get_sql_records,
    collect_tuples,
)
from tests.support.exports import (
    LONG_AGO,
    Export,
    at,
    message,
    price_change,
    request,
    response,
)
from tests.support.failures import stopping_at_commit
from tests.support.frames import get_final_plan


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    """Return the source, store and outcomes after ingesting two batches, with one failed run and one no-op rerun."""
    tables = generate_edge_case_tables(2)
    responses = sorted(
        tables.pop("crawl_responses"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    source = Export.create(
        tmp_path_factory.mktemp("source"), **tables, crawl_responses=responses[:130]
    )
    target = str(tmp_path_factory.mktemp("store"))
    crawl.product_crawl_ingest(spark, source, target)
    source.add(crawl_responses=responses[120:])
    with stopping_at_commit(target):
        crawl.product_crawl_ingest(spark, source, target)
    crawl.product_crawl_ingest(spark, source, target)
    return (
        source,
        Store(spark, target),
        crawl.product_crawl_ingest(spark, source, target),
    )


def test_incremental_ingest_matches_single_run(ingested):
    source, _, outcomes = ingested
    assert_matches_sql(outcomes, source, "product_crawl_ingest")


def test_ingest_upserts_latest_entities_and_preserves_ids(ingested):
    source, store, _ = ingested
    products = {
        row["external_id"]: row for row in collect_records(store.read("products"))
    }
    categories = dict(collect_tuples(store.read("categories"), "id", "external_id"))
    expected = get_sql_records(source, "product_upsert")
    assert len(products) == len(expected)
    for row in expected:
        stored = products[row["external_id"]]
        assert row["stored_id"] in (None, stored["id"])
        assert categories.get(stored["category_id"]) == (
            row["category_external_id"] or None
        )
        assert all(
            stored[column] == row[column] for column in stored.keys() & row.keys()
        )

    variants = {
        row["external_id"]: row for row in collect_records(store.read("variants"))
    }
    assert len(variants) == store.read("variants").count()
    for row in get_sql_records(source, "variant_upsert"):
        stored = variants[row["variant_external_id"]]
        belongs_to_product = (
            stored["product_id"] == products[row["product_external_id"]]["id"]
        )
        if row["outcome"] == "refused":
            assert not belongs_to_product
            continue
        assert belongs_to_product or stored["deleted_at"]
        assert row["stored_id"] in (None, stored["id"])
        assert all(
            stored[column] == row[column] for column in stored.keys() & row.keys()
        )


@pytest.mark.parametrize(
    ("table", "statement", "columns"),
    [
        ("brands", "brand_dimension", ["external_id", "name", "logo_url"]),
        (
            "sellers",
            "seller_dimension",
            ["external_id", "name", "rating", "positive_ratio"],
        ),
        ("videos", "product_videos", ["external_id", "url"]),
        ("images", "image_upsert", ["external_id", "url", "is_main"]),
    ],
)
def test_ingest_populates_dimension_and_media_tables(
    ingested, table, statement, columns
):
    source, store, _ = ingested
    assert_same_records(
        collect_records(store.read(table).select(columns)),
        get_sql_records(source, statement, columns),
    )


def test_ingest_writes_no_duplicate_ids_or_links(ingested):
    _, store, _ = ingested
    for table in (
        *CRAWLED_SCHEMAS,
        "categories",
        "products",
        "variants",
        "images",
        "price_histories",
        "stock_histories",
    ):
        ids = collect_tuples(store.read(table), "id")
        assert ids and len(ids) == len(set(ids)), table
    for table in LINK_SCHEMAS:
        links = collect_tuples(store.read(table))
        assert (
            links
            and len(links) == len(set(links))
            and all(None not in link for link in links)
        ), table


def test_ingest_writes_changes_update_messages_and_rejections_exactly_once(ingested):
    source, store, outcomes = ingested
    for measure, change_column in {
        "price": "change_percent",
        "stock": "change_quantity",
    }.items():
        columns = [f"previous_{measure}", f"new_{measure}", change_column]
        appended = store.read(f"{measure}_histories").where("id > 400").select(columns)
        assert_same_records(
            collect_records(appended),
            get_sql_records(source, f"{measure}_change_detection", columns),
        )
    is_saved = outcomes.outcome.isin("inserted", "updated")
    assert collect_tuples(store.read(UPDATES_TOPIC), "msg_key") == collect_tuples(
        outcomes.where(is_saved), "external_id"
    )
    rejected = collect_tuples(outcomes.where(~is_saved), "fetch_id", "outcome")
    assert (
        collect_tuples(store.read(ingest.QUARANTINE_TABLE), "fetch_id", "reason")
        == rejected
    )


def test_deleted_products_join_is_not_recomputed_downstream(spark, export):
    # The duplicate, the missing body and the missing id are synthetic test data.
    deleted_response = response(1, {"id": "p1"})
    response_log = [
        deleted_response,
        deleted_response,
        response(2, {"id": "p2"}),
        response(3, None),
        response(4, {"id": None}),
    ]
    store = Store(
        spark,
        export(
            products=[{"id": 1, "deleted_at": LONG_AGO}, {"id": 2}],
            crawl_responses=response_log,
        ),
    )
    responses = store.read("crawl_responses")
    decoded = materialize_decoded(decode_responses(responses, "product"))
    validated, raw_responses = ingest._reject_deleted_products(
        decoded, store.read("products"), responses
    )
    assert "Join" not in get_final_plan(validated) + get_final_plan(raw_responses)
    reasons = [
        (1, "deleted_product"),
        (1, "deleted_product"),
        (2, None),
        (3, "malformed"),
        (4, "missing_id"),
    ]
    assert collect_tuples(validated, "fetch_id", "reason") == reasons
    assert set(
        collect_tuples(raw_responses.where("reason = 'deleted_product'"), "body")
    ) == {(deleted_response["body"],)}


def test_late_document_inserts_new_rows_without_overwriting_newer_data(
    spark, export, target
):
    newer = {"id": "p1", "name": "new", "variants": [{"id": "v", "price": 5}]}
    late = {
        "id": "p1",
        "name": "old",
        "variants": [{"id": "v", "price": 3}, {"id": "w", "price": 4}],
        "images": [{"id": "i"}],
        "relatedProductIds": ["p2"],
    }
    source = export(crawl_responses=[response(5, newer)])
    crawl.product_crawl_ingest(spark, source, target)
    source.add(crawl_responses=[response(3, late)])
    outcomes = crawl.product_crawl_ingest(spark, source, target)
    assert collect_tuples(outcomes) == [
        (3, "p1", "updated", 0, 0),
        (5, "p1", "inserted", 0, 0),
    ]
    store = Store(spark, target)
    assert collect_tuples(store.read("products"), "name", "last_updated") == [
        ("new", at(5))
    ]
    assert collect_tuples(store.read("variants"), "external_id", "price") == [
        ("v", 5),
        ("w", 4),
    ]
    assert collect_tuples(store.read("images"), "external_id") == [("i",)]
    assert collect_tuples(store.read("product_relations"), "related_external_id") == [
        ("p2",)
    ]
    assert collect_tuples(store.read(UPDATES_TOPIC), "published_at") == [
        (at(3),),
        (at(5),),
    ]
    assert collect_tuples(
        store.read(late_table_name(RECORDED_OBSERVATIONS.name)),
        "fetch_id",
        "variant_external_id",
    ) == [(3, "v")]
    assert store.read("price_histories").isEmpty()


def test_single_response_writes_only_affected_rows_and_retains_oversized_stock_change(
    spark, export, target
):
    source = export(
        products=[{"id": n} for n in range(50)],
        variants=[{"id": n, "product_id": n, "stock_count": -2} for n in range(50)],
        crawl_responses=[
            response(
                1, {"id": "p7", "variants": [{"id": "v7", "stockCount": 2**31 - 1}]}
            )
        ],
    )
    crawl.product_crawl_ingest(spark, source, target)
    store = Store(spark, target)
    for table in ("products", "variants"):
        assert (
            spark.read.parquet(f"{target}/run=*/table={table}/*").count(),
            store.read(table).count(),
        ) == (1, 50)
    assert collect_tuples(
        store.read(ingest.OVERSIZED_STOCK_CHANGES_TABLE), "change_quantity"
    ) == [(2**31 + 1,)]


def test_variant_upsert_is_idempotent(spark, export, target):
    source = export(
        products=[{"id": 1}],
        variants=[
            {"id": 1, "product_id": 1, "price": 9.0},
            {"id": 2, "product_id": 2, "external_id": "orphan"},
        ],
        crawl_responses=[
            response(n, {"id": f"p{n}", "variants": [{"id": "v1", "price": n}]})
            for n in (1, 2, 3)
        ],
    )
    crawl.variant_upsert(spark, source, target)
    snapshot = {
        table: collect_records(Store(spark, target).read(table))
        for table in ("products", "variants")
    }
    crawl.variant_upsert(spark, source, target)
    assert snapshot == {
        table: collect_records(Store(spark, target).read(table)) for table in snapshot
    }
    assert (snapshot["products"][0]["id"], snapshot["products"][0]["created_at"]) == (
        1,
        LONG_AGO,
    )
    # Product id 2 is unused but must not be assigned, because an orphaned variant still references it.
    assert (
        all(product["id"] > 2 for product in snapshot["products"][1:])
        and len(snapshot["variants"]) == 2
    )
    rejected = Store(spark, target).read(upserts.REJECTED_VARIANTS_TABLE)
    assert collect_tuples(rejected, "product_external_id", "variant_external_id") == [
        ("p2", "v1"),
        ("p3", "v1"),
    ]


def test_update_records_match_source_documents_and_are_written_once(
    spark, export, target
):
    name = 'a "b"\n\\ \U0001f9fa'
    timestamp = at(seconds=0.000123)
    documents = [response(1, {"id": "p1", "name": name}, timestamp)] * 2 + [
        response(n, {"id": f"p{n}"}) for n in (2, 3)
    ]
    source = export(
        products=[{"id": 2, "deleted_at": LONG_AGO}], crawl_responses=documents
    )
    crawl.product_update_records(spark, source, target)
    first, third = collect_records(crawl.product_update_records(spark, source, target))
    assert json.loads(first.pop("payload")) == {
        "external_id": "p1",
        "name": name,
        "is_active": False,
        "last_updated": "2025-06-20T00:00:00.000123Z",
    }
    assert first == {
        "fetch_id": 1,
        "record_key": "p1",
        "name": name,
        "is_active": False,
        "last_updated": timestamp,
    }
    assert json.loads(third["payload"])["name"] == ""
    assert collect_tuples(Store(spark, target).read(UPDATES_TOPIC), "msg_key") == [
        ("p1",),
        ("p3",),
    ]


def test_category_sync_links_new_parents_and_is_idempotent(spark, export, target):
    body = {
        "categories": [
            {"id": 10, "name": "Shoes", "parentId": 20},
            {"id": 20, "name": "Fashion"},
        ]
    }
    source = export(
        categories=[
            {"id": 1, "external_id": "10"},
            {"id": 2, "external_id": "30", "parent_id": 1},
        ],
        crawl_responses=[
            response(1, body, kind="categories"),
            response(2, body, kind="categories", status=503),
        ],
    )
    for _ in range(2):
        crawl.category_sync(spark, source, target)
    store = Store(spark, target)
    shoes, fashion, unlisted = collect_records(
        store.read("categories").select("external_id", "id", "parent_id")
    )
    assert (
        shoes["id"],
        shoes["parent_id"],
        fashion["parent_id"],
        unlisted["parent_id"],
    ) == (1, fashion["id"], None, 1)
    assert collect_tuples(
        store.read(discovery.REJECTED_CATEGORY_LISTS_TABLE), "fetch_id", "reason"
    ) == [(2, "http_error")]


def test_listing_discovery_queues_new_products_and_keeps_existing_priorities(
    spark, export, target
):
    listing = {
        "products": [
            {"id": external_id} for external_id in ("p1", "p2", "p3", "new", "new")
        ]
    }
    source = export(
        products=[{"id": 1}, {"id": 2}, {"id": 3}],
        user_favorites=[{"id": 1, "user_id": 1, "product_id": 2}],
        topic_messages=[
            message(0, PRIORITIES_TOPIC, {"product_id": "p3", "priority": 7})
        ],
    )
    crawl.crawl_priority_schedule(spark, source, target)
    source.add(
        crawl_responses=[
            response(1, listing, kind="listing"),
            response(2, "[]", kind="listing"),
        ]
    )
    crawl.listing_discovery(spark, source, target)
    store = Store(spark, target)
    assert collect_tuples(
        store.read("crawl_priorities"), "external_id", "priority"
    ) == [("p1", 1), ("p2", 10), ("p3", 7)]
    assert collect_tuples(store.read(discovery.FETCH_QUEUE_TABLE), "external_id") == [
        ("new",)
    ]
    assert collect_tuples(
        store.read(discovery.REJECTED_LISTINGS_TABLE), "fetch_id", "reason"
    ) == [(2, "malformed")]


def test_on_demand_crawl_writes_requested_products(spark, export, target):
    listing = response(
        5, {"products": [{"id": "b"}, {"id": "a"}]}, kind="listing", target_id="c1"
    )
    requests = [
        request(number, "crawl_category", external_id="c1") for number in (1, 2)
    ]
    crawl.on_demand_crawl(
        spark,
        export(
            categories=[{"id": 1}], crawl_responses=[listing], api_requests=requests
        ),
        target,
    )
    assert collect_tuples(
        Store(spark, target).read(discovery.REQUESTED_PRODUCTS_TABLE)
    ) == [(5, "a"), (5, "b")]


def test_effective_priorities_match_reference_sql(spark, export, target):
    source = export(**generate_edge_case_tables(3))
    schedule = crawl.crawl_priority_schedule(spark, source, target)
    assert_matches_sql(schedule.drop("in_next_batch"), source, "priorities_in_force")
    store = Store(spark, target)
    reasons = {
        reason
        for (reason,) in collect_tuples(
            store.read(scheduling.REJECTED_REQUESTS_TABLE), "outcome"
        )
    }
    assert reasons == {"bad_priority", "product_not_found"}
    assert not store.read(scheduling.REJECTED_MESSAGES_TABLE).isEmpty()


def test_regular_batch_selects_100_least_recently_fetched_products(
    spark, export, target
):
    priorities = {f"p{n}": 4 for n in range(130)} | {f"h{n}": 5 for n in range(110)}
    source = export(
        topic_messages=[
            message(
                offset,
                PRIORITIES_TOPIC,
                {"product_id": external_id, "priority": priority},
            )
            for offset, (external_id, priority) in enumerate(priorities.items())
        ],
        crawl_responses=[
            response(n, None, status=404, target_id=f"p{n}") for n in range(40)
        ],
    )
    schedule = crawl.crawl_priority_schedule(spark, source, target, tiers=["regular"])
    store = Store(spark, target)
    batch = {
        external_id
        for (external_id,) in collect_tuples(
            store.read("next_regular_batch"), "external_id"
        )
    }
    assert batch == {f"p{n}" for n in (*range(10), *range(40, 130))}
    assert schedule.where("in_next_batch").count() == 210 and not store.has(
        "next_high_batch"
    )
    with pytest.raises(ValueError, match="urgent"):
        crawl.crawl_priority_schedule(spark, source, target, tiers=["urgent"])


def test_popularity_increase_raises_priority_in_subsequent_batches(
    spark, export, target
):
    source = export(
        products=[{"id": 1}, {"id": 2}],
        notifications=[{"id": 1, "user_id": 1, "product_id": 1}],
        crawl_responses=[
            response(
                1, {"products": [{"id": "p1"}, {"id": "p2"}]}, at(0), kind="listing"
            ),
            response(2, {"id": "p1", "favoriteCount": 500, "isInStock": True}, at(0.5)),
        ],
    )

    def run_cycle(as_of):
        schedule = crawl.scheduled_crawl_feedback(spark, source, target, as_of)
        return collect_tuples(schedule, "external_id", "origin", "tier", "queued_at")

    five_past_one = at(1) + timedelta(minutes=5)
    assert run_cycle(at(0)) == [
        ("p1", "listing", "regular", at(0)),
        ("p2", "listing", "regular", at(0)),
    ]
    assert run_cycle(at(1)) == [
        ("p1", "analysis", "high", at(1)),
        ("p2", "listing", "regular", at(1)),
    ]
    assert run_cycle(five_past_one) == [
        ("p1", "analysis", "high", five_past_one),
        ("p2", "listing", "regular", None),
    ]
    store = Store(spark, target)
    assert collect_tuples(store.read(SUMMARIES_TABLE), "as_of", "trending") == [
        (at(0), 0),
        (at(1), 1),
    ]
    assert collect_tuples(store.read(CLEANUPS_TABLE)) == [(at(0), 1)]
    assert collect_tuples(
        store.read(fetch_list.FETCH_LIST_TABLE), "external_id", "reasons"
    ) == [("p1", ["high"])]


def test_priorities_and_pending_requests_persist_across_sources(spark, export, target):
    def make_listing(hour, category_id, *ids):
        return response(
            hour,
            {"products": [{"id": external_id} for external_id in ids]},
            kind="listing",
            target_id=category_id,
        )

    def build_fetch_list(hour, **logs):
        source = export(products=[{"id": 1}], categories=[{"id": 1}], **logs)
        return collect_tuples(crawl.next_fetch_list(spark, source, target, at(hour)))

    initial_logs = {
        "api_requests": [
            request(1, "set_priority", external_id="p1", priority=9),
            request(2, "crawl_product", external_id="asked"),
            request(3, "crawl_category", external_id="c1"),
            request(9, "crawl_product", external_id="too early"),
        ],
        "crawl_responses": [
            make_listing(1, "c2", "a", "b", "p1"),
            response(4, None, status=500, target_id="failed"),
        ],
    }
    pending = [("a", ["new"], None, None), ("asked", ["requested"], None, None)]
    for _ in range(2):
        assert build_fetch_list(4, **initial_logs) == [
            *pending,
            ("b", ["new"], None, None),
            ("p1", ["high"], 9, None),
        ]
    older_message = message(0, PRIORITIES_TOPIC, {"product_id": "p1", "priority": 2})
    responses = [response(5, {"id": "b"}, target_id="b"), make_listing(6, "c1", "p1")]
    assert build_fetch_list(
        6, crawl_responses=responses, topic_messages=[older_message]
    ) == [
        *pending,
        ("failed", ["retry"], None, at(4)),
        ("p1", ["high", "requested"], 9, None),
    ]


def test_product_lookup_reads_stored_tables_and_pushes_down_id_filters(spark, ingested):
    source, store, _ = ingested
    expected = next(
        row
        for row in get_sql_records(source, "product_lookup_job")
        if row["variants"] and row["attributes"]
    )
    del expected["request_id"], expected["is_found"]
    run_before = store.reopen().run
    result = catalog.product_lookup(
        spark, store.folder.uri, [expected["external_id"], "unknown"]
    )
    assert collect_records(result) == [expected]
    assert not any("crawl_responses" in file for file in result.inputFiles())
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(product_id", get_final_plan(result)
    )
    assert store.reopen().run == run_before


def test_incremental_source_preserves_existing_rows(spark, export, target):
    history = [price_change(n, -5, at(-n)) for n in (1, 2, 3)]
    initial_source = export(
        products=[{"id": n} for n in (1, 2, 3)], price_histories=history
    )
    initial_source.add(crawl_responses=[response(1, {"id": "p1", "name": "crawled"})])
    crawl.product_crawl_ingest(spark, initial_source, target)
    crawl.product_crawl_ingest(spark, export(products=[{"id": 1}, {"id": 50}]), target)
    store = Store(spark, target)
    assert collect_tuples(store.read("products"), "id", "name") == [
        (1, "crawled"),
        (2, "p2"),
        (3, "p3"),
        (50, "p50"),
    ]
    assert store.read("price_histories").count() == 3


def test_message_and_new_favorite_write_only_affected_priorities(spark, export, target):
    source = export(
        products=[{"id": n} for n in range(30)],
        users=[{"id": 1}],
        user_favorites=[{"id": n, "user_id": 1, "product_id": n} for n in range(20)],
    )
    crawl.crawl_priority_schedule(spark, source, target)
    source.add(
        topic_messages=[
            message(1, PRIORITIES_TOPIC, {"product_id": "p3", "priority": 2})
        ],
        api_requests=[
            request(1, "create_alert", user_id=1, product_id=25, discount_percent=5.0)
        ],
    )
    alerts.alert_request_job(spark, source, target)
    assert crawl.crawl_priority_schedule(spark, source, target).count() == 21
    written = spark.read.parquet(f"{target}/run=3/table=crawl_priorities")
    assert collect_tuples(written, "external_id", "priority") == [
        ("p25", 10),
        ("p3", 2),
    ]

    deletion_source = export(
        user_favorites=[{"id": 4, "user_id": 1, "product_id": 4, "deleted_at": at(0)}]
    )
    assert ("p4",) not in collect_tuples(
        crawl.crawl_priority_schedule(spark, deletion_source, target), "external_id"
    )
