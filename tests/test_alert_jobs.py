import json

from shelftide import streaming
from shelftide.plans import alerts, maintenance
from shelftide.plans.alerts import subscriptions
from shelftide.plans.crawl import variant_upsert
from shelftide.sources.schemas import ALERTS_TOPIC, UPDATES_TOPIC
from shelftide.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_records, collect_tuples
from tests.support.exports import at, message, price_change, request, response
from tests.support.failures import stopping_at_commit

ONE_FOLLOWED_PRODUCT = {
    "products": [{"id": 1}],
    "variants": [{"id": 1, "product_id": 1, "price": 100.0}],
    "users": [{"id": 7}, {"id": 8}],
    "user_favorites": [
        {"id": 1, "user_id": 7, "product_id": 1},
        {"id": 2, "user_id": 7, "product_id": 1},
    ],
}


def test_incremental_request_processing_matches_single_run(spark, export, target):
    tables = generate_edge_case_tables(4)
    requests = sorted(
        tables.pop("api_requests"),
        key=lambda row: (row["received_at"], row["request_id"]),
    )
    source = export(**tables, api_requests=requests[:400])
    alerts.alert_request_job(spark, source, target)
    source.add(api_requests=requests[350:])
    outcomes_df = alerts.alert_request_job(spark, source, target)
    assert_matches_sql(outcomes_df, source, "alert_request_job")
    for report in ("user_price_alerts", "custom_threshold_alerts"):
        assert_matches_sql(getattr(alerts, report)(spark, target), source, report)

    store = Store(spark, target)
    favorite_ids = collect_tuples(store.read("user_favorites"), "id")
    assert (
        len(set(favorite_ids))
        == len(favorite_ids)
        == 50 + outcomes_df.where("favorite_added").count()
        > 50
    )
    rejected_df = outcomes_df.where("outcome NOT IN ('created', 'deleted')")
    assert collect_tuples(
        store.read(subscriptions.REJECTED_REQUESTS_TABLE), "request_id", "reason"
    ) == collect_tuples(rejected_df, "request_id", "outcome")


def test_repeated_rebuild_keeps_one_alert_per_favorite_and_one_priority_per_product(
    spark, export, target
):
    source = export(**ONE_FOLLOWED_PRODUCT)
    for _ in range(2):
        alerts.restart_state_rebuild(spark, source, target)
        store = Store(spark, target)
        assert collect_tuples(
            store.read("price_alerts"), "origin_id", "discount_percent"
        ) == [(1, 10.0), (2, 10.0)]
        assert collect_tuples(store.read("crawl_priorities")) == [
            ("p1", 10, "favorite")
        ]


def test_oldest_matching_alert_fires_and_cooldown_persists_after_deletion(
    spark, export
):
    alert_key = {"user_id": 8, "product_id": 1}
    source = export(
        **ONE_FOLLOWED_PRODUCT,
        price_histories=[price_change(1, -6, at(-2)), price_change(2, -25, at(-1))],
        api_requests=[
            *(
                request(n, "create_alert", at(0), **alert_key, discount_percent=p)
                for n, p in enumerate([50.0, 20.0, 5.0])
            ),
            *(request(n, "delete_alert", at(1), **alert_key) for n in (3, 4)),
        ],
        topic_messages=[
            message(hour, UPDATES_TOPIC, {"external_id": "p1"})
            for hour in (0, 2, 24, 25)
        ],
    )
    alerts_df = alerts.custom_threshold_alerts(spark, source)
    assert collect_tuples(
        alerts_df, "user_id", "msg_offset", "history_id", "threshold"
    ) == [
        (7, 0, 2, 10.0),
        (7, 25, 2, 10.0),
        (8, 0, 2, 20.0),
        (8, 25, 1, 5.0),
        (8, 25, 2, 5.0),
    ]


def test_price_drop_notifications_are_exactly_once_across_failures(
    spark, export, target
):
    def make_crawl_response(hour, price):
        return response(
            hour,
            {
                "id": "p1",
                "name": "Lamp",
                "url": "u",
                "variants": [{"id": "v1", "price": price}],
            },
        )

    source = export(
        **ONE_FOLLOWED_PRODUCT, crawl_responses=[make_crawl_response(1, 80)]
    )
    # The first attempt fails after the ingest stage commits, the second after the alert stage commits.
    for _ in range(2):
        with stopping_at_commit(target, 2):
            streaming.crawl_to_notification(spark, source, target)
    source.add(
        crawl_responses=[
            make_crawl_response(1, 80),
            make_crawl_response(25, 78),
            make_crawl_response(26, 78),
        ]
    )
    notifications_df = streaming.crawl_to_notification(spark, source, target)

    expected_text = "Price drop alert: Lamp is now 80.00 (was 100.00, 20.0% discount)"
    assert collect_tuples(notifications_df) == [
        (1, 1, 7, 1, expected_text, at(1)),
        (26, 2, 7, 1, expected_text, at(26)),
    ]
    store = Store(spark, target)
    assert collect_tuples(store.read("notifications"), "is_read", "delivered_at") == [
        (False, at(1)),
        (False, at(26)),
    ]
    assert collect_tuples(store.read("price_histories"), "new_price") == [
        (78.0,),
        (80.0,),
    ]
    record, _ = collect_records(store.read(ALERTS_TOPIC))
    assert record["msg_key"] == "price-drop-7-1"
    assert json.loads(record["payload"]) == {
        "user_id": 7,
        "product_id": 1,
        "variant_id": 1,
        "previous_price": 100.0,
        "new_price": 80.0,
        "discount_percent": 20.0,
        "product_name": "Lamp",
        "product_url": "u",
        "recency": 1,
    }


def test_upsert_before_ingest_does_not_add_or_drop_price_changes(spark, export, target):
    variant_lists = [
        [{"id": "v1", "price": 100 * n}, {"id": "v2", "price": n}] for n in (1, 2)
    ]
    rising_price_responses = [
        response(hour, {"id": "p1", "variants": variants})
        for hour, variants in enumerate(variant_lists)
    ]
    source = export(**ONE_FOLLOWED_PRODUCT, crawl_responses=rising_price_responses)
    variant_upsert(spark, source, target)
    assert streaming.crawl_to_notification(spark, source, target).isEmpty()
    assert collect_tuples(
        Store(spark, target).read("price_histories"), "previous_price", "new_price"
    ) == [(1, 2), (100, 200)]


def test_new_favorite_gets_alert_and_rebuild_preserves_custom_threshold(
    spark, export, target
):
    create_request = request(
        1, "create_alert", user_id=8, product_id=1, discount_percent=40.0
    )
    source = export(
        **ONE_FOLLOWED_PRODUCT,
        api_requests=[
            create_request,
            request(2, "delete_alert", user_id=7, product_id=1),
        ],
    )
    alerts.alert_request_job(spark, source, target)
    source.add(user_favorites=[{"id": 900, "user_id": 9, "product_id": 1}])
    expected = [(7, 2, 10.0), (8, 1, 40.0), (9, 900, 10.0)]
    assert (
        collect_tuples(
            alerts.user_price_alerts(spark, target),
            "user_id",
            "origin_id",
            "discount_percent",
        )
        == expected
    )
    alerts.restart_state_rebuild(spark, source, target)
    assert (
        collect_tuples(
            Store(spark, target).live("price_alerts"),
            "user_id",
            "origin_id",
            "discount_percent",
        )
        == expected
    )


def test_later_batches_use_last_ten_changes_per_product_including_late_arrivals(
    spark, export, target
):
    def make_update_batch(hour):
        return [message(hour, UPDATES_TOPIC, {"external_id": "p1"})]

    old_changes = [
        price_change(n, -50 if n == 95 else 1, at(n - 1000)) for n in range(100)
    ]
    source = export(
        **ONE_FOLLOWED_PRODUCT,
        price_histories=old_changes,
        topic_messages=make_update_batch(0),
    )
    streaming.price_drop_alert_job(spark, source, target)
    source.add(
        price_histories=[price_change(100, -20, at(-500))],
        topic_messages=make_update_batch(30),
    )
    alerts_df = streaming.price_drop_alert_job(spark, source, target)
    assert collect_tuples(alerts_df, "msg_offset", "history_id") == [
        (0, 95),
        (30, 95),
        (30, 100),
    ]


def test_alerts_skip_deleted_drop_and_include_backfilled_drop_with_lower_id(
    spark, export, target
):
    def make_update_batch(hour):
        return [message(hour, UPDATES_TOPIC, {"external_id": "p1"})]

    price_drop = price_change(5, -50, at(-1000))
    source = export(
        **ONE_FOLLOWED_PRODUCT,
        price_histories=[price_drop],
        topic_messages=make_update_batch(0),
    )
    streaming.price_drop_alert_job(spark, source, target)
    maintenance.store_migration(spark, target, target)
    corrected_history = [
        price_drop | {"deleted_at": at(1)},
        price_change(3, -20, at(-900)),
    ]
    alerts_df = streaming.price_drop_alert_job(
        spark,
        export(price_histories=corrected_history, topic_messages=make_update_batch(30)),
        target,
    )
    assert collect_tuples(alerts_df, "msg_offset", "history_id") == [(0, 5), (30, 3)]


def test_request_writes_only_alerts_for_its_user_and_product(spark, export, target):
    source = export(
        user_favorites=[
            {"id": n, "user_id": n // 2, "product_id": 1} for n in range(40)
        ]
    )
    alerts.alert_request_job(spark, source, target)
    source.add(api_requests=[request(1, "delete_alert", user_id=3, product_id=1)])
    alerts.alert_request_job(spark, source, target)
    written_df = spark.read.parquet(f"{target}/run=2/table=price_alerts")
    assert collect_tuples(written_df, "origin_id", "deleted_at") == [
        (6, at(1)),
        (7, None),
    ]
    assert Store(spark, target).live("price_alerts").count() == 39
