"""Boundary tests with cases on either side of each business rule's threshold."""

from datetime import date, timedelta

import pytest

from shelftide.plans import alerts, analysis, catalog, crawl, notifications
from tests.support.compare import collect_tuples
from tests.support.exports import LONG_AGO, at, price_change, request, response

MICROSECOND = 0.000001


def stock_change(row_id, before, after, created_at, product_id=1):
    base_fields = {
        "id": row_id,
        "product_id": product_id,
        "variant_id": 1,
        "created_at": created_at,
    }
    return base_fields | {
        "previous_stock": before,
        "new_stock": after,
        "change_quantity": after - before,
    }


def test_change_detection_starts_from_stored_state_and_skips_new_and_missing_variants(
    spark, export
):
    def make_response(hour, **prices):
        return response(
            hour,
            {
                "id": "p1",
                "variants": [{"id": name, "price": prices[name]} for name in prices],
            },
        )

    source = export(
        products=[{"id": 1}],
        variants=[
            {"id": 1, "product_id": 1},
            {"id": 2, "product_id": 1, "price": 5.0, "stock_count": 3},
        ],
        crawl_responses=[
            make_response(1, v1=10, v2=5, new=7),
            make_response(2, new=7),
            make_response(3, v1=9),
        ],
    )
    price_changes_df = crawl.price_change_detection(spark, source)
    assert collect_tuples(
        price_changes_df, "fetch_id", "previous_price", "change_percent"
    ) == [(1, 0, 0), (3, 10, -10)]
    assert collect_tuples(
        crawl.stock_change_detection(spark, source),
        "variant_external_id",
        "change_quantity",
    ) == [("v2", -3)]
    missing_df = crawl.vanished_variants(spark, source)
    assert collect_tuples(
        missing_df, "variant_id", "last_seen_at", "last_crawled_at"
    ) == [(2, at(1), at(3))]


def test_exact_ten_percent_drop_alerts_and_unknown_variant_starts_no_cooldown(
    spark, export
):
    source = export(
        products=[{"id": 1}],
        variants=[{"id": 1, "product_id": 1}],
        user_favorites=[
            {"id": n, "user_id": n, "product_id": 1, "created_at": at(n)}
            for n in (0, 3)
        ],
        price_histories=[
            price_change(1, -7.14, at(0)),
            price_change(2, -50, at(1), variant_id=99),
            price_change(3, -10, at(2)),
            price_change(4, -20, at(2)),
            price_change(5, -20, at(26)),
            price_change(6, -20, at(26, MICROSECOND)),
        ],
    )
    alerts_df = alerts.drop_alert_backfill(spark, source)
    assert collect_tuples(alerts_df, "user_id", "history_id") == [
        (0, 3),
        (0, 4),
        (0, 6),
        (3, 5),
    ]


def test_anomaly_must_exceed_threshold_within_last_24_hours(spark, export):
    cases = {
        1: (0, at(0)),
        2: (1, at(0)),
        3: (1, at(-24)),
        4: (1, at(-24, MICROSECOND)),
        5: (1, at(0, MICROSECOND)),
    }
    source = export(
        products=[{"id": product} for product in cases],
        price_histories=[
            price_change(n, -30 - excess, time, product_id=n)
            for n, (excess, time) in cases.items()
        ],
        stock_histories=[
            stock_change(n, 0, 100 + excess, time, product_id=n)
            for n, (excess, time) in cases.items()
        ],
    )
    flags_df = analysis.product_trend_flags(spark, source, as_of=at(0))
    expected = [(product, product in (2, 4), product in (2, 4)) for product in cases]
    assert (
        collect_tuples(flags_df, "product_id", "sudden_drop", "sudden_restock")
        == expected
    )


def test_priority_must_be_between_zero_and_ten(spark, export):
    requests = [
        request(n, "set_priority", external_id="p1", priority=level)
        for n, level in enumerate([0, 10, -1, 11])
    ]
    validated_df = crawl.priority_request_validation(
        spark, export(products=[{"id": 1}], api_requests=requests)
    )
    assert collect_tuples(validated_df, "priority", "outcome", "is_last") == [
        (-1, "bad_priority", False),
        (0, "accepted", False),
        (10, "accepted", True),
        (11, "bad_priority", False),
    ]


def test_out_of_range_pagination_uses_defaults_and_active_filter_excludes_nulls(
    spark, export
):
    query_params = [
        {"page_param": "0", "limit_param": "101"},
        {"page_param": "2", "limit_param": "2"},
        {"limit_param": "0", "active_param": "TRUE"},
    ]
    source = export(
        products=[
            {"id": 1, "is_active": True},
            {"id": 2, "is_active": False},
            {"id": 3},
        ],
        api_requests=[
            request(n, "list_products", **params)
            for n, params in enumerate(query_params)
        ],
    )
    pages_df = catalog.product_list_pages(spark, source)
    assert collect_tuples(pages_df) == [
        (0, 1, 20, 3, [1, 2, 3]),
        (1, 2, 2, 3, [3]),
        (2, 1, 20, 1, [2]),
    ]


def test_back_in_stock_requires_zero_previous_stock_but_stockout_includes_negative_stock(
    spark, export
):
    levels = [4, 0, -2, 5, 0, 7]
    source = export(
        products=[{"id": 1}],
        user_favorites=[{"id": 1, "user_id": 7, "product_id": 1}],
        stock_histories=[
            stock_change(n, levels[n], levels[n + 1], at(n)) for n in range(5)
        ],
    )
    assert collect_tuples(
        notifications.back_in_stock_notifications(spark, source), "new_stock"
    ) == [(7,)]
    assert collect_tuples(
        analysis.stockout_episodes(spark, source), "restocked_to", "duration_hours"
    ) == [(5, 2), (7, 1)]


def test_retry_backoff_doubles_and_resets_on_success(spark, export):
    statuses = {
        "recovered": [500, 200],
        "flaky": [404, 404, 200, 404, None],
        "gone": [404] * 12,
    }
    fetches = [
        (name, hour, status)
        for name in statuses
        for hour, status in enumerate(statuses[name])
    ]
    responses = [
        response(n, {"id": name}, at(h), status=code, target_id=name)
        for n, (name, h, code) in enumerate(fetches)
    ]
    responses.append(response(99, "<html>", at(0), target_id="unreadable"))
    queue_df = crawl.crawl_retry_queue(
        spark, export(crawl_responses=responses + responses)
    )
    assert collect_tuples(
        queue_df, "target_id", "failures", "is_gone", "next_try_at"
    ) == [
        ("flaky", 2, False, at(4) + timedelta(minutes=10)),
        ("gone", 12, True, at(11 + 24)),
        ("unreadable", 1, False, at(0) + timedelta(minutes=5)),
    ]


def test_price_index_returns_to_baseline_after_promotion(spark, export):
    source = export(
        products=[{"id": 1, "category_id": 3}],
        variants=[
            {"id": n, "product_id": 1, "deleted_at": LONG_AGO if n == 3 else None}
            for n in (1, 2, 3)
        ],
        price_histories=[
            price_change(1, -75, at(0)),
            price_change(2, -75, at(0)),
            price_change(3, 300, at(48), previous_price=25.0, new_price=100.0),
        ],
    )
    index_by_date = dict(
        collect_tuples(
            analysis.category_price_index(spark, source), "index_date", "price_index"
        )
    )
    assert index_by_date == pytest.approx(
        {date(2025, 6, 20): 50, date(2025, 6, 22): 100}
    )
