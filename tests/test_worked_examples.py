"""Test reports against hand-computed results, covering ties, nulls, soft deletes and time window boundaries."""

from datetime import timedelta

from shelftide.plans import alerts, analysis, catalog, maintenance, notifications
from shelftide.rules import DEFAULT_AS_OF as NOW
from tests.support.compare import collect_tuples
from tests.support.exports import LONG_AGO, at, price_change, request, response

MICROSECOND = timedelta(microseconds=1)
A_DAY_AGO = NOW - timedelta(days=1)
SOFT_DELETED = {"deleted_at": LONG_AGO}


def make_favorite(row_id, user_id, product_id, **overrides):
    return {"id": row_id, "user_id": user_id, "product_id": product_id, **overrides}


def notification(row_id, user_id, hour, is_read=False, **overrides):
    return {
        "id": row_id,
        "user_id": user_id,
        "product_id": 1,
        "is_read": is_read,
        "delivered_at": at(hour),
        **overrides,
    }


def test_product_stats_window_excludes_start_and_includes_end(spark, export):
    products = [
        {"id": 1, "is_active": True, "created_at": A_DAY_AGO},
        {
            "id": 2,
            "is_active": None,
            "created_at": A_DAY_AGO + MICROSECOND,
            "updated_at": NOW,
        },
        {"id": 3, "is_active": False, "created_at": NOW},
        {"id": 4, "is_active": True, "created_at": NOW + MICROSECOND},
        {"id": 5, "is_active": True, "updated_at": A_DAY_AGO},
        {"id": 6, "is_active": True, "updated_at": NOW + MICROSECOND},
        {"id": 7, "is_active": True, "created_at": NOW, **SOFT_DELETED},
    ]
    assert collect_tuples(analysis.product_stats(spark, export(products=products))) == [
        (5, 3, 2, 1)
    ]


def test_mean_price_change_includes_zeros_and_duplicates_but_excludes_nulls_and_deleted_rows(
    spark, export
):
    history = [
        price_change(n, percent, at(0)) for n, percent in enumerate([30, 30, 0, -20])
    ]
    history += [
        price_change(4, 0, at(0), change_percent=None),
        price_change(5, -90, at(0), **SOFT_DELETED),
    ]
    assert collect_tuples(
        analysis.price_stats(spark, export(price_histories=history))
    ) == [(10.0, 2, 1)]
    assert collect_tuples(
        analysis.price_stats(spark, export(price_histories=history[4:]))
    ) == [(0.0, 0, 0)]


def test_favorite_stats_counts_duplicate_favorites_and_distinct_users(spark, export):
    rows = [
        make_favorite(1, 7, 1),
        make_favorite(2, 7, 1),
        make_favorite(3, 8, 99),
        make_favorite(4, 9, 1, **SOFT_DELETED),
    ]
    assert collect_tuples(
        analysis.favorite_stats(spark, export(user_favorites=rows))
    ) == [(3, 2)]


def test_biggest_price_drops_breaks_ties_by_id_and_includes_deleted_rows_but_not_missing_products(
    spark, export
):
    history = [
        price_change(1, -99, A_DAY_AGO),
        price_change(2, -99, NOW + MICROSECOND),
        price_change(3, -99, NOW, product_id=3),
        price_change(4, -50, A_DAY_AGO + MICROSECOND, **SOFT_DELETED),
        price_change(5, -60, NOW, product_id=2),
        *(price_change(n, -5, NOW) for n in (9, 8, 7, 6)),
    ]
    source = export(
        products=[{"id": 1}, {"id": 2, **SOFT_DELETED}], price_histories=history
    )
    actual = collect_tuples(
        analysis.biggest_price_drops(spark, source),
        "place",
        "history_id",
        "product_name",
    )
    assert actual == [
        (1, 5, "p2"),
        (2, 4, "p1"),
        (3, 6, "p1"),
        (4, 7, "p1"),
        (5, 8, "p1"),
    ]


def test_most_favorited_products_breaks_ties_by_id_and_does_not_group_by_name(
    spark, export
):
    products = [
        {"id": n, "name": "same", "favorite_count": 100 * n} for n in range(1, 7)
    ] + [{"id": 7, **SOFT_DELETED}]
    favorited_ids = [1, 2, 3, 4, 5, 6, 6, 7, 7, 7, 9, 9, 9, 9]
    rows = [
        make_favorite(n, 1, product, **(SOFT_DELETED if product == 6 else {}))
        for n, product in enumerate(favorited_ids)
    ]
    result_df = analysis.most_favorited_products(
        spark, export(products=products, user_favorites=rows)
    )
    assert collect_tuples(result_df) == [
        (1, 7, "p7", 3),
        (2, 6, "same", 2),
        *((n + 2, n, "same", 1) for n in (1, 2, 3)),
    ]


def test_catalog_lookups_require_exact_match_and_exclude_deleted_rows(spark, export):
    requests = [
        request(n, "get_product", external_id=name)
        for n, name in enumerate(["07", "7", "07 ", None, "p2"])
    ]
    source = export(
        products=[
            {"id": 1, "external_id": "07", "is_active": False},
            {"id": 2, **SOFT_DELETED},
        ],
        categories=[{"id": 5, "external_id": "7"}],
        api_requests=[
            *requests,
            requests[0],
            request(5, "get_category", external_id="7"),
        ],
    )
    actual = collect_tuples(
        catalog.catalog_lookups(spark, source),
        "request_id",
        "is_found",
        "entity_id",
        "name",
    )
    assert actual == [
        (0, True, 1, "p1"),
        *((n, False, None, None) for n in range(1, 5)),
        (5, True, 5, "c5"),
    ]


def test_product_detail_excludes_deleted_rows_and_uses_latest_brand_name(spark, export):
    videos = [{"id": video_id} for video_id in ("b", "", "B")]
    source = export(
        products=[
            {"id": 1, "category_id": 1, "brand_external_id": "b"},
            {"id": 2, **SOFT_DELETED},
        ],
        categories=[{"id": 1, **SOFT_DELETED}],
        images=[
            {"id": n, "product_id": 1, **(SOFT_DELETED if n == 2 else {})}
            for n in (3, 2, 1)
        ],
        crawl_responses=[
            response(
                1, {"id": "p1", "brandId": "b", "brandName": "old", "videos": videos}
            ),
            response(2, {"id": "other", "brandId": "b", "brandName": "new"}),
        ],
    )
    [detail] = collect_tuples(catalog.product_detail(spark, source))
    images = [{"id": n, "url": f"i{n}", "is_main": None} for n in (1, 3)]
    assert detail == (1, "p1", "p1", None, "new", None, images, [], ["B", "b"], [])


def test_pages_and_unread_counts_treat_null_as_neither_read_nor_unread(spark, export):
    source = export(
        users=[{"id": 1}, {"id": 2}, {"id": 3, **SOFT_DELETED}],
        notifications=[
            *(notification(n, 1, hour) for n, hour in [(1, 5), (2, 5), (3, 0)]),
            notification(4, 1, 9, is_read=None),
            notification(5, 1, 9, **SOFT_DELETED),
            notification(6, 3, 0),
        ],
        api_requests=[
            request(
                1, "list_notifications", user_id=1, page_param="0", limit_param="101"
            ),
            request(
                2, "list_notifications", user_id=1, page_param="+2", limit_param="3"
            ),
            request(3, "list_unread", user_id=1, offset_param="1", limit_param="1"),
            request(4, "list_unread", user_id=1, offset_param="3", limit_param="ten"),
            request(5, "list_unread"),
        ],
    )
    assert collect_tuples(notifications.notification_pages(spark, source)) == [
        (1, 1, False, 20, 0, 4, [4, 2, 1, 3]),
        (2, 1, False, 3, 3, 4, [3]),
        (3, 1, True, 1, 1, 3, [1]),
        (4, 1, True, 20, 3, 3, []),
    ]
    assert collect_tuples(notifications.unread_counts(spark, source)) == [
        (1, 3),
        (2, 0),
    ]


def test_feed_shows_restock_only_to_users_who_favorited_at_or_before_restock_time(
    spark, export
):
    source = export(
        products=[{"id": 1}],
        images=[
            {
                "id": n,
                "product_id": 1,
                "is_main": n > 1,
                **(SOFT_DELETED if n == 2 else {}),
            }
            for n in (1, 2, 3, 4)
        ],
        user_favorites=[
            make_favorite(1, 7, 1, created_at=at(1)),
            make_favorite(2, 8, 1, created_at=at(1) + MICROSECOND),
        ],
        stock_histories=[
            {
                "id": 1,
                "product_id": 1,
                "variant_id": 1,
                "previous_stock": 0,
                "new_stock": 2,
                "created_at": at(1),
            }
        ],
        notifications=[notification(1, 8, 0, product_id=9)],
    )
    restock = ("BACK_IN_STOCK", 1, 7, 1, False, at(1), "p1", "p1", "i3")
    price_drop = ("PRICE_DROP", 1, 8, 9, False, at(0), None, None, None)
    assert collect_tuples(notifications.notification_feed(spark, source)) == [
        restock,
        price_drop,
    ]
    assert collect_tuples(
        notifications.notification_feed(spark, source, product_ids=[1])
    ) == [restock]


def test_history_chain_audit_skips_incomplete_rows_and_breaks_ties_by_id(spark, export):
    price_pairs = [(10.0, 11.0), (10.0, 11.0), (None, 50.0), (11.0, 12.0), (13.0, 14.0)]
    history = [
        price_change(n, 0, at(0), previous_price=old, new_price=new)
        for n, (old, new) in enumerate(price_pairs)
    ]
    source = export(
        variants=[{"id": 1, "product_id": 1, "price": 15.0}],
        price_histories=history[::-1],
    )
    actual = collect_tuples(
        maintenance.history_chain_audit(spark, source), "history_id", "problem"
    )
    assert actual == [
        (1, "repeat"),
        (2, "incomplete"),
        (4, "gap"),
        (4, "stale_variant"),
    ]


def test_favorite_baseline_price_includes_change_at_same_timestamp(spark, export):
    source = export(
        products=[{"id": 1}],
        variants=[
            {"id": 1, "product_id": 1, "price": 50.0},
            {"id": 2, "product_id": 1, "price": 0.0},
        ],
        price_histories=[price_change(1, -20, at(1))],
        user_favorites=[
            make_favorite(1, 7, 1, created_at=at(1) - MICROSECOND),
            make_favorite(2, 7, 1, created_at=at(1)),
        ],
    )
    result_df = analysis.favorite_price_since_added(spark, source)
    assert collect_tuples(result_df) == [
        (1, 7, 1, 100.0, 50.0, -50.0),
        (2, 7, 1, 80.0, 50.0, -37.5),
    ]


def test_backtest_suppresses_alerts_until_cooldown_has_elapsed(spark, export):
    source = export(
        products=[{"id": 1}],
        variants=[{"id": 1, "product_id": 1}],
        user_favorites=[
            make_favorite(1, 7, 1),
            make_favorite(2, 7, 1),
            make_favorite(3, 8, 1),
        ],
        price_histories=[
            price_change(n, -10, ts)
            for n, ts in enumerate([at(0), at(0), at(6), at(24) + MICROSECOND])
        ],
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(alerts.alert_threshold_backtest(spark, source))
    }
    assert [actual[10, 6], actual[10, 24], actual[10, 72], actual[20, 6]] == [
        (2, 6, 2),
        (2, 6, 2),
        (1, 4, 2),
        (0, 0, 0),
    ]
