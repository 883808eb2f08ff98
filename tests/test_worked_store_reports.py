"""Test reports on the catalog and its history tables against hand-computed results."""

from datetime import date, datetime, timedelta

from shelftide.plans import analysis, catalog, maintenance, notifications
from shelftide.rules import DEFAULT_AS_OF as NOW
from tests.support.compare import collect_tuples
from tests.support.exports import LONG_AGO, at, price_change

MICROSECOND = timedelta(microseconds=1)
SOFT_DELETED = {"deleted_at": LONG_AGO}
JUNE = datetime(2025, 6, 1)
JULY = datetime(2025, 7, 1)

# A three-level hierarchy, a category with a soft-deleted parent, and a self-referencing category with a child.
CATEGORY_TREE = [
    {"id": 1},
    {"id": 2, "parent_id": 1, "level": 2},
    {"id": 3, "parent_id": 2, "level": 7},
    {"id": 4, "parent_id": 1, **SOFT_DELETED},
    {"id": 5, "parent_id": 4},
    {"id": 6, "parent_id": 6},
    {"id": 7, "parent_id": 6},
]


def make_favorite(row_id, user_id, product_id, **overrides):
    return {"id": row_id, "user_id": user_id, "product_id": product_id, **overrides}


def variant(row_id, product_id=1, **overrides):
    return {"id": row_id, "product_id": product_id, **overrides}


def stock_change(row_id, quantity, created_at, **overrides):
    keys = {"id": row_id, "product_id": 1, "variant_id": 1}
    return keys | {"change_quantity": quantity, "created_at": created_at} | overrides


def test_category_directory_excludes_deleted_parents_and_children(spark, export):
    directory_df = catalog.category_directory(spark, export(categories=CATEGORY_TREE))
    actual = collect_tuples(directory_df, "category_id", "parent_name", "child_ids")
    assert actual == [
        (1, None, [2]),
        (2, "c1", [3]),
        (3, "c2", []),
        (5, None, []),
        (6, "c6", [6, 7]),
        (7, "c6", []),
    ]


def test_category_paths_terminate_at_root_deleted_parent_or_cycle(spark, export):
    assert collect_tuples(
        catalog.category_paths(spark, export(categories=CATEGORY_TREE))
    ) == [
        (1, "rooted", 1, 1, "c1", True),
        (2, "rooted", 1, 2, "c1 > c2", True),
        (3, "rooted", 1, 3, "c1 > c2 > c3", False),
        (5, "orphaned", None, None, None, None),
        (6, "cyclic", None, None, None, None),
        (7, "cyclic", None, None, None, None),
    ]


def test_subtree_rollup_counts_distinct_followers_and_stops_at_deleted_categories(
    spark, export
):
    source = export(
        categories=CATEGORY_TREE,
        products=[{"id": n, "category_id": n} for n in (2, 3, 5, 7)]
        + [{"id": 8, "category_id": 1, **SOFT_DELETED}],
        user_favorites=[
            make_favorite(1, 7, 2),
            make_favorite(2, 7, 3),
            make_favorite(3, 8, 3, **SOFT_DELETED),
            make_favorite(4, 9, 8),
        ],
        price_histories=[
            price_change(1, -10, at(0), product_id=2),
            price_change(2, 20, at(0), product_id=3),
            price_change(3, 20, at(0), product_id=3),
            price_change(4, 0, at(0), product_id=3, change_percent=None),
        ],
    )
    assert collect_tuples(catalog.category_subtree_rollup(spark, source)) == [
        (1, 3, 2, 1, 3, 10.0),
        (2, 2, 2, 1, 3, 10.0),
        (3, 1, 1, 1, 2, 20.0),
        (5, 1, 1, 0, 0, None),
        (6, 2, 1, 0, 0, None),
        (7, 1, 1, 0, 0, None),
    ]


def test_favorite_products_use_earliest_non_deleted_timestamp_and_ignore_zero_prices(
    spark, export
):
    duplicates = [
        make_favorite(1, 7, 1, created_at=at(0), **SOFT_DELETED),
        *(make_favorite(n, 7, 1, created_at=at(n)) for n in (3, 2)),
    ]
    source = export(
        users=[{"id": 7}, {"id": 8, **SOFT_DELETED}],
        products=[{"id": 1}, {"id": 2}, {"id": 3, **SOFT_DELETED}],
        variants=[
            variant(1, price=0.0, stock_count=1),
            variant(2, price=9.0),
            variant(3, price=1.0, **SOFT_DELETED),
        ],
        user_favorites=[
            *duplicates,
            make_favorite(4, 7, 2),
            make_favorite(5, 7, 3),
            make_favorite(6, 8, 1),
        ],
    )
    result_df = catalog.user_favorite_products(spark, source)
    assert collect_tuples(result_df) == [
        (7, 1, at(2), "p1", "p1", 9.0, True),
        (7, 2, LONG_AGO, "p2", "p2", None, False),
    ]


def test_stock_cover_uses_sales_from_last_14_full_days(spark, export):
    start = datetime(2025, 6, 17)
    changes = [
        (-100, start - MICROSECOND),
        (-3, start),
        (-4, JULY - MICROSECOND),
        (-100, JULY),
        (50, at(0)),
        (None, at(0)),
    ]
    source = export(
        products=[{"id": 1}, {"id": 2}],
        variants=[
            variant(1, stock_count=5),
            variant(2, stock_count=-2),
            variant(3, stock_count=9, **SOFT_DELETED),
        ],
        stock_histories=[stock_change(n, *change) for n, change in enumerate(changes)]
        + [stock_change(9, -1, at(0), **SOFT_DELETED)],
        user_favorites=[make_favorite(1, 7, 1), make_favorite(2, 7, 1)],
    )
    assert collect_tuples(analysis.stock_cover(spark, source)) == [
        (1, 5, 7, 1, 10.0),
        (2, 0, 0, 0, None),
    ]


def test_discount_audit_flags_original_price_as_inflated_unless_charged_during_month(
    spark, export
):
    offers = [
        (50.0, 100.0),
        (90.0, 120.0),
        (50.0, 100.0),
        (50.0, 50.0),
        (0.0, 9.0),
        (None, 9.0),
    ]
    source = export(
        variants=[
            variant(n, price=price, original_price=original)
            for n, (price, original) in enumerate(offers, 1)
        ],
        price_histories=[
            price_change(1, -100, JUNE),
            price_change(2, -20, JULY - MICROSECOND, variant_id=2),
            price_change(3, -20, JUNE - MICROSECOND, variant_id=3),
            price_change(4, -20, JULY, variant_id=3),
        ],
    )
    assert collect_tuples(analysis.discount_claim_audit(spark, source)) == [
        (1, 50.0, 100.0, 50.0, False, True),
        (2, 80.0, 100.0, 25.0, True, False),
        (3, 50.0, 50.0, 50.0, True, True),
    ]


def test_price_glitches_require_over_5x_deviation_from_median_and_at_least_5_prices(
    spark, export
):
    prices = [(1, price) for price in (0.0, 2.0, 8.0, 12.0, 50.0, 51.0)]
    prices += [(2, price) for price in (10.0, 10.0, 10.0, 999.0, None)]
    history = [
        price_change(n, 0, at(n), variant_id=variant_id, new_price=price)
        for n, (variant_id, price) in enumerate(prices)
    ]
    result_df = analysis.price_glitches(spark, export(price_histories=history))
    assert collect_tuples(result_df) == [
        (0, 1, 0.0, 10.0, "low"),
        (5, 1, 51.0, 10.0, "high"),
    ]


def test_seller_scorecard_weights_ratings_and_does_not_treat_null_stock_as_sold_out(
    spark, export
):
    ratings = [
        ("s", 5.0, 3),
        ("s", 1.0, 1),
        ("s", None, 50),
        ("S", 4.0, 0),
        (None, 4.0, 1),
    ]
    columns = ("id", "seller_external_id", "rating", "rating_count")
    source = export(
        products=[dict(zip(columns, (n, *row))) for n, row in enumerate(ratings, 1)],
        variants=[
            variant(n, stock_count=stock) for n, stock in enumerate([1, 0, -1, None])
        ],
        user_favorites=[make_favorite(1, 7, 1), make_favorite(2, 7, 2)],
        price_histories=[
            price_change(n, 0, at(0), change_percent=pct)
            for n, pct in enumerate([-30.0, -30.5, None])
        ],
    )
    result_df = analysis.seller_scorecard(spark, source)
    assert collect_tuples(result_df) == [
        ("S", 1, None, 0, 0, 0, 0, 0),
        ("s", 3, 4.0, 4, 2, 1, 3, 1),
    ]


def test_daily_stock_trend_total_includes_deleted_rows_and_nulls(spark, export):
    start = NOW - timedelta(days=30)
    changes = [
        (9, start),
        (None, start + MICROSECOND),
        (4, NOW),
        (0, NOW),
        (9, NOW + MICROSECOND),
    ]
    history = [stock_change(n, *change) for n, change in enumerate(changes)] + [
        stock_change(9, -1, NOW, **SOFT_DELETED)
    ]
    result_df = analysis.daily_stock_trend(spark, export(stock_histories=history))
    assert collect_tuples(result_df) == [
        (start.date(), None, 0, 0, 0, 1),
        (NOW.date(), 1.0, 1, 1, 1, 3),
    ]


def test_stock_history_ranks_across_variants_and_breaks_ties_by_highest_id(
    spark, export
):
    history = [
        stock_change(1, 1, at(5)),
        stock_change(2, None, at(5), variant_id=2),
        stock_change(3, 1, at(0)),
        stock_change(4, 1, at(3), **SOFT_DELETED),
        stock_change(5, 1, at(0), product_id=2),
    ]
    actual = collect_tuples(
        analysis.product_stock_history(spark, export(stock_histories=history)),
        "history_id",
        "recency",
    )
    assert actual == [(1, 2), (2, 1), (3, 3), (5, 1)]


def test_weekly_subtotals_distinguish_null_category_from_all_categories(spark, export):
    monday = datetime(2025, 6, 16)
    source = export(
        products=[
            {"id": 1, "category_id": 4, "brand_external_id": "b"},
            {"id": 2, "brand_external_id": "b"},
        ],
        price_histories=[
            price_change(1, -10, monday),
            price_change(2, -8, monday + timedelta(days=7) - MICROSECOND),
            price_change(3, 30, monday, product_id=2),
            price_change(4, -50, monday, product_id=3),
        ],
    )
    assert collect_tuples(analysis.category_brand_price_trends(spark, source)) == [
        (monday.date(), "all", None, None, 3, 2, 1, 4.0),
        (monday.date(), "brand", None, "b", 3, 2, 1, 4.0),
        (monday.date(), "category", None, None, 1, 1, 0, 30.0),
        (monday.date(), "category", 4, None, 2, 1, 1, -9.0),
        (monday.date(), "category_brand", None, "b", 1, 1, 0, 30.0),
        (monday.date(), "category_brand", 4, "b", 2, 1, 1, -9.0),
    ]


def test_closing_stock_is_backfilled_from_previous_value_of_first_change(spark, export):
    last_day = datetime(2025, 6, 30)
    source = export(
        products=[{"id": 1}],
        variants=[
            variant(1, price=1.0, stock_count=1, created_at=last_day - MICROSECOND),
            variant(2, stock_count=7, created_at=last_day),
        ],
        price_histories=[
            price_change(1, -20, last_day),
            price_change(2, -50, last_day),
        ],
        stock_histories=[
            stock_change(1, -1, JULY - MICROSECOND, previous_stock=3, new_stock=2)
        ],
    )
    result_df = analysis.daily_inventory_value(spark, source)
    assert collect_tuples(result_df) == [
        (date(2025, 6, 29), None, 1, 1, 3, 300.0),
        (date(2025, 6, 30), None, 2, 2, 9, 100.0),
    ]


def test_integrity_audit_counts_rows_and_includes_empty_relations(spark, export):
    products = [
        {"id": n, "category_id": category}
        for n, category in enumerate([1, 4, 4, 99, None])
    ]
    source = export(
        categories=CATEGORY_TREE,
        products=[*products, {"id": 9, **SOFT_DELETED}],
        user_favorites=[make_favorite(1, 7, 9)],
    )
    actual = collect_tuples(maintenance.store_integrity_audit(spark, source))
    assert len(actual) == 12
    assert [row for row in actual if row[1:] != (0, 0, 0, 0)] == [
        ("categories.parent_id", 6, 1, 0, 1),
        ("products.category_id", 5, 1, 1, 2),
        ("user_favorites.product_id", 1, 0, 0, 1),
        ("user_favorites.user_id", 1, 0, 1, 0),
    ]


def test_notification_fatigue_buckets_daily_counts_by_powers_of_two_and_treats_null_messages_as_distinct(
    spark, export
):
    deliveries = [
        (7, 0, "a", True),
        (7, 1, "a", None),
        (7, 2, None, False),
        (7, 3, None, False),
        (7, 24, "a", True),
    ]
    rows = [
        {
            "id": n,
            "user_id": user,
            "product_id": 1,
            "delivered_at": at(hour),
            "message": message,
            "is_read": is_read,
        }
        for n, (user, hour, message, is_read) in enumerate(
            [*deliveries, (8, 0, "a", False)]
        )
    ]
    result_df = notifications.notification_fatigue(spark, export(notifications=rows))
    assert collect_tuples(result_df) == [(1, 2, 2, 0.5, 0.0), (4, 1, 4, 0.25, 0.25)]


def test_24h_sales_windows_around_price_drop_exclude_start_and_include_end(
    spark, export
):
    changes = [
        (at(-24), -1),
        (at(-24) + MICROSECOND, -2),
        (at(0), -4),
        (at(0) + MICROSECOND, -8),
        (at(5), 50),
        (at(24), -16),
    ]
    stock_history = [
        {
            "id": n,
            "product_id": 1,
            "variant_id": 1,
            "created_at": ts,
            "change_quantity": quantity,
        }
        for n, (ts, quantity) in enumerate(
            [*changes, (at(24) + MICROSECOND, -32), (at(1), None)]
        )
    ]
    drops = [
        price_change(1, -10, at(0)),
        price_change(2, -9.99, at(0)),
        price_change(3, -50, at(0), variant_id=2),
    ]
    result_df = analysis.price_drop_stock_response(
        spark, export(price_histories=drops, stock_histories=stock_history)
    )
    assert collect_tuples(result_df) == [(1, 1, -10, 6, 24), (3, 2, -50, 0, 0)]


def test_price_intervals_end_at_next_different_price_and_use_last_change_per_timestamp(
    spark, export
):
    changes = [(5, 0), (9, 1), (5, 1), (-100, 4)]
    history = [
        price_change(n, percent, at(hour)) for n, (percent, hour) in enumerate(changes)
    ]
    history += [
        price_change(8, 7, at(2), **SOFT_DELETED),
        price_change(9, 7, at(3), new_price=None),
    ]
    assert collect_tuples(
        analysis.variant_price_intervals(spark, export(price_histories=history))
    ) == [
        (1, at(0), at(4), 105),
        (1, at(4), None, 0),
    ]
