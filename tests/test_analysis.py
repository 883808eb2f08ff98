import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from shelftide.plans import analysis
from shelftide.plans.analysis import estimates, findings
from shelftide.sources.schemas import PRIORITIES_TOPIC
from shelftide.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_records, run_sql, collect_tuples
from tests.support.exports import at, price_change

ACTIVE_PRODUCTS_SQL = "x JOIN products p ON p.id = x.product_id WHERE x.deleted_at IS NULL AND p.deleted_at IS NULL"


@pytest.fixture(params=["sample_tables", "awkward_rows", "no_rows"])
def source(request, data_dir, export):
    if request.param == "sample_tables":
        return str(data_dir / "sf0.1")
    return (
        export(**generate_edge_case_tables(5))
        if request.param == "awkward_rows"
        else export()
    )


def group_sql_results(source, sql):
    """Run a two-column query and group the second column's values by the first."""
    groups = defaultdict(list)
    for key, value in zip(
        *(column.to_pylist() for column in run_sql(source, sql).columns)
    ):
        groups[key].append(value)
    return groups


@pytest.mark.parametrize(
    ("days", "dates"),
    [(2, 2), ("+2", 2), (10**12, 40), (0, 30), (-1, 30), ("x", 30), (2.5, 30)],
)
def test_price_trend_defaults_to_30_days_unless_given_positive_integer(
    spark, export, days, dates
):
    source = export(
        price_histories=[price_change(day, 1, at(-24 * day)) for day in range(-1, 40)]
    )
    assert analysis.daily_price_trend(spark, source, at(0), days).count() == dates


def test_price_history_filters_by_product_id(spark, export):
    source = export(
        price_histories=[price_change(n, 1, at(0), product_id=n % 2) for n in range(4)]
    )
    assert collect_tuples(
        analysis.product_price_history(spark, source, [1]), "recency", "history_id"
    ) == [(1, 3), (2, 1)]


def test_hourly_analysis_publishes_priorities_once_per_as_of_time(
    spark, export, target
):
    source = export(
        products=[
            {"id": n, "favorite_count": 99 + n, "is_active": True} for n in (1, 2)
        ]
    )
    for hour in (0, 0, 1):
        findings_df = analysis.hourly_analysis_job(spark, source, target, at(hour))
        assert collect_tuples(findings_df) == [("trending", 2, "p2", 101.0, 8)]
    store = Store(spark, target)
    published = collect_tuples(
        store.read(PRIORITIES_TOPIC), "published_at", "msg_key", "payload"
    )
    assert [
        (published_at, key, json.loads(payload))
        for published_at, key, payload in published
    ] == [(at(hour), "p2", {"product_id": "p2", "priority": 8}) for hour in (0, 1)]
    assert collect_tuples(
        store.read(findings.SUMMARIES_TABLE), "as_of", "sudden_drop", "trending"
    ) == [(at(0), 0, 1), (at(1), 0, 1)]


def test_approx_category_audience_is_within_tolerance(spark, source):
    user_ids = group_sql_results(
        source, f"SELECT category_id, user_id FROM user_favorites {ACTIVE_PRODUCTS_SQL}"
    )
    user_ids = {("category", category): ids for category, ids in user_ids.items()} | {
        ("all", None): sum(user_ids.values(), [])
    }
    rows = collect_tuples(analysis.approx_category_audience(spark, source))
    assert len(rows) == len(user_ids)
    for grain, category, favorite_count, estimate in rows:
        assert favorite_count == len(user_ids[grain, category])
        assert estimate == pytest.approx(
            len(set(user_ids[grain, category])), rel=0.03, abs=1
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, source):
    rows = f"price_histories {ACTIVE_PRODUCTS_SQL} AND change_percent IS NOT NULL"
    changes_by_category = group_sql_results(
        source,
        f"SELECT category_id, change_percent FROM {rows} ORDER BY change_percent",
    )
    rows = collect_tuples(analysis.approx_price_change_quantiles(spark, source))
    assert len(rows) == len(changes_by_category)
    for category, count, *quantiles in rows:
        values = changes_by_category[category]
        assert count == len(values)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_busiest_products_matches_exact_result(spark, source):
    union_sql = "(FROM price_histories UNION ALL BY NAME FROM stock_histories)"
    changes_by_product = group_sql_results(
        source, f"SELECT product_id, id FROM {union_sql} WHERE deleted_at IS NULL"
    )
    total = sum(map(len, changes_by_product.values()))
    expected = [
        (product, len(ids), total)
        for product, ids in sorted(changes_by_product.items())
        if len(ids) > 0.002 * total
    ]
    assert collect_tuples(analysis.approx_busiest_products(spark, source)) == expected


def test_stored_sketches_support_arbitrary_rolling_windows(spark, source, target):
    variants_by_date = group_sql_results(
        source,
        "SELECT created_at::DATE, variant_id FROM price_histories WHERE deleted_at IS NULL",
    )
    default_windows_df = analysis.approx_rolling_repriced_variants(
        spark, source, target
    )
    custom_window_df = estimates.compute_rolling_estimates(
        Store(spark, target).read(estimates.DAILY_SKETCHES_TABLE), [2]
    )
    rows = collect_records(
        default_windows_df.join(custom_window_df, ["change_date", "change_count"])
    )
    assert {row["change_date"]: row["change_count"] for row in rows} == {
        day: len(ids) for day, ids in variants_by_date.items()
    }
    for row in rows:
        for window_days in (2, 7, 30):
            variants = {
                v
                for lag in range(window_days)
                for v in variants_by_date.get(
                    row["change_date"] - timedelta(days=lag), []
                )
            }
            assert row[f"approx_variants_{window_days}d"] == pytest.approx(
                len(variants), rel=0.03, abs=1
            )
