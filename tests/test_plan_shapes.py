"""Check the query plan properties needed to scale, regardless of test data size."""

import re

import pytest

from shelftide.plans import analysis, catalog, crawl
from tests.support.frames import get_final_plan


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "report",
    [
        crawl.product_document_decode,
        crawl.attribute_value_catalog,
        crawl.product_videos,
    ],
)
def test_response_body_is_parsed_once_and_only_for_successful_requests(
    spark, source, report
):
    plan = get_final_plan(report(spark, source))
    assert plan.count("from_json(") == 1
    assert re.search(r"DataFilters: \[.*http_status", plan)


def test_price_trend_prunes_unused_columns(spark, source):
    plan = get_final_plan(analysis.daily_price_trend(spark, source))
    assert "ReadSchema: struct<change_percent:double,created_at:timestamp_ntz>" in plan


def test_three_ordered_scans_share_one_shuffle(spark, source, either_path):
    assert (
        get_final_plan(analysis.variant_price_intervals(spark, source)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        catalog.product_list_pages,
        analysis.favorite_price_since_added,
        analysis.price_drop_stock_response,
        analysis.daily_inventory_value,
    ],
)
def test_optional_filters_and_time_ranges_avoid_cross_joins(spark, source, report):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_final_plan(report(spark, source)),
    )
