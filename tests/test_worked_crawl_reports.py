"""Tests for crawl log reports against hand-computed expected rows."""

from datetime import timedelta

import numpy as np
import pytest

from shelftide.plans import catalog, crawl
from shelftide.rules import DEFAULT_AS_OF as NOW
from tests.support.compare import collect_tuples
from tests.support.exports import LONG_AGO, at, message, response

MICROSECOND = timedelta(microseconds=1)
SOFT_DELETED = {"deleted_at": LONG_AGO}


def make_attribute(attribute_id, value, name="Color"):
    return {"id": attribute_id, "name": name, "value": value}


def make_related_responses(**related_ids):
    bodies = (
        {"id": external_id, "relatedProductIds": ids}
        for external_id, ids in related_ids.items()
    )
    return [response(fetch_id, body) for fetch_id, body in enumerate(bodies)]


def test_field_changes_order_by_time_then_id_and_treat_missing_values_as_empty(
    spark, export
):
    latest = response(1, {"id": "a", "name": "tea", "installmentCount": 3}, at(5))
    responses = [
        latest,
        latest,
        response(2, {"id": "a", "name": "Tea", "isInStock": True}, at(1)),
        response(3, {"id": "a", "name": "Tea", "brandId": "b"}, at(1)),
        response(4, {"id": "a", "name": "refused"}, at(2), status=500),
        response(5, {"id": "b", "name": "first of its kind"}),
    ]
    assert collect_tuples(
        crawl.product_field_changes(spark, export(crawl_responses=responses))
    ) == [
        (1, "brandId", "a", "b", "", at(5)),
        (1, "installmentCount", "a", "0", "3", at(5)),
        (1, "name", "a", "Tea", "tea", at(5)),
        (3, "brandId", "a", "", "b", at(1)),
        (3, "isInStock", "a", "true", "false", at(1)),
    ]


def test_category_stubs_use_latest_name_and_skip_soft_deleted_categories(spark, export):
    product_rows = [
        ("a", "new", "Old"),
        ("a", "new", "Older"),
        ("b", "new", " Latest "),
        ("c", "c1", "x"),
        ("d", "", "x"),
    ]
    bodies = [
        dict(zip(("id", "categoryId", "categoryName"), row)) for row in product_rows
    ]
    source = export(
        categories=[{"id": 1, **SOFT_DELETED}],
        crawl_responses=[response(*row) for row in enumerate(bodies)],
    )
    assert collect_tuples(crawl.category_stubs(spark, source)) == [
        ("new", " Latest ", 0, True, at(0), 2)
    ]


def test_attribute_links_accumulate_values_and_use_latest_name_across_products(
    spark, export
):
    responses = [
        response(
            1,
            {
                "id": "a",
                "attributes": [
                    make_attribute("1", "red"),
                    make_attribute("1", ""),
                    make_attribute("", "no"),
                ],
            },
        ),
        response(2, {"id": "a", "attributes": [make_attribute("1", "Red")]}),
        response(
            3,
            {
                "id": "b",
                "attributes": [
                    make_attribute("1", "red", "Tint"),
                    make_attribute("1", "red", "Hue"),
                ],
            },
        ),
        response(
            4,
            {
                "id": "b",
                "variants": [
                    {"id": "v", "attributes": [make_attribute("1", "blue", "Shade")]}
                ],
            },
        ),
    ]
    result_df = crawl.product_attribute_links(spark, export(crawl_responses=responses))
    assert collect_tuples(result_df) == [
        ("a", "1", "Hue", ["", "Red", "red"]),
        ("b", "1", "Hue", ["red"]),
    ]


def test_variant_attribute_value_is_shared_only_with_parent_product(spark, export):
    variants = [
        {"id": "v", "attributes": [make_attribute("1", "superseded")]},
        {
            "id": "v",
            "attributes": [
                make_attribute("1", "a b*~"),
                make_attribute("2", "é"),
                make_attribute("", "no"),
            ],
        },
        {"id": "", "attributes": [make_attribute("1", "no")]},
    ]
    responses = [
        response(1, {"id": "a", "variants": variants}),
        response(2, {"id": "a", "attributes": [make_attribute("1", "a b*~")]}),
        response(3, {"id": "b", "attributes": [make_attribute("2", "é")]}),
    ]
    result_df = crawl.variant_attribute_links(spark, export(crawl_responses=responses))
    assert collect_tuples(result_df) == [
        ("a", "v", "1-a+b%2A~", True),
        ("a", "v", "2-%C3%A9", False),
    ]


def test_each_response_is_counted_once_as_error_malformed_or_decoded(spark, export):
    outcomes = [
        ({}, 200),
        (None, 200),
        ("", 200),
        ({"rating": "high"}, 200),
        ({"id": "a"}, 429),
        (None, None),
    ]
    responses = [
        response(n, body, at(1) - MICROSECOND, status=status)
        for n, (body, status) in enumerate(outcomes)
    ]
    responses += [
        responses[4],
        response(6, {}, at(1), kind="listing"),
        response(7, {}, at(1), kind="unknown"),
    ]
    result_df = crawl.crawl_health_hourly(spark, export(crawl_responses=responses))
    assert collect_tuples(result_df) == [
        (at(0), "product", 6, 1, 2, 1, 3, 1),
        (at(1), "listing", 1, 0, 0, 0, 0, 1),
    ]


def test_gap_of_exactly_one_interval_is_neither_late_nor_overdue(spark, export):
    minutes_ago = [
        ("p1", 17.5),
        ("p1", 10),
        ("p1", 10),
        ("p1", 5),
        ("p2", 15.5),
        ("p2", -1),
        ("p4", 1),
    ]
    source = export(
        products=[{"id": 1}, {"id": 2}, {"id": 3}, {"id": 4, **SOFT_DELETED}],
        user_favorites=[
            {"id": 1, "user_id": 7, "product_id": 1},
            {"id": 2, "user_id": 7, "product_id": 2, **SOFT_DELETED},
        ],
        topic_messages=[
            message(
                n,
                "product-updates",
                {"external_id": external_id},
                NOW - timedelta(minutes=minutes),
            )
            for n, (external_id, minutes) in enumerate(minutes_ago)
        ],
    )
    assert collect_tuples(crawl.crawl_freshness(spark, source)) == [
        (1, 5, 3, NOW - timedelta(minutes=5), 7.5, 1, False),
        (2, 15, 1, NOW - timedelta(minutes=15.5), None, 0, True),
        (3, 15, 0, None, None, 0, True),
    ]


def test_related_links_exclude_self_links_and_deleted_or_unknown_products(
    spark, export
):
    responses = make_related_responses(
        p1=["p2", "p2", "p1", "p3", "p4", "unknown"], p2=["p1"], p4=["p1"]
    )
    responses += [response(9, {"id": "p1", "relatedProductIds": ["p3"]})]
    source = export(
        products=[{"id": 1}, {"id": 2}, {"id": 3}, {"id": 4, **SOFT_DELETED}],
        crawl_responses=responses,
    )
    result_df = catalog.related_product_links(spark, source)
    assert collect_tuples(result_df) == [
        (1, 2, at(0), True),
        (1, 3, at(9), False),
        (2, 1, at(1), True),
    ]


def test_connected_components_use_lexicographic_min_id_and_ignore_link_direction(
    spark, export
):
    source = export(
        crawl_responses=make_related_responses(p9=["x", ""], p10=["x"], alone=["alone"])
    )
    result_df = catalog.related_product_groups(spark, source)
    assert collect_tuples(result_df) == [
        ("alone", "alone", 1),
        ("p10", "p10", 3),
        ("p9", "p10", 3),
        ("x", "p10", 3),
    ]


def test_pagerank_redistributes_dangling_node_rank_uniformly(spark, export):
    source = export(
        crawl_responses=make_related_responses(a=["b", "b", "c", "a"], b=["c", ""])
    )
    transition_matrix = np.array([[0, 1 / 2, 1 / 2], [0, 0, 1], [1 / 3, 1 / 3, 1 / 3]])
    scores = np.full(3, 1 / 3) @ np.linalg.matrix_power(
        0.05 + 0.85 * transition_matrix, 20
    )
    result_df = catalog.related_product_rank(spark, source)
    assert collect_tuples(result_df) == list(
        zip("abc", [0, 1, 2], map(pytest.approx, scores))
    )


def test_document_is_decoded_once_with_defaults_for_missing_fields(spark, export):
    full_body = {
        "id": "p1",
        "name": 'a "b"',
        "rating": 4,
        "isInStock": True,
        "brandId": "b",
        "images": [{}, {}],
        "new": 1,
    }
    invalid_bodies = [{"id": "p3", "ratingCount": 1.5}, {"id": ""}, "[]"]
    responses = [
        response(n, body)
        for n, body in enumerate(
            [full_body, {"id": "p2", "name": None}, *invalid_bodies]
        )
    ]
    source = export(
        crawl_responses=[*responses, responses[0], response(9, full_body, status=500)]
    )
    columns = (
        "external_id",
        "name",
        "rating",
        "is_active",
        "brand_external_id",
        "image_count",
        "last_updated",
    )
    assert collect_tuples(crawl.product_document_decode(spark, source), *columns) == [
        ("p1", 'a "b"', 4.0, True, "b", 2, at(0)),
        ("p2", "", 0.0, False, "", 0, at(1)),
    ]


def test_attribute_values_use_exact_matching_and_url_encoded_keys(spark, export):
    def make_colors(*values):
        return {"attributes": [{"id": "c", "value": value} for value in values]}

    superseded = {"id": "v"} | make_colors("gone")
    latest = {"id": "v"} | make_colors("a b*~", "\u00e9")
    missing_id = make_colors("none")
    bodies = [
        {"id": "p1", "variants": [superseded, latest, missing_id]} | make_colors(None),
        {"id": "p2"} | make_colors("a b*~"),
    ]
    source = export(
        crawl_responses=[response(n, body) for n, body in enumerate(bodies * 2)]
    )
    assert collect_tuples(crawl.attribute_value_catalog(spark, source)) == [
        ("c", "", "c-", True, False, 1),
        ("c", "a b*~", "c-a+b%2A~", True, True, 2),
        ("c", "\u00e9", "c-%C3%A9", False, True, 1),
    ]
