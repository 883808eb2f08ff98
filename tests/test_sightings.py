"""Test deduplication of crawl responses and of variants repeated within a document."""

from shelftide.plans import crawl
from tests.support.compare import collect_tuples
from tests.support.exports import response


def test_price_change_detection_deduplicates_responses_and_variants(
    spark, export, either_path
):
    def make_response(fetch_id, *variants):
        return response(
            fetch_id,
            {
                "id": "p1",
                "variants": [{"id": name, "price": price} for name, price in variants],
            },
        )

    duplicated_response = make_response(
        2, ("b", 1), ("a", 2), ("", 3), ("b", 4), ("", 5), ("b", 6)
    )
    source = export(
        crawl_responses=[
            make_response(1, ("a", 10), ("b", 10), ("", 10)),
            make_response(3, ("a", 2), ("b", 7)),
        ]
    )
    for _ in range(4):
        source.add(crawl_responses=[duplicated_response] * 5)
    changes = collect_tuples(
        crawl.price_change_detection(spark, source),
        "variant_external_id",
        "previous_price",
        "new_price",
    )
    assert changes == [("a", 10, 2), ("b", 6, 7), ("b", 10, 6)]
