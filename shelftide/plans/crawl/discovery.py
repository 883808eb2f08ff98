"""Jobs that discover crawl targets from category lists, product listings and on-demand requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators import normalize, priorities
from shelftide.operators.joins import skew_join, union_all
from shelftide.operators.merge import upsert_rows, with_untouched_rows
from shelftide.operators.timeline import forward_as_of_join
from shelftide.plans.crawl.scheduling import REJECTED_LISTINGS_TABLE
from shelftide.sources.requests import select_route_requests
from shelftide.sources.responses import (
    CRAWL_ORDER,
    filter_accepted,
    decode_responses,
    materialize_decoded,
    filter_newly_rejected,
)
from shelftide.sources.scratch import materialize, materialize_all
from shelftide.sources.store import Store, live

FETCH_QUEUE_TABLE = "fetch_queue"
REQUESTED_PRODUCTS_TABLE = "requested_products"
REJECTED_CATEGORY_LISTS_TABLE = "refused_category_lists"


def category_sync(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the marketplace's category lists into the store and return every category with its merge outcome.

    A listed category is fully overwritten, including its description. A parent that is neither
    stored nor listed appears in the result but cannot be persisted because it has no id.
    """
    store = Store.for_job(spark, source, target)
    return sync_categories(store, store.read("crawl_responses"))


def sync_categories(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert and commit the category lists in ``responses``. See :func:`category_sync` for the result."""
    decoded = materialize_decoded(decode_responses(responses, "categories"))
    stored = store.read("categories", tracked=True)
    incoming = normalize.extract_categories(filter_accepted(decoded))
    merged = upsert_rows(
        stored, incoming, ["external_id"], store.highest_id("categories")
    )
    merged = materialize(with_untouched_rows(stored, merged.drop("incoming")))

    by_external_id = merged.select(
        F.col("external_id").alias("parent_external_id"),
        F.col("id").alias("listed_parent"),
    )
    by_id = merged.select(
        F.col("id").alias("parent_id"), F.col("external_id").alias("stored_parent")
    )
    parent_id = F.when(F.col("outcome") == "kept", F.col("parent_id")).otherwise(
        F.col("listed_parent")
    )
    resolved = merged.join(by_external_id, "parent_external_id", "left").withColumn(
        "parent_id", parent_id
    )
    store.commit(
        change={"categories": resolved.where("outcome != 'kept'")},
        append={
            REJECTED_CATEGORY_LISTS_TABLE: filter_newly_rejected(
                store, REJECTED_CATEGORY_LISTS_TABLE, decoded
            )
        },
    )
    parent_external_id = F.coalesce(
        "parent_external_id", F.when(F.col("outcome") == "kept", F.col("stored_parent"))
    )
    return merged.join(by_id, "parent_id", "left").select(
        "external_id",
        "stored_id",
        "outcome",
        "name",
        "description",
        parent_external_id.alias("parent_external_id"),
        "level",
        "is_active",
    )


def listing_discovery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Queue listed products missing from the catalog, and assign a default priority to known products without one.

    Returns every listed product with its decision and the category and time of its first listing.
    """
    store = Store.for_job(spark, source, target)
    listings = materialize_decoded(
        decode_responses(store.read("crawl_responses"), "listing")
    )
    listing_entries = filter_accepted(listings).dropDuplicates(["fetch_id"])
    listing_entries = listing_entries.withColumn(
        "external_id", F.explode(normalize.listed_product_ids())
    )
    listed = listing_entries.groupBy("external_id").agg(
        F.count("*").alias("listings"),
        F.min("fetched_at").alias("first_listed_at"),
        F.min_by("target_id", F.struct(*CRAWL_ORDER)).alias("category_external_id"),
    )
    defaults = priorities.derive_default_priorities(
        store.read("products"), store.read("user_favorites"), listed
    )
    discovered = listed.join(defaults, "external_id", "left")
    discovered = materialize(
        discovered.withColumn(
            "decision", F.expr("IF(priority IS NULL, 'fetch', 'known')")
        )
    )

    queue = discovered.where("decision = 'fetch'").select(
        "external_id", "category_external_id", "first_listed_at"
    )
    new_priorities = store.unseen(
        discovered.where("decision = 'known'"), "crawl_priorities", ["external_id"]
    )
    store.commit(
        replace={FETCH_QUEUE_TABLE: queue},
        append={
            "crawl_priorities": new_priorities,
            REJECTED_LISTINGS_TABLE: filter_newly_rejected(
                store, REJECTED_LISTINGS_TABLE, listings
            ),
        },
    )
    return discovered.select(
        "external_id",
        "decision",
        "priority",
        "listings",
        "first_listed_at",
        "category_external_id",
    )


def on_demand_crawl(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match each on-demand category or product crawl request to the first subsequent response.

    Writes the product ids from these responses for ingestion, and returns each request's outcome:
    category_not_found, pending, failed or done.
    """
    store = Store.for_job(spark, source, target)
    requests = select_route_requests(
        store.read("api_requests"), "crawl_category", "crawl_product"
    )
    results = resolve_crawl_requests(
        requests, store.read("crawl_responses"), store.read("categories")
    ).drop("served_at")
    products_by_fetch = results.select("fetch_id", "product_ids").distinct()
    requested_products = products_by_fetch.select(
        "fetch_id", F.explode("product_ids").alias("external_id")
    )
    store.commit(replace={REQUESTED_PRODUCTS_TABLE: requested_products})
    return results


def resolve_crawl_requests(
    requests: DataFrame, responses: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each crawl request's ``outcome`` and its response's ``fetch_id``, ``product_ids`` and ``served_at``."""
    known_categories = live(categories).select(
        "external_id", F.lit(True).alias("is_category")
    )
    crawl_requests = requests.join(known_categories, "external_id", "left").select(
        "request_id",
        "route",
        F.expr("route = 'crawl_product' OR is_category IS TRUE").alias("is_valid"),
        F.expr("IF(route = 'crawl_product', 'product', 'listing')").alias("kind"),
        F.col("external_id").alias("target_id"),
        F.col("received_at").alias("at"),
    )
    fetches = responses.where("target_id IS NOT NULL").selectExpr(
        "kind", "target_id", "fetched_at AS at", "fetch_id"
    )
    joined = forward_as_of_join(
        *materialize_all(crawl_requests, fetches.distinct()),
        ["kind", "target_id"],
        "at",
        "next"
    )
    joined = materialize(
        joined.withColumn("fetch_id", F.when(F.col("is_valid"), F.col("next.fetch_id")))
    )

    # Decode only the small subset of responses matched to a request.
    matched = skew_join(
        responses,
        materialize(joined.select("fetch_id").distinct()),
        "fetch_id",
        "left_semi",
    )
    ids_by_kind = {
        "listing": normalize.listed_product_ids(),
        "product": F.array_remove(F.array("id"), ""),
    }
    is_failed = F.expr("(reason IN ('http_error', 'malformed')) IS TRUE")
    products_by_fetch = union_all(
        decode_responses(matched, kind).select(
            "fetch_id", F.when(~is_failed, F.sort_array(ids)).alias("product_ids")
        )
        for kind, ids in ids_by_kind.items()
    )
    outcome = (
        F.when(~F.col("is_valid"), "category_not_found")
        .when(F.col("fetch_id").isNull(), "pending")
        .when(F.col("product_ids").isNull(), "failed")
        .otherwise("done")
    )
    product_ids = F.coalesce("product_ids", F.array()).alias("product_ids")
    results = skew_join(joined, products_by_fetch.distinct(), "fetch_id")
    results = results.withColumns({"outcome": outcome, "served_at": F.col("next.at")})
    return materialize(
        results.select(
            "request_id", "route", "outcome", "fetch_id", product_ids, "served_at"
        )
    )
