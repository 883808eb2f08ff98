"""Build the consolidated list of products for the fetcher to fetch next."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.times import timestamp_lit
from shelftide.operators.catalog import get_active_products
from shelftide.operators.joins import union_all
from shelftide.operators.retries import (
    MAX_TRACKED_FETCHES,
    classify_fetches,
    build_retry_plan,
)
from shelftide.plans.crawl.discovery import resolve_crawl_requests
from shelftide.plans.crawl.scheduling import (
    CRAWL_FACTS,
    get_current_schedule,
    read_log_until,
    stage_schedule,
)
from shelftide.session import run_concurrently
from shelftide.sources.arrivals import get_incremental_rows
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.requests import select_route_requests
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

FETCH_LIST_TABLE = "fetch_list"
# Per-product fetch state: ``is_documented``, the latest ``requested_at``, and its ``recent`` fetches.
FETCH_FACTS = KeyedTable("fetch_facts", ["external_id"])
# Category crawl requests with no subsequent listing response yet.
PENDING_REQUESTS_TABLE = "waiting_category_requests"

DEFAULT_AS_OF = datetime(2025, 7, 8)


def next_fetch_list(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return the fetch list at ``as_of``: one row per product, with its reasons sorted alphabetically.

    *high* and *regular* mark the next batch of each tier. A product is *new* if it was listed since its
    last fetch and has no active catalog row or document, *requested* if a crawl of it or its category
    was requested since then, and due for a *retry* once the backoff after failed fetches has elapsed.
    Pending entries carry over to later runs, even if the source no longer contains them.
    """
    store = Store.for_job(spark, source, target)
    plan_fetches(store, tuple(rules.TIER_INTERVAL_MINUTES), as_of)
    return store.read(FETCH_LIST_TABLE)


def plan_fetches(store: Store, tiers: Sequence[str], as_of: datetime) -> DataFrame:
    """Commit the priorities, the batches for ``tiers`` and the fetch list, then return the priority list."""
    run_concurrently(
        store.spark,
        lambda: stage_schedule(store, tiers, as_of),
        lambda: _stage_fetch_facts(store, as_of),
    )
    schedule = get_current_schedule(store, tiers)
    facts = FETCH_FACTS.read(store)
    retries = build_retry_plan(
        facts.selectExpr(
            "'product' AS kind", "external_id AS target_id", "inline(recent)"
        )
    )
    product_facts = union_all(
        [
            schedule.selectExpr(
                "external_id", "priority", "IF(in_next_batch, tier, NULL) AS batch"
            ),
            CRAWL_FACTS.read(store).select("external_id", "listed_at", "tried_at"),
            facts.drop("recent"),
            retries.selectExpr("target_id AS external_id", "next_try_at"),
            get_active_products(store.read("products"), "external_id"),
        ]
    )
    merged = product_facts.groupBy("external_id").agg(
        *(F.max(name).alias(name) for name in product_facts.columns[1:])
    )

    def is_pending(timestamp_col: str) -> Column:
        return F.expr(
            f"{timestamp_col} IS NOT NULL AND (tried_at IS NULL OR tried_at < {timestamp_col})"
        )

    conditions = {
        **{tier: F.col("batch") == tier for tier in tiers},
        "new": is_pending("listed_at")
        & F.isnull("product_id")
        & F.isnull("is_documented"),
        "requested": is_pending("requested_at"),
        "retry": F.col("next_try_at") <= timestamp_lit(as_of),
    }
    reasons = F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    ).alias("reasons")
    candidates = merged.select(
        "external_id", reasons, "priority", F.col("tried_at").alias("last_fetched_at")
    )
    store.commit(
        replace={
            FETCH_LIST_TABLE: candidates.where(
                "external_id != '' AND size(reasons) > 0"
            )
        }
    )
    return get_current_schedule(store, tiers)


def _stage_fetch_facts(store: Store, as_of: datetime) -> None:
    responses = read_log_until(store, "crawl_responses", as_of)
    request_log = read_log_until(store, "api_requests", as_of)
    new_responses, fetch_checkpoint = get_incremental_rows(
        store, "product_fetches", responses.where("kind = 'product'"), "fetch_id"
    )
    requests = select_route_requests(request_log, "crawl_product", "crawl_category")
    requests, request_checkpoint = get_incremental_rows(
        store, "crawl_requests", requests, "request_id"
    )
    category_requests = requests.where("route = 'crawl_category'")
    if store.has(PENDING_REQUESTS_TABLE):
        category_requests = category_requests.unionByName(
            store.read(PENDING_REQUESTS_TABLE)
        )
    fetches, request_results = run_concurrently(
        store.spark,
        lambda: materialize(classify_fetches(new_responses, ("product",))),
        lambda: resolve_crawl_requests(
            category_requests,
            responses.where("kind = 'listing'"),
            store.read("categories"),
        ),
    )

    ranked_fetches = fetches.withColumn(
        "age",
        F.row_number().over(Window.partitionBy("target_id").orderBy(F.desc("turn"))),
    )
    latest_fetches = ranked_fetches.where(F.col("age") <= MAX_TRACKED_FETCHES)
    updates = union_all(
        [
            fetches.selectExpr("product AS external_id", "true AS is_documented"),
            requests.where("route = 'crawl_product'").selectExpr(
                "external_id", "received_at AS requested_at"
            ),
            request_results.selectExpr(
                "explode(product_ids) AS external_id", "served_at AS requested_at"
            ),
            latest_fetches.selectExpr(
                "target_id AS external_id",
                "array(struct(turn, http_status, is_usable)) AS recent",
            ),
        ]
    )
    recent = F.slice(
        F.sort_array(F.flatten(F.collect_list("recent")), asc=False),
        1,
        MAX_TRACKED_FETCHES,
    )
    max_aggs = (F.max(name).alias(name) for name in ("is_documented", "requested_at"))
    FETCH_FACTS.fold(
        store,
        updates.where("external_id IS NOT NULL"),
        *max_aggs,
        recent.alias("recent"),
    )
    pending_requests = category_requests.join(
        request_results.where("outcome = 'pending'"), "request_id", "left_semi"
    )
    store.stage(
        replace={PENDING_REQUESTS_TABLE: pending_requests},
        append={**fetch_checkpoint, **request_checkpoint},
    )
