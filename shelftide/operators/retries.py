"""Classify fetches and schedule retries for the failed ones with exponential backoff."""

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.operators.joins import skew_join, union_all
from shelftide.sources.responses import CRAWL_ORDER, HTTP_NOT_FOUND, decode_responses
from shelftide.sources.schemas import BODY_SCHEMAS

INITIAL_BACKOFF_MINUTES = 5
MAX_BACKOFF_MINUTES = 24 * 60
MAX_NOT_FOUND_ATTEMPTS = 3
# The backoff reaches its cap after this many consecutive failures, so older fetches no longer affect it.
MAX_TRACKED_FETCHES = ceil(log2(MAX_BACKOFF_MINUTES / INITIAL_BACKOFF_MINUTES)) + 1

_TARGET_KEY = ["kind", "target_id"]


def classify_fetches(
    responses: DataFrame, kinds: tuple[str, ...] = tuple(BODY_SCHEMAS)
) -> DataFrame:
    """Return each distinct fetch with its crawl order (``turn``), ``is_usable`` flag and ``product`` id, if any."""

    def classify_kind(kind: str) -> DataFrame:
        product_id = (
            F.when(F.col("reason").isNull(), F.col("id"))
            if kind == "product"
            else F.lit(None).cast("string")
        )
        derived_cols = (
            F.struct(*CRAWL_ORDER).alias("turn"),
            F.isnull("reason").alias("is_usable"),
            product_id.alias("product"),
        )
        return decode_responses(responses, kind).select(
            *_TARGET_KEY, "http_status", *derived_cols
        )

    return union_all(map(classify_kind, kinds)).distinct()


def build_retry_plan(fetches: DataFrame) -> DataFrame:
    """Schedule retries for targets whose latest fetches failed. Reads its input, from :func:`classify_fetches`, twice."""
    fetches = fetches.where("target_id IS NOT NULL")
    last_successes = (
        fetches.where("is_usable")
        .groupBy(*_TARGET_KEY)
        .agg(F.max("turn").alias("last_success"))
    )
    failed_fetches = skew_join(
        fetches.where("NOT is_usable"), last_successes, _TARGET_KEY
    )
    backoff_minutes = F.least(
        INITIAL_BACKOFF_MINUTES * F.pow(2, F.col("failures") - 1),
        F.lit(MAX_BACKOFF_MINUTES),
    )
    return (
        failed_fetches.where("last_success IS NULL OR turn > last_success")
        .groupBy(*_TARGET_KEY)
        .agg(
            F.count("*").alias("failures"),
            F.max_by("http_status", "turn").alias("last_status"),
            F.max("turn.fetched_at").alias("last_tried_at"),
            (
                F.count_if(F.col("http_status") == HTTP_NOT_FOUND)
                >= MAX_NOT_FOUND_ATTEMPTS
            ).alias("is_gone"),
        )
        .withColumn(
            "next_try_at",
            F.col("last_tried_at")
            + F.make_dt_interval(mins=backoff_minutes.cast("int")),
        )
    )
