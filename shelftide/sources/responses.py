"""The crawl log: raw HTTP responses from the marketplace, decoded by response kind.

Responses are not deduplicated here. Most consumers aggregate, and the rest deduplicate after
pruning the data, which is far cheaper than shuffling full response bodies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftide.functions import json
from shelftide.sources.schemas import BODY_SCHEMAS, LOG_SCHEMAS
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_TOO_MANY_REQUESTS = 429

# Sort columns that define the fetch order of responses.
CRAWL_ORDER = ("fetched_at", "fetch_id")


def decode_responses(responses_df: DataFrame, kind: str) -> DataFrame:
    """Parse response bodies of one kind into columns and add a rejection ``reason``, which is null if valid."""
    reason = F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error").when(
        ~F.col("decodes"), "malformed"
    )
    if kind == "product":
        reason = reason.when(F.col("id") == "", "missing_id")
    decoded_df = json.decode(
        responses_df.where(F.col("kind") == kind), "body", BODY_SCHEMAS[kind]
    )
    return decoded_df.withColumn("reason", reason).drop("decodes")


def materialize_decoded(decoded_df: DataFrame) -> DataFrame:
    """Materialize decoded responses for reuse. Only rejected responses keep their raw body, for inspection."""
    return materialize(
        decoded_df.withColumn(
            "body", F.when(F.col("reason").isNotNull(), F.col("body"))
        )
    )


def decode_valid_responses(responses_df: DataFrame, kind: str) -> DataFrame:
    """Decode the valid responses of one kind. Failed requests are filtered out at the scan and never parsed."""
    return filter_accepted(
        decode_responses(responses_df.where(F.col("http_status") == HTTP_OK), kind)
    )


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded responses that passed validation."""
    return decoded_df.where("reason IS NULL").drop(
        "reason", "kind", "http_status", "body"
    )


def filter_newly_rejected(store: Store, table: str, decoded_df: DataFrame) -> DataFrame:
    """Return deduplicated rejected responses that are not yet in the quarantine table, with their rejection reason."""
    rejected_df = decoded_df.where("reason IS NOT NULL").select(
        *LOG_SCHEMAS["crawl_responses"].names, "reason"
    )
    return store.unseen(rejected_df.dropDuplicates(["fetch_id"]), table, ["fetch_id"])
