"""Inter-service messages: keyed JSON records on three topics.

Jobs use a transactional outbox instead of calling a broker. They append outgoing records to a store
table named after the topic, in the same commit as the change that the records describe, and a streaming
query publishes them from there. A change and its messages are therefore committed together or not at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftide.functions import json
from shelftide.operators.merge import assign_surrogate_ids
from shelftide.sources.schemas import PAYLOAD_SCHEMAS
from shelftide.sources.store import Store, Tables

MESSAGE_KEY_COLUMNS = ("topic", "msg_offset")


def rejection_reason(is_decodable: Column) -> Column:
    """Return the reason a message is rejected, or null if it is valid."""
    return (
        F.when(~F.col("topic").isin(*PAYLOAD_SCHEMAS), "unknown_topic")
        .when(F.col("payload").isNull() | (F.col("payload") == ""), "empty")
        .when(~is_decodable, "malformed")
    )


def decode_messages(
    messages: DataFrame, topic: str, payload_schema: StructType | None = None
) -> DataFrame:
    """Decode one topic's payloads into columns and add a rejection ``reason``, which is null for valid messages."""
    decoded_df = json.decode(
        messages.where(F.col("topic") == topic),
        "payload",
        payload_schema or PAYLOAD_SCHEMAS[topic],
    )
    return decoded_df.withColumn("reason", rejection_reason(F.col("decodes"))).drop(
        "decodes"
    )


def get_valid_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Return the valid decoded messages of one topic, including duplicates."""
    return (
        decode_messages(messages, topic)
        .where("reason IS NULL")
        .drop("reason", "payload")
    )


def get_new_rejected_messages(
    store: Store, quarantine_table: str, decoded_df: DataFrame
) -> DataFrame:
    """Return the deduplicated rejected messages, with their reason, that are not in the quarantine table yet."""
    rejected_df = decoded_df.where("reason IS NOT NULL").select(
        *MESSAGE_KEY_COLUMNS, "reason", "msg_key", "payload", "published_at"
    )
    return store.unseen(
        rejected_df.dropDuplicates(list(MESSAGE_KEY_COLUMNS)),
        quarantine_table,
        MESSAGE_KEY_COLUMNS,
    )


def to_outbox_records(
    df: DataFrame,
    topic: str,
    key: Column,
    payload: Column,
    published_at: Column,
    *extra_cols: str | Column
) -> DataFrame:
    """Wrap rows in a message envelope. Offsets are assigned later by :func:`build_outbox_appends`."""
    envelope = {
        "topic": F.lit(topic),
        "msg_key": key,
        "payload": payload,
        "published_at": published_at,
    }
    return df.select(
        *(column.alias(name) for name, column in envelope.items()), *extra_cols
    )


def build_outbox_appends(store: Store, topic: str, records_df: DataFrame) -> Tables:
    """Build the appends that enqueue records in a topic's outbox table. A record's offset is its id in that table."""
    with_ids_df = assign_surrogate_ids(
        records_df, store.highest_id(topic), records_df.columns
    )
    return {topic: with_ids_df.withColumnRenamed("id", "msg_offset")}
