"""Read from and publish to Kafka topics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.times import to_utc_ntz

# Header that carries a record's event time. Kafka's own timestamp only reflects when it was sent.
_TIME_HEADER = "published_at"


@dataclass(frozen=True)
class KafkaBroker:
    """Source and sink for topics on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str

    def stream(
        self, topics: Sequence[str], batch_limit: int | None = None
    ) -> DataFrame:
        """Stream messages from the earliest offset, or resume from the query's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Parallelize reads even if a topic has a single partition.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records: DataFrame) -> None:
        """Publish records with at-least-once delivery."""
        to_kafka_rows(records).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    # Kafka offsets are per partition. Packing the partition into the high bits makes them unique within a topic.
    offset = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    time_header = F.get(
        F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
    )["value"]
    return df.select(
        offset.alias("msg_offset"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.coalesce(
            time_header.cast("string").try_cast("timestamp_ntz"),
            to_utc_ntz(F.col("timestamp")),
        ).alias("published_at"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. Records with the same key are sent by one task, in publication order."""
    sorted_records = records.repartition("topic", "msg_key").sortWithinPartitions(
        "published_at"
    )
    time_header = F.struct(
        F.lit(_TIME_HEADER).alias("key"),
        F.expr("binary(string(published_at)) AS value"),
    )
    return sorted_records.select(
        "topic", "msg_key", "payload", F.array(time_header)
    ).toDF("topic", "key", "value", "headers")
