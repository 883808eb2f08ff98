from datetime import timezone

import pytest

from shelftide.plans.analysis import hourly_analysis_job
from shelftide.sources.brokers import from_kafka_rows, to_kafka_rows
from shelftide.sources.databases import SqlDatabase
from shelftide.sources.schemas import ALERTS_TOPIC, PRIORITIES_TOPIC
from shelftide.sources.store import Store
from shelftide.streaming import database_and_broker_exchange, stream_current_priorities
from shelftide.streaming.exchange import sync_tables
from shelftide.streaming.runner import Feed
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_records, collect_tuples
from tests.support.exports import at, message
from tests.support.frames import make_df


@pytest.fixture
def database(spark, tmp_path):
    """Return an embedded in-memory database using Derby, which ships with Spark."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return SqlDatabase(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections=3
    )


def test_edge_case_rows_round_trip_through_sql_database(
    spark, export, target, database
):
    store = Store.for_job(spark, export(**generate_edge_case_tables(9)), target)
    tables = ["products", "price_histories"]
    sync_tables(store, database, tables)
    for table in tables:
        assert collect_records(database.read(table)) == collect_records(
            store.read(table)
        )
        assert database.read(table).rdd.getNumPartitions() == 3


def test_bidirectional_sync_uses_last_write_wins(spark, export, target, database):
    def export_products(*rows):
        return export(
            products=[
                {"id": n, "name": name, "updated_at": at(hour), **extra}
                for n, name, hour, extra in rows
            ]
        )

    remote = export_products(
        (1, "stale", 0, {}),
        (2, "renamed there", 2, {}),
        (3, "only there", 0, {}),
        (5, "gone", 0, {}),
    )
    sync_tables(Store.for_job(spark, remote, None), database, ["products"])
    deletion = {"deleted_at": at(1)}
    local = export_products(
        (1, "renamed here", 1, {}),
        (2, "stale", 1, {}),
        (4, "only here", 0, {}),
        (5, "gone", 0, deletion),
    )
    store = Store.for_job(spark, local, target)
    sync_tables(store, database, ["products"])

    expected = [
        (1, "renamed here"),
        (2, "renamed there"),
        (3, "only there"),
        (4, "only here"),
    ]
    assert collect_tuples(store.live("products"), "id", "name") == expected
    assert collect_records(database.read("products")) == collect_records(
        store.read("products")
    )


def test_exchange_reports_transfer_counts_and_requires_an_endpoint(
    spark, export, target, database
):
    source = export(users=[{"id": 1}, {"id": 2}])
    assert collect_tuples(
        database_and_broker_exchange(spark, source, target, database.url)
    ) == [("users", "out", 2)]
    with pytest.raises(ValueError, match="database_url"):
        database_and_broker_exchange(spark, source, target)


def test_exchange_publishes_only_job_queued_messages_without_resending(
    spark, export, target
):
    source = export(
        products=[{"id": 1, "favorite_count": 500, "is_active": True}],
        topic_messages=[message(0, ALERTS_TOPIC, {"user_id": 1})],
    )
    hourly_analysis_job(spark, source, target)
    topic_folder = f"{target}-topics"
    transfers = [
        collect_tuples(
            database_and_broker_exchange(
                spark, source, target, topic_folder=topic_folder
            )
        )
        for _ in range(2)
    ]
    assert transfers == [[(PRIORITIES_TOPIC, "out", 1)], []]
    consumed = stream_current_priorities(
        spark, export(), feed=Feed(topic_folder=topic_folder)
    )
    assert collect_tuples(consumed, "external_id", "priority") == [("p1", 8)]


def test_kafka_rows_convert_to_messages_with_unique_offsets(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    sent_at = at(0).replace(tzinfo=timezone.utc)
    df = make_df(
        spark, schema, [(b"k", "é".encode(), "t", n, 5, sent_at) for n in (0, 1)]
    )
    messages = from_kafka_rows(
        df.selectExpr(
            "*", "CAST(NULL AS array<struct<key:string, value:binary>>) AS headers"
        )
    )
    assert collect_tuples(messages) == [
        (5, "t", "k", "é", at(0)),
        (2**48 + 5, "t", "k", "é", at(0)),
    ]


def test_kafka_round_trip_preserves_per_key_order_and_timestamps(spark):
    queued = [("t", f"k{n % 2}", str(n), at(seconds=n / 1000)) for n in range(40)]
    schema = "topic string, msg_key string, payload string, published_at timestamp_ntz"
    sent = to_kafka_rows(make_df(spark, schema, queued[::-1]).repartition(5))
    metadata_exprs = (
        "0 AS partition",
        "monotonically_increasing_id() AS offset",
        "current_timestamp() AS timestamp",
    )
    received = [
        row[1:]
        for row in collect_tuples(
            from_kafka_rows(sent.selectExpr("*", *metadata_exprs))
        )
    ]
    assert sorted(received, key=lambda row: row[1]) == queued[::2] + queued[1::2]
