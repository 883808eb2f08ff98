import pytest
from pyspark.sql import functions as F

from shelftide.operators.joins import fan_out, skew_join
from shelftide.operators.merge import assign_surrogate_ids
from shelftide.operators.paging import paginate, rank_top_n
from tests.support.compare import collect_tuples
from tests.support.frames import get_final_plan, make_df


@pytest.fixture
def miniature_cluster(spark):
    """Return a session with automatic broadcast joins disabled and the AQE skew threshold lowered to 1 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def test_skew_join_splits_hot_key_between_two_aggregations(miniature_cluster):
    numbers = miniature_cluster.range(0, 60000, numPartitions=8)
    facts = numbers.selectExpr("IF(id % 10 > 0, 0, id) AS key", "id AS amount")
    weights = (
        miniature_cluster.range(60000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("weight"))
    )
    totals = (
        skew_join(facts, weights, "key")
        .groupBy("key")
        .agg(F.sum(F.col("amount") * F.col("weight")))
    )
    assert "skew=true" in get_final_plan(totals)
    assert sum(total for _, total in totals.collect()) == sum(range(60000))


def test_fan_out_emits_each_event_once_per_subscriber(spark, either_path):
    events = [(1, "a"), (1, "b"), (2, "c"), (3, "unheard")]
    subscribers = [(1, user_id) for user_id in range(50)] + [(2, 7), (4, 7)]
    dfs = make_df(spark, "key int, event string", events), make_df(
        spark, "key int, user_id int", subscribers
    )
    result = fan_out(*dfs, ["key"])
    expected = [
        (key, event, user_id)
        for key, event in events
        for subscribed_key, user_id in subscribers
        if subscribed_key == key
    ]
    assert collect_tuples(result) == expected


def test_paginate_returns_slices_of_sorted_rows(spark, either_path):
    pages = [
        (0, 20),
        (95, 10),
        (100, 100),
        (199, 100),
        (249, 1),
        (250, 5),
        (10**11, 100),
    ]
    requests = [
        (number, owner, *page)
        for number, page in enumerate(pages)
        for owner in ("long", "none")
    ]
    result = paginate(
        make_df(
            spark, "number int, owner string, skipped long, page_size int", requests
        ),
        make_df(
            spark,
            "owner string, time int, id long",
            [("long", n % 7, n) for n in range(250)] + [("unasked", 0, 0)],
        ),
        ["owner"],
        ["time", "id"],
        descending=True,
    )
    ids_by_owner = {
        "long": sorted(range(250), key=lambda n: (n % 7, n), reverse=True),
        "none": [],
    }
    expected = [
        (
            n,
            owner,
            len(ids_by_owner[owner]),
            ids_by_owner[owner][offset : offset + size],
        )
        for n, owner, offset, size in requests
    ]
    assert collect_tuples(result, "number", "owner", "total", "ids") == expected


def test_rank_top_n_assigns_sequential_ranks(spark):
    df = make_df(
        spark, "name string, points int", [("c", 5), ("a", 1), ("d", 9), ("b", 5)]
    )
    assert collect_tuples(rank_top_n(df, 3, [-F.col("points"), F.col("name")])) == [
        (1, "d", 9),
        (2, "b", 5),
        (3, "c", 5),
    ]


def test_surrogate_ids_are_unique_ordered_within_key_and_independent_of_partitioning(
    spark, either_path
):
    df = spark.range(3000).selectExpr("id % 1000 AS key", "id AS serial")
    rows_with_ids = collect_tuples(assign_surrogate_ids(df, 500, ["key"], ["serial"]))
    ids = [row_id for _, _, row_id in rows_with_ids]
    assert len(set(ids)) == 3000 and 500 < min(ids) and max(ids) < 500 + 2 * 3000
    assert all(
        a[2] < b[2] for a, b in zip(rows_with_ids, rows_with_ids[1:]) if a[0] == b[0]
    )
    assert (
        collect_tuples(
            assign_surrogate_ids(df.repartition(3), 500, ["key"], ["serial"])
        )
        == rows_with_ids
    )


def test_surrogate_ids_preserve_order_within_hot_key(spark, hot_keys):
    df = spark.range(500).selectExpr("id DIV 500 AS key", "id AS serial")
    ids = [
        row_id
        for _, row_id in collect_tuples(
            assign_surrogate_ids(df, 0, ["key"], ["serial"]), "serial", "id"
        )
    ]
    assert ids == sorted(set(ids))
