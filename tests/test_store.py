from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelftide.operators.merge import assign_surrogate_ids
from shelftide.session import run_concurrently
from shelftide.sources import keyed
from shelftide.sources.keyed import KeyedTable
from shelftide.sources.runs import CommitConflict
from shelftide.sources.scratch import (
    materialize,
    materialize_all,
    new_scratch_path,
    short_lived_scratch,
)
from shelftide.sources.store import Store
from shelftide.streaming.runner import Stream
from tests.support.compare import collect_tuples
from tests.support.frames import get_final_plan, make_df


@pytest.fixture
def store(spark, export, target):
    source = export(
        users=[{"id": 1}, {"id": 5}],
        user_favorites=[{"id": 1, "user_id": 9, "product_id": 1}],
    )
    return Store.for_job(spark, source, target)


def ids(df):
    return [row_id for (row_id,) in collect_tuples(df, "id")]


def test_staged_tables_are_committed_atomically(spark, store, target):
    store.stage(append={"users": spark.range(7, 8)}, replace={"notes": spark.range(2)})
    assert ids(store.read("users")) == [1, 5, 7]
    assert ids(store.reopen().read("users")) == [1, 5] and not store.reopen().has(
        "notes"
    )

    store.commit()
    reopened = Store(spark, target)
    assert [
        ids(reopened.read(table)) for table in ("users", "notes", "user_favorites")
    ] == [[1, 5, 7], [0, 1], [1]]


def test_failed_write_commits_nothing(spark, store):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(replace={"users": spark.range(3), "products": failing_df})
    assert ids(store.reopen().read("users")) == [1, 5]


def test_reads_have_snapshot_isolation(spark, store):
    store.commit(replace={"users": spark.range(2)})
    snapshot_df = store.read("users")
    store.commit(replace={"users": spark.range(8, 9)})
    assert (ids(snapshot_df), ids(store.read("users"))) == ([0, 1], [8])


def test_commits_conflict_only_on_same_table(spark, store):
    unrelated_writer = store.reopen()
    conflicting_writer = store.reopen()
    store.commit(append={"users": spark.range(7, 8)})
    unrelated_writer.commit(replace={"notes": spark.range(1)})
    with pytest.raises(CommitConflict):
        conflicting_writer.commit(append={"users": spark.range(7, 8)})
    assert ids(store.reopen().read("users")) == [1, 5, 7] and store.reopen().has(
        "notes"
    )


def test_concurrent_commits_are_not_lost(spark, store):
    writers = [store.reopen() for _ in range(8)]
    for number, writer in enumerate(writers):
        writer.set_mark(f"racer {number}", number)
    run_concurrently(spark, *(writer.commit for writer in writers))
    assert [store.reopen().mark(f"racer {number}") for number in range(8)] == list(
        range(8)
    )


def test_stream_reads_only_committed_rows_exactly_once_across_compactions(
    spark, export, target
):
    def run_stream():
        stream = Stream(store.reopen(), "reader")
        return stream.run(
            stream.table("users"),
            lambda batch_store, batch_df: batch_store.stage(append={"seen": batch_df}),
        )

    source = export(users=[{"id": 0}])
    store = Store.for_job(spark, source, target)
    run_stream()
    store.reopen().stage(append={"users": spark.range(90, 99)})
    for number in (1, 2, 3):
        store.commit(
            append={"users": spark.range(number, number + 1)},
            change={"users": spark.range(1)},
        )
        if number < 3:
            store.compact("users")
            store.commit()
    source.add(users=[{"id": 4}])
    assert ids(Store.for_job(spark, source, target).read("users")) == [0, 1, 2, 3, 4]
    assert ids(run_stream().read("seen")) == [0, 1, 2, 3, 4]


def test_run_is_partition_column_for_plain_parquet_readers(spark, export, target):
    store = Store.for_job(spark, export(), target)
    for number in (7, 8, 9):
        store.commit(append={"notes": spark.range(number, number + 1)})
    notes_df = spark.read.option("basePath", target).parquet(
        f"{target}/run=*/table=notes"
    )
    assert ids(notes_df.where("run > 1")) == [8, 9]


def test_upsert_supersedes_rows_and_export_can_grow_before_and_after_compaction(
    spark, export, target
):
    def make_users_df(*rows):
        return make_df(spark, "id bigint, email string", rows)

    source = export(users=[{"id": 1, "email": "old"}, {"id": 2, "email": "kept"}])
    store = Store.for_job(spark, source, target)
    store.commit(change={"users": make_users_df((1, "changed"), (3, "new"))})
    store.commit(change={"users": make_users_df((1, "changed again"))})
    source.add(users=[{"id": 4, "email": "early"}])
    store.compact("users")
    store.commit()
    source.add(users=[{"id": 5, "email": "late"}])
    email_by_id = dict(
        collect_tuples(
            Store.for_job(spark, source, target).read("users"), "id", "email"
        )
    )
    assert email_by_id == {
        1: "changed again",
        2: "kept",
        3: "new",
        4: "early",
        5: "late",
    }


def test_lookup_matches_current_values_without_duplicates(spark, export, target):
    source = export(
        variants=[
            {"id": n, "product_id": product}
            for n, product in enumerate([7, 7, 8, 8, None])
        ]
    )
    store = Store.for_job(spark, source, target)
    for updates in ([(0, 8), (2, 7), (5, 7)], [(5, 9), (6, 7)]):
        store.commit(
            change={"variants": make_df(spark, "id bigint, product_id bigint", updates)}
        )
    matched_df = store.read(
        "variants", among=make_df(spark, "product_id bigint", [(7,), (7,), (None,)])
    )
    assert collect_tuples(matched_df, "id", "product_id") == [(1, 7), (2, 7), (6, 7)]
    assert matched_df.columns == store.read("variants").columns


def test_small_lookup_avoids_shuffle(spark, data_dir):
    matched_df = Store(spark, str(data_dir / "sf0.001")).read(
        "variants", among=materialize(spark.range(3))
    )
    assert "Exchange hashpartitioning" not in get_final_plan(matched_df)


def test_surrogate_ids_are_unique_and_avoid_exported_primary_and_foreign_keys(
    spark, export, target
):
    source = export(
        users=[{"id": 1}], user_favorites=[{"id": 1, "user_id": 2, "product_id": 1}]
    )
    for exported_id in (3, 4):
        store = Store.for_job(spark, source, target)
        store.stage(
            append={
                "users": assign_surrogate_ids(
                    spark.range(5).toDF("n"), store.highest_id("users"), ["n"]
                )
            }
        )
        store.compact("users")
        store.commit()
        source.add(users=[{"id": exported_id}])
    user_ids = ids(Store.for_job(spark, source, target).read("users"))
    assert user_ids[:3] == [1, 3, 4] and len(set(user_ids)) == len(user_ids) == 13


def test_rejects_diverged_stores_and_export_with_missing_files(spark, export, target):
    source = export(users=[{"id": n} for n in range(50)])
    Store.for_job(spark, source, target).commit(append={"products": spark.range(1)})
    fork = Store.for_job(spark, target, f"{target}-fork")
    fork.commit(append={"products": spark.range(1, 2)})
    assert ids(Store.for_job(spark, target, f"{target}-fork").read("products")) == [
        0,
        1,
    ]
    Store(spark, target).commit(append={"products": spark.range(2, 3)})
    with pytest.raises(ValueError, match="have written products"):
        Store.for_job(spark, target, f"{target}-fork")

    file = Path("users.parquet", "part-1.parquet")
    (source / file).write_bytes((export() / file).read_bytes())
    with pytest.raises(ValueError, match="has lost files"):
        Store.for_job(spark, source, target)


def test_nonexistent_source_path_raises(spark, tmp_path, target):
    with pytest.raises(FileNotFoundError, match="products"):
        Store(spark, str(tmp_path / "typo")).read("products")
    with pytest.raises(FileNotFoundError, match="typo"):
        Store.for_job(spark, str(tmp_path / "typo"), target)


def test_missing_entity_table_is_empty_but_missing_log_table_raises(
    spark, tmp_path, target
):
    spark.range(1).write.parquet(str(tmp_path / "users.parquet"))
    new_store = Store.for_job(spark, str(tmp_path), target)
    assert new_store.read("products").isEmpty()
    for read_table in (new_store.read, Stream(new_store, "reading").table):
        with pytest.raises(FileNotFoundError, match="crawl_responses"):
            read_table("crawl_responses")


def test_store_retains_tables_from_earlier_sources(spark, store, tmp_path, target):
    store.commit()
    spark.range(3).write.parquet(str(tmp_path / "next" / "images.parquet"))
    Store.for_job(spark, str(tmp_path / "next"), target).commit()
    Store.for_job(spark, target, target).commit()
    reopened = Store(spark, target)
    assert (ids(reopened.read("users")), ids(reopened.read("images"))) == (
        [1, 5],
        [0, 1, 2],
    )


def test_keyed_table_returns_latest_value_across_rewrites(spark, store, monkeypatch):
    monkeypatch.setattr(keyed, "_UPDATES_PER_REWRITE", 2)
    table = KeyedTable("levels", ["key"])
    expected = {}
    for value, keys in enumerate(["abc", "a", "bd", "a", "e"]):
        table.update(
            store,
            make_df(spark, "key string, value int", [(key, -value) for key in keys]),
        )
        store.commit()
        expected |= dict.fromkeys(keys, -value)
        assert collect_tuples(table.read(store.reopen())) == sorted(expected.items())
    assert collect_tuples(
        table.read(store, among=make_df(spark, "key string", [("b",), ("b",), ("z",)]))
    ) == [("b", -2)]


def test_scratch_uses_checkpoint_dir_and_only_short_lived_files_are_removed(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_input_file(materialize(spark.range(1)))
    with short_lived_scratch(spark):
        temp_files = [
            get_first_input_file(df)
            for df in materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(file.exists() for file in temp_files)
    assert retained_file.exists() and not any(file.exists() for file in temp_files)
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in (retained_file, *temp_files)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
