from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelftide import streaming
from shelftide.plans import maintenance
from shelftide.plans.maintenance.archive import Archive
from shelftide.sources.exports import KeyConstraintError
from shelftide.sources.schemas import (
    ALERTS_TOPIC,
    ENTITY_SCHEMAS,
    EXPORTED_SCHEMAS,
    GENERATED_ID_RANGE,
    UPDATES_TOPIC,
)
from shelftide.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_records, collect_tuples
from tests.support.exports import LONG_AGO, at, message, price_change, request
from tests.support.failures import stopping_at_commit
from tests.support.frames import get_final_plan


def test_migration_copies_all_values_and_rerun_preserves_data(spark, export, target):
    source = export(**generate_edge_case_tables(7))
    table_sizes = collect_tuples(maintenance.store_migration(spark, source, target))
    assert (
        collect_tuples(maintenance.store_migration(spark, export(), target))
        == table_sizes
    )
    assert all(
        Path(target, "run=1", f"table={table}").is_dir() for table in ENTITY_SCHEMAS
    )
    for table in EXPORTED_SCHEMAS:
        assert collect_records(Store(spark, target).read(table)) == collect_records(
            Store(spark, source).read(table)
        )


def test_migration_adds_columns_missing_from_older_export(spark, tmp_path, target):
    pq.write_table(
        pa.table({"id": [1], "external_id": ["p1"]}), tmp_path / "products.parquet"
    )
    maintenance.store_migration(spark, str(tmp_path), target)
    (migrated_row,) = (
        pq.ParquetFile(*Path(target).glob("*/table=products/*/*.parquet"))
        .read()
        .to_pylist()
    )
    assert migrated_row == dict.fromkeys(
        [*ENTITY_SCHEMAS["products"].names, "last_seen"]
    ) | {"id": 1, "external_id": "p1"}


def test_migration_rejects_null_and_duplicate_keys(spark, export, target):
    # The email address is made up for this test.
    users = [{"id": n, "email": "twin@example.com"} for n in (1, 2)]
    images = [{"id": 3}, {"id": 3, "external_id": "other"}]
    source = export(
        users=users, images=images, products=[{"id": 1, "external_id": None}]
    )
    with pytest.raises(
        KeyConstraintError,
        match=r"images.id in 2 rows.*products.external_id in 1 rows.*users.email in 2 rows",
    ):
        maintenance.store_migration(spark, source, target)
    assert not Path(target).exists()


def test_archive_appends_late_row_only_to_its_date_partition(spark, export, target):
    def list_archive_files():
        return set(Path(target).glob("measure=price/*/*.parquet"))

    source = export(
        price_histories=[price_change(day, 1, at(24 * day)) for day in range(3)]
    )
    maintenance.history_daily_archive(spark, source, target)
    before = list_archive_files()
    source.add(price_histories=[price_change(9, 1, at(30))])
    maintenance.history_daily_archive(spark, source, target, loads=3)

    assert before <= list_archive_files() and [
        file.parent.name for file in list_archive_files() - before
    ] == ["change_date=2025-06-21"]
    archived_df = Archive(spark, target).read("price").drop("change_date")
    assert collect_records(archived_df) == collect_records(
        Store(spark, source).read("price_histories")
    )


def test_compaction_merges_files_and_drops_superseded_rows_without_changing_table_contents(
    spark, export, target
):
    store = Store.for_job(
        spark, export(users=[{"id": 1}, {"id": 2, "deleted_at": LONG_AGO}]), target
    )
    for run in range(6):
        change = price_change(run, -5, at(8 * run))
        user = {"id": 1, "email": f"{run}"}
        updates = Store(spark, export(price_histories=[change], users=[user]))
        store.commit(
            append={"price_histories": updates.read("price_histories")},
            change={"users": updates.read("users")},
        )
    before = {table: collect_records(store.read(table)) for table in store.owned()}
    with stopping_at_commit(target):
        maintenance.store_compaction(spark, target)

    assert collect_tuples(maintenance.store_compaction(spark, target)) == [
        ("price_histories", 7, 2),
        ("users", 7, 1),
    ]
    store = Store(spark, target)
    assert {table: collect_records(store.read(table)) for table in before} == before
    assert spark.read.parquet(*store.read("users").inputFiles()).count() == 2
    second_day_df = store.during("price_histories", at(24), at(47))
    assert collect_tuples(second_day_df, "id") == [(3,), (4,), (5,)]
    assert "PartitionFilters: [isnotnull(day" in get_final_plan(second_day_df)

    files = sorted(Path(target).rglob("*.parquet"))
    maintenance.store_compaction(spark, target)
    assert sorted(Path(target).rglob("*.parquet")) == files


def test_erasure_purges_deleted_users_from_all_files(spark, export, target):
    def make_alert(offset, key, payload):
        return message(offset, ALERTS_TOPIC, payload) | {"msg_key": key}

    source = export(
        users=[
            {"id": 1, "deleted_at": LONG_AGO},
            {"id": 2},
            {"id": 3, "deleted_at": at(0)},
        ],
        user_favorites=[
            {"id": n, "user_id": n, "product_id": 1, "deleted_at": LONG_AGO}
            for n in (1, 2, 9)
        ],
        notifications=[{"id": n, "user_id": n, "product_id": 1} for n in (1, 2)],
        api_requests=[
            request(n, "mark_read", notification_id=1, user_id=user)
            for n, user in enumerate([None, 1, 2])
        ],
        topic_messages=[
            *[make_alert(0, None, {"user_id": 1})] * 2,
            make_alert(1, "price-drop-1-5", "{broken"),
            make_alert(2, "price-drop-1-5", {"user_id": 2}),
            make_alert(3, "price-drop-01-5", {}),
            message(0, UPDATES_TOPIC, {"user_id": 1}),
        ],
    )
    with stopping_at_commit(target):
        maintenance.user_erasure_job(spark, source, target)
    for _ in range(2):
        receipts_df = maintenance.user_erasure_job(spark, source, target)
        assert collect_tuples(receipts_df) == [
            (1, LONG_AGO, 1, 1, 2, 3),
            (3, at(0), 0, 0, 0, 0),
        ]
    remaining_ids = {
        "users": {2},
        "user_favorites": {2, 9},
        "notifications": {2},
        "api_requests": {2},
    }
    for table, ids in (remaining_ids | {"topic_messages": {0, 2, 3}}).items():
        assert {
            row[0]
            for row in spark.read.parquet(f"{target}/run=*/table={table}/*").collect()
        } == ids
    assert Store(spark, target).read("topic_messages").count() == 3

    source.add(users=[{"id": 9, "deleted_at": at(1)}])
    with pytest.raises(FileExistsError, match="new store"):
        maintenance.user_erasure_job(spark, source, target)


def test_partial_export_merge_is_idempotent_and_leaves_store_self_contained(
    spark, export, target
):
    def make_notification(row_id, **overrides):
        return {
            "id": row_id,
            "user_id": 1,
            "product_id": 1,
            "is_read": False,
        } | overrides

    change = price_change(1, -5, at(0))
    first_export = export(
        users=[{"id": 1}],
        notifications=[make_notification(1), make_notification(2)],
        price_histories=[change],
    )
    log_export = export(
        topic_messages=[message(n, ALERTS_TOPIC, {"user_id": 7}) for n in range(2)]
    )
    second_export = export(
        notifications=[
            make_notification(2, is_read=True),
            *map(make_notification, range(3, 13)),
        ],
        price_histories=[change | {"deleted_at": at(5)}, price_change(2, 5, at(1))],
    )
    maintenance.export_merge(spark, first_export, target)
    ingest_result = collect_tuples(
        streaming.notification_ingest_job(spark, log_export, target)
    )
    streaming.stream_daily_trends(spark, target, target)
    with stopping_at_commit(target):
        maintenance.export_merge(spark, second_export, target)
    assert Store(spark, target).read("notifications").count() == 4

    report = collect_tuples(
        maintenance.export_merge(spark, second_export, target).where("row_count > 0")
    )
    assert report == [
        ("notifications", 10, 1, 1, 2, 14, 14, 14),
        ("price_histories", 1, 1, 0, 0, 2, 2, 1),
        ("users", 0, 0, 1, 0, 1, 1, 1),
    ]
    store = Store(spark, target)
    assert (
        collect_tuples(
            maintenance.export_merge(spark, second_export, target).where(
                "row_count > 0"
            )
        )
        == report
    )
    assert store.reopen().run == store.run
    assert all(
        target in file
        for table in EXPORTED_SCHEMAS
        for file in store.read(table).inputFiles()
    )
    assert collect_tuples(store.read("notifications").where("is_read"), "id") == [(2,)]
    assert (
        collect_tuples(streaming.notification_ingest_job(spark, log_export, target))
        == ingest_result
    )
    assert collect_tuples(
        streaming.stream_daily_trends(spark, target, target), "total_changes"
    ) == [(2,)]


@pytest.mark.parametrize("bad_id", [2, None, GENERATED_ID_RANGE.start + 1])
def test_export_merge_rejects_duplicate_null_or_reserved_id(
    spark, export, target, bad_id
):
    Store.for_job(spark, export(users=[{"id": 1}]), target).commit()
    with pytest.raises(KeyConstraintError, match="users.id"):
        maintenance.export_merge(
            spark, export(users=[{"id": 2}, {"id": bad_id}], images=[{"id": 1}]), target
        )
    assert Store(spark, target).run == 1
