"""Tests for data retention in a long-lived store: user erasure, cooldown expiry and cleanup of superseded folders."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelftide import streaming
from shelftide.plans import alerts, crawl, maintenance, notifications
from shelftide.plans.maintenance.erasure import SWEPT_ROWS_TABLE
from shelftide.plans.maintenance.retirement import NEW_STREAMS
from shelftide.sources.schemas import ALERTS_TOPIC, UPDATES_TOPIC
from shelftide.sources.store import ERASED_USERS_TABLE, Store
from shelftide.streaming.alerts import CUSTOM_COOLDOWNS, UPDATE_COOLDOWNS
from tests.support.compare import assert_matches_sql, collect_records, collect_tuples
from tests.support.exports import at, message, price_change, request
from tests.support.failures import stopping_at_commit
from tests.test_streams import ONE_FOLLOWED_PRODUCT, make_price_response

# Long enough not to occur in a file by chance.
DELETED_USER_ID = 987_654_321_123


def make_deleted_user(user_id, hour):
    return {"id": user_id, "updated_at": at(hour), "deleted_at": at(hour)}


def remove_retired_folders(spark, target):
    """Delete removable folders as an operator would, and return the table and consumers of each retained folder."""
    folders = maintenance.retired_folders(spark, target).collect()
    for folder in (
        Path(row.folder.removeprefix("file:")) for row in folders if row.is_removable
    ):
        assert folder.is_relative_to(target)
        shutil.rmtree(folder)
    return {(row.table_name, *row.needed_by) for row in folders if not row.is_removable}


def find_tables_containing_user(target, user_id):
    files = (
        file for file in Path(target).glob("**/table=*/**/*.parquet") if file.is_file()
    )
    matching_files = (
        file
        for file in files
        if str(user_id) in str(pq.ParquetFile(file).read().to_pylist())
    )
    return {
        part.removeprefix("table=")
        for file in matching_files
        for part in file.parts
        if part.startswith("table=")
    }


def test_erasure_purges_deleted_user_from_all_tables_and_pipeline_resumes(
    spark, export, target
):
    alert_request = request(
        0, "create_alert", user_id=DELETED_USER_ID, product_id=1, discount_percent=5.0
    )
    tables = ONE_FOLLOWED_PRODUCT | {"users": [{"id": 7}, {"id": DELETED_USER_ID}]}
    source = export(
        **tables,
        api_requests=[alert_request],
        crawl_responses=[make_price_response(1, 80)],
    )
    assert collect_tuples(
        streaming.personal_notification_job(spark, source, target), "user_id"
    ) == [(7,), (DELETED_USER_ID,)]
    deletion_source = export(users=[make_deleted_user(DELETED_USER_ID, 2)])
    with stopping_at_commit(target, number=2):
        maintenance.erasure_sweep_job(spark, deletion_source, target)
    assert Store(spark, target).read("notifications").count() == 2

    purged_tables = {
        *(
            "users",
            "user_favorites",
            "notifications",
            "price_alerts",
            "alert_request_outcomes",
        ),
        *("personal_alert_cooldowns", "notified_personal_alerts", ALERTS_TOPIC),
    }
    assert set(
        collect_tuples(maintenance.erasure_sweep_job(spark, deletion_source, target))
    ) == {(DELETED_USER_ID, name, 1) for name in purged_tables}
    assert remove_retired_folders(spark, target) == set()
    assert find_tables_containing_user(target, DELETED_USER_ID) == {
        ERASED_USERS_TABLE,
        SWEPT_ROWS_TABLE,
    }

    source.add(
        crawl_responses=[make_price_response(20, 79), make_price_response(30, 78)],
        api_requests=[alert_request],
    )
    notified = streaming.personal_notification_job(spark, source, target)
    assert collect_tuples(notified, "fetch_id", "user_id") == [(1, 7), (30, 7)]
    assert find_tables_containing_user(target, DELETED_USER_ID) == {
        ERASED_USERS_TABLE,
        SWEPT_ROWS_TABLE,
    }


def test_erased_user_is_not_reimported_and_later_deletions_are_erased(
    spark, export, target
):
    def make_rows_for_users(*user_ids):
        return [
            {"id": user_id, "user_id": user_id, "product_id": 1} for user_id in user_ids
        ]

    source = export(
        products=[{"id": 1}],
        users=[make_deleted_user(1, 0), {"id": 2}, {"id": 3}],
        user_favorites=make_rows_for_users(1, 2, 3),
        notifications=make_rows_for_users(1, 3),
        api_requests=[request(0, "delete_alert", user_id=1, product_id=1)],
    )
    first_report = collect_tuples(maintenance.erasure_sweep_job(spark, source, target))
    assert first_report == [
        (1, "notifications", 1),
        (1, "user_favorites", 1),
        (1, "users", 1),
    ]
    store = Store(spark, target)
    assert (
        collect_tuples(maintenance.erasure_sweep_job(spark, source, target))
        == first_report
        and store.reopen().run == store.run
    )

    source.add(users=[{"id": 4}], user_favorites=make_rows_for_users(4))
    assert alerts.alert_request_job(spark, source, target).isEmpty()
    assert collect_tuples(store.reopen().read("users"), "id") == [(2,), (3,), (4,)]
    second_report = collect_tuples(
        maintenance.erasure_sweep_job(
            spark, export(users=[make_deleted_user(2, 1)]), target
        )
    )
    assert second_report == [
        *first_report,
        (2, "price_alerts", 1),
        (2, "user_favorites", 1),
        (2, "users", 1),
    ]
    assert collect_tuples(store.reopen().read("user_favorites"), "user_id") == [
        (3,),
        (4,),
    ]
    assert all(
        store.reopen().folders(name) == store.folders(name)
        for name in ("notifications", "products")
    )


def test_erasure_matches_by_message_key_or_notification_id_and_covers_late_rows(
    spark, export, target
):
    # The malformed payloads are synthetic test data.
    malformed = [
        message(user_id, ALERTS_TOPIC, "{broken")
        | {"msg_key": f"price-drop-{user_id}-5"}
        for user_id in (1, 2)
    ]
    source = export(
        users=[make_deleted_user(1, 0), {"id": 2}],
        notifications=[
            {"id": 10 + user_id, "user_id": user_id, "product_id": 1, "is_read": False}
            for user_id in (1, 2)
        ],
        api_requests=[
            request(user_id, "mark_read", notification_id=10 + user_id)
            for user_id in (1, 2)
        ],
        topic_messages=malformed,
    )
    notifications.notification_read_job(spark, source, target)
    streaming.notification_ingest_job(spark, source, target)
    maintenance.erasure_sweep_job(spark, source, target)
    source.add(
        topic_messages=[
            message(5 + user_id, ALERTS_TOPIC, {"user_id": user_id})
            for user_id in (1, 2)
        ]
    )
    streaming.notification_ingest_job(spark, source, target)

    assert dict(
        collect_tuples(
            maintenance.erasure_sweep_job(spark, source, target),
            "table_name",
            "rows_removed",
        )
    ) == {
        "notification_read_marks": 1,
        "notifications": 2,
        "notified_offsets": 1,
        "refused_alert_messages": 1,
        "users": 1,
    }
    store = Store(spark, target)
    assert collect_tuples(store.read("notifications"), "user_id", "is_read") == [
        (2, False),
        (2, True),
    ]
    assert collect_tuples(store.read("notification_read_marks"), "notification_id") == [
        (12,)
    ]
    assert collect_tuples(store.read("refused_alert_messages"), "msg_key") == [
        ("price-drop-2-5",)
    ]


def test_superseded_folder_is_retained_until_streams_consume_it(spark, export, target):
    def append_price_changes(*changes):
        changes_df = Store(spark, export(price_histories=list(changes))).read(
            "price_histories"
        )
        Store(spark, target).commit(append={"price_histories": changes_df})

    maintenance.store_migration(
        spark,
        export(price_histories=[price_change(n, -5, at(24 * n)) for n in (0, 1)]),
        target,
    )
    streaming.stream_daily_trends(spark, target, target)
    append_price_changes(price_change(2, -5, at(25)))
    with stopping_at_commit(target):
        append_price_changes(price_change(3, -5, at(26)))
    maintenance.store_compaction(spark, target)
    history = collect_records(Store(spark, target).read("price_histories"))

    retired = (
        maintenance.retired_folders(spark, target)
        .where("is_removable")
        .orderBy("run")
        .collect()
    )
    assert [(row.run, Path(row.folder).name[:10]) for row in retired] == [
        (None, "part=added"),
        (1, "day=2025-0"),
    ]
    assert [table for table, _ in remove_retired_folders(spark, target)] == [
        "price_histories"
    ]
    assert collect_tuples(
        streaming.stream_daily_trends(spark, target, target), "total_changes"
    ) == [(1,), (2,)]
    assert (
        remove_retired_folders(spark, target) == set()
        and maintenance.retired_folders(spark, target).isEmpty()
    )
    assert collect_records(Store(spark, target).read("price_histories")) == history


def test_post_export_folders_are_retained_for_replay_by_new_streams(
    spark, export, target
):
    source = export(
        **ONE_FOLLOWED_PRODUCT, crawl_responses=[make_price_response(1, 80)]
    )
    crawl.product_crawl_ingest(spark, source, target)
    maintenance.store_compaction(spark, target)
    assert remove_retired_folders(spark, target) == {
        ("price_histories", NEW_STREAMS),
        ("stock_histories", NEW_STREAMS),
    }
    assert collect_tuples(
        streaming.stream_product_updates(spark, source, target), "fetch_id"
    ) == [(1,)]
    with pytest.raises(FileNotFoundError, match="no store"):
        maintenance.retired_folders(spark, source)


@pytest.mark.parametrize(
    "name, cooldowns",
    [
        ("price_drop_alert_job", UPDATE_COOLDOWNS),
        ("stream_custom_alerts", CUSTOM_COOLDOWNS),
    ],
)
def test_cooldown_is_evicted_only_after_product_event_time_passes_expiry(
    spark, export, target, name, cooldowns
):
    def run_and_get_cooldown_products(*updates):
        rows = [
            message(next(offsets), UPDATES_TOPIC, {"external_id": f"p{n}"}, at(hour))
            for n, hour in updates
        ]
        source.add(topic_messages=rows)
        assert_matches_sql(
            getattr(streaming, name)(spark, source, target), source, name
        )
        return [
            product_id
            for (product_id,) in collect_tuples(
                cooldowns.read(Store(spark, target)), "product_id"
            )
        ]

    # Ten price increases push product 1's drop out of the lookback window so that it does not fire again.
    increases = [price_change(10 + n, 1, at(2, n)) for n in range(10)]
    offsets = iter(range(100))
    source = export(
        products=[{"id": n} for n in (1, 2, 3)],
        variants=[{"id": 1, "product_id": 1}],
        user_favorites=[{"id": n, "user_id": 7, "product_id": n} for n in (1, 2, 3)],
        price_histories=[
            *(price_change(n, -50, at(0), n) for n in (1, 2, 3)),
            *increases,
        ],
    )
    assert run_and_get_cooldown_products((1, 1), (2, 1), (3, 1)) == [1, 2, 3]
    assert run_and_get_cooldown_products((2, 25), (1, 900)) == [2, 3]
    assert run_and_get_cooldown_products((3, 20), (2, 25)) == [2, 3]
