from datetime import timedelta

import pytest

from shelftide import streaming
from shelftide.plans import notifications
from shelftide.plans.notifications import upkeep
from shelftide.sources.schemas import ALERTS_TOPIC
from shelftide.sources.store import Store
from shelftide.streaming.notifications import UNREAD_COUNTS
from tests.support.compare import collect_records, collect_tuples
from tests.support.exports import LONG_AGO, at, message, request, response
from tests.support.failures import stopping_at_commit


def notification(row_id, delivered_at, **overrides):
    return {
        "id": row_id,
        "user_id": 1,
        "product_id": 1,
        "is_read": False,
        "delivered_at": delivered_at,
    } | overrides


def test_read_job_persists_read_status_and_is_idempotent(spark, export, target):
    source = export(
        notifications=[
            notification(1, at(5)),
            notification(2, at(6)),
            notification(3, at(0), deleted_at=LONG_AGO),
            notification(4, at(0), is_read=None),
        ],
        api_requests=[
            *(
                request(n, "mark_read", notification_id=requested_id)
                for n, requested_id in enumerate([2, 3, 99, None])
            ),
            request(5, "mark_all_read", user_id=1),
        ],
    )
    states = []
    for _ in range(2):
        result = collect_tuples(
            notifications.notification_read_job(spark, source, target)
        )
        store = Store(spark, target)
        not_found = collect_tuples(store.read(upkeep.NOT_FOUND_TABLE), "request_id")
        states.append((result, collect_records(store.read("notifications")), not_found))
    result, stored, not_found = states[0]
    assert result == [(1, 1, True, at(5)), (2, 1, False, None), (4, 1, None, None)]
    assert stored[1:] == collect_records(Store(spark, source).read("notifications"))[1:]
    assert not_found == [(0,), (1,), (2,), (3,)]
    assert states[1] == states[0]


def test_cleanup_updates_only_deleted_at_and_recovers_from_failed_commit(
    spark, export, target
):
    cutoff = at(0) - timedelta(days=30)
    source = export(
        notifications=[
            notification(1, cutoff - timedelta(microseconds=1)),
            notification(2, cutoff),
        ]
    )
    expired, retained = collect_records(Store(spark, source).read("notifications"))
    with stopping_at_commit(target):
        notifications.notification_cleanup_job(spark, source, target, at(0))
    assert collect_records(Store(spark, target, source).read("notifications")) == [
        expired,
        retained,
    ]

    for _ in range(2):
        notifications.notification_cleanup_job(spark, source, target, at(0))
    store = Store(spark, target)
    assert collect_records(store.read("notifications")) == [
        expired | {"deleted_at": at(0)},
        retained,
    ]
    assert collect_tuples(store.read(upkeep.CLEANUPS_TABLE), "expired") == [(0,), (1,)]


def test_brand_followers_get_one_new_product_notification_per_day(spark, export):
    def make_response(hour, product, brand, favorites=0):
        return response(
            hour,
            {
                "id": product,
                "name": product.title(),
                "brandId": brand,
                "favoriteCount": favorites,
            },
        )

    source = export(
        products=[
            {"id": n, "brand_external_id": brand}
            for n, brand in {1: "x", 2: "x", 3: ""}.items()
        ],
        user_favorites=[
            *(
                {"id": product, "user_id": 7, "product_id": product}
                for product in (1, 2, 3)
            ),
            {"id": 4, "user_id": 8, "product_id": 1, "deleted_at": LONG_AGO},
        ],
        crawl_responses=[
            make_response(1, "lamp", "x", favorites=9),
            make_response(2, "desk", "x"),
            make_response(3, "p1", "x"),
            make_response(4, "rug", ""),
            make_response(30, "lamp", "x", favorites=9),
            make_response(31, "sofa", "x"),
            make_response(32, "bed", "y"),
        ],
    )
    assert collect_tuples(
        notifications.new_product_notifications(spark, source),
        "user_id",
        "delivered_at",
        "message",
    ) == [
        (7, at(2), "New from a brand you follow: Lamp and 1 more"),
        (7, at(31), "New from a brand you follow: Sofa"),
    ]


def test_read_and_cleanup_jobs_write_only_changed_rows_and_pick_up_new_rows(
    spark, export, target
):
    source = export(
        notifications=[
            notification(0, LONG_AGO),
            *(notification(n, at(0)) for n in range(1, 50)),
        ],
        api_requests=[request(1, "mark_read", notification_id=1)],
    )
    notifications.notification_read_job(spark, source, target)
    notifications.notification_cleanup_job(spark, source, target)
    source.add(notifications=[notification(50, LONG_AGO)])
    outcomes_df = notifications.notification_cleanup_job(spark, source, target).where(
        "outcome != 'kept'"
    )
    assert collect_tuples(outcomes_df, "notification_id", "outcome") == [
        (0, "already_deleted"),
        (50, "expired"),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{target}/run=*/table=notifications/*"), "id"
    ) == [(0,), (1,), (50,)]


def test_service_marks_only_notifications_active_at_request_time(spark, export, target):
    def run_service(as_of):
        result_df = streaming.notification_service_job(
            spark, source, target, as_of=as_of, first_cleanup=at(24).date()
        )
        return collect_tuples(
            result_df, "origin", "source_id", "is_read", "marked_at", "deleted_at"
        )

    def get_unread_counts():
        return collect_tuples(UNREAD_COUNTS.read(Store(spark, target)))

    retention_cutoff = at(24) - timedelta(days=30)
    source = export(
        notifications=[
            notification(1, retention_cutoff - timedelta(microseconds=1)),
            notification(2, retention_cutoff),
            notification(3, at(0), is_read=None),
            notification(4, at(0), user_id=2),
        ],
        topic_messages=[
            message(hour, ALERTS_TOPIC, {"user_id": 1}) for hour in (24, 25, 50)
        ],
        api_requests=[
            request(1, "mark_read", at(24), notification_id=1),
            request(2, "mark_all_read", at(24), user_id=1),
            request(60, "mark_read", notification_id=4),
        ],
    )
    with stopping_at_commit(target, after_publishing=True):
        run_service(at(30))
    assert run_service(at(30)) == [
        ("message", 24, True, at(24), None),
        ("message", 25, False, None, None),
        ("stored", 1, False, None, at(24)),
        ("stored", 2, True, at(24), None),
        ("stored", 3, None, None, None),
        ("stored", 4, False, None, None),
    ]
    assert get_unread_counts() == [(1, 1), (2, 1)]

    later_rows = run_service(at(72))
    assert later_rows[2:5:2] == [
        ("message", 50, False, None, None),
        ("stored", 2, True, at(24), at(48)),
    ]
    assert later_rows[-1] == (
        "stored",
        4,
        True,
        at(60),
        None,
    ) and get_unread_counts() == [(1, 2), (2, 0)]
    store = Store(spark, target)
    assert collect_tuples(store.read(upkeep.CLEANUPS_TABLE)) == [
        (at(24), 1),
        (at(48), 1),
        (at(72), 0),
    ]
    assert collect_tuples(store.read(upkeep.NOT_FOUND_TABLE), "request_id") == [(1,)]
    with pytest.raises(ValueError, match="would repeat"):
        streaming.notification_ingest_job(spark, source, target)
