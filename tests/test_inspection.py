"""Tests that row fan-out from price drops to alerts is minimized and deferred as long as possible."""

from shelftide.operators.alert_book import build_default_alerts
from shelftide.operators.drop_alerts import Inspection
from shelftide.operators.personal_alerts import evaluate_personal_alerts
from shelftide.sources.store import Store
from tests.support.compare import collect_tuples
from tests.support.exports import at, price_change
from tests.support.frames import make_df


def build_inspection(store, *hours):
    updates = make_df(
        store.spark,
        "product_id long, at timestamp_ntz, id long",
        [(1, at(hour), hour) for hour in hours],
    )
    return Inspection.of(updates, store.read("price_histories"), store.read("variants"))


def test_price_drop_fan_out_is_bounded_by_update_range(spark, export):
    history = [
        price_change(n, -20 if n in (2, 3, 8, 13) else 5, at(n)) for n in range(1, 20)
    ]
    store = Store(
        spark, export(variants=[{"id": 1, "product_id": 1}], price_histories=history)
    )
    drops = collect_tuples(
        build_inspection(store, 12, 13).drops, "history_id", "seen", "recency"
    )
    assert drops == [(3, 11, 10), (8, 11, 5), (8, 12, 6), (13, 12, 1)]


def test_default_and_custom_alerts_include_update_details(spark, export):
    favorites = [
        {"id": user_id, "user_id": user_id, "product_id": 1} for user_id in (7, 8)
    ]
    tables = {
        "variants": [{"id": 1, "product_id": 1}],
        "price_histories": [price_change(1, -20, at(0))],
    }
    store = Store(spark, export(**tables, user_favorites=favorites))
    alerts = build_default_alerts(store.read("user_favorites")).drop("discount_percent")
    alerts = alerts.selectExpr(
        "*", "IF(user_id = 7, 10D, 15D) AS discount_percent", "created_at AS removed_at"
    )
    details = make_df(
        spark, "update_id long, name string", [(1, "Lamp"), (30, "Desk lamp")]
    )
    fired = evaluate_personal_alerts(
        alerts, build_inspection(store, 1, 30), details=details
    )
    assert collect_tuples(fired, "user_id", "name") == [
        (7, "Desk lamp"),
        (7, "Lamp"),
        (8, "Desk lamp"),
        (8, "Lamp"),
    ]
