"""Price alert subscriptions and evaluation. The streaming jobs are in :mod:`shelftide.streaming`."""

from shelftide.plans.alerts.replays import (
    alert_threshold_backtest,
    custom_threshold_alerts,
    drop_alert_backfill,
)
from shelftide.plans.alerts.subscriptions import (
    alert_request_job,
    restart_state_rebuild,
    user_price_alerts,
)

__all__ = [
    "alert_request_job",
    "alert_threshold_backtest",
    "custom_threshold_alerts",
    "drop_alert_backfill",
    "restart_state_rebuild",
    "user_price_alerts",
]
