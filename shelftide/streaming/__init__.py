"""Structured Streaming jobs, and reports on their handoffs and state.

A job takes ``(spark, source, target, feed)``, processes the data that arrived since its last run (or runs
continuously, if the feed is so configured) and returns its output table. Spark manages offsets,
redeliveries, windows and keyed state. Logic that depends on ordering within a micro-batch is delegated
to the batch operators, so hot keys are split the same way in streaming and batch jobs.
"""

from shelftide.streaming.alerts import (
    price_drop_alert_job,
    stream_custom_alerts,
    stream_drop_cooldown,
)
from shelftide.streaming.chain import (
    crawl_to_notification,
    personal_notification_job,
    stream_product_updates,
)
from shelftide.streaming.changes import (
    stream_unannounced_changes,
    stream_variant_changes,
)
from shelftide.streaming.closing import stream_day_closing
from shelftide.streaming.exchange import database_and_broker_exchange
from shelftide.streaming.handovers import handover_audit
from shelftide.streaming.memory import (
    remembered_variants,
    running_cooldowns,
    stream_state_sizes,
    stream_variant_state,
)
from shelftide.streaming.messages import (
    stream_current_priorities,
    stream_dead_letters,
    stream_intake_report,
)
from shelftide.streaming.notifications import (
    notification_ingest_job,
    notification_service_job,
)
from shelftide.streaming.totals import stream_hourly_analysis, stream_trend_flags
from shelftide.streaming.trends import stream_anomaly_windows, stream_daily_trends

__all__ = [
    "crawl_to_notification",
    "database_and_broker_exchange",
    "handover_audit",
    "notification_ingest_job",
    "notification_service_job",
    "personal_notification_job",
    "price_drop_alert_job",
    "remembered_variants",
    "running_cooldowns",
    "stream_anomaly_windows",
    "stream_current_priorities",
    "stream_custom_alerts",
    "stream_daily_trends",
    "stream_day_closing",
    "stream_dead_letters",
    "stream_drop_cooldown",
    "stream_hourly_analysis",
    "stream_intake_report",
    "stream_product_updates",
    "stream_state_sizes",
    "stream_trend_flags",
    "stream_unannounced_changes",
    "stream_variant_changes",
    "stream_variant_state",
]
