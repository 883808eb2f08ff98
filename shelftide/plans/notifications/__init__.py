"""User notification feeds and inbox maintenance jobs."""

from shelftide.plans.notifications.feeds import (
    back_in_stock_notifications,
    new_product_notifications,
    notification_fatigue,
    notification_feed,
    notification_pages,
    unread_counts,
)
from shelftide.plans.notifications.upkeep import (
    notification_cleanup_job,
    notification_read_job,
)

__all__ = [
    "back_in_stock_notifications",
    "new_product_notifications",
    "notification_cleanup_job",
    "notification_fatigue",
    "notification_feed",
    "notification_pages",
    "notification_read_job",
    "unread_counts",
]
