"""The log of API requests that users and operators sent to the services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The arguments that each route takes.
ROUTES = {
    "create_alert": ("user_id", "product_id", "variant_id", "discount_percent"),
    "delete_alert": ("user_id", "product_id"),
    "set_priority": ("external_id", "priority"),
    "mark_read": ("notification_id",),
    "mark_all_read": ("user_id",),
    "list_notifications": ("user_id", "page_param", "limit_param"),
    "list_unread": ("user_id", "offset_param", "limit_param"),
    "list_products": (
        "category_id",
        "brand_param",
        "active_param",
        "page_param",
        "limit_param",
    ),
    "get_product": ("external_id",),
    "get_category": ("external_id",),
    "crawl_product": ("external_id",),
    "crawl_category": ("external_id",),
}


def select_route_requests(requests_df: DataFrame, *routes: str) -> DataFrame:
    """Return deduplicated requests for the given routes, with only the arguments those routes take."""
    arguments = dict.fromkeys(
        argument for route in routes for argument in ROUTES[route]
    )
    return (
        requests_df.where(F.col("route").isin(*routes))
        .select("request_id", "route", "received_at", *arguments)
        .distinct()
    )
