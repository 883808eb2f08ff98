"""Notification feeds and inbox metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.functions.text import parse_int_param
from shelftide.operators import inbox, normalize, paging
from shelftide.operators.catalog import (
    get_cover_images,
    get_active_products,
    get_active_users,
    get_product_display_fields,
)
from shelftide.operators.joins import filter_by_ids, fan_out, skew_join
from shelftide.sources.requests import select_route_requests
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, live


def notification_pages(spark: SparkSession, source: str) -> DataFrame:
    """Return a page of the user's notifications (all or unread only) for each list request, newest first."""
    store = Store(spark, source)
    requests = select_route_requests(
        store.read("api_requests"), "list_notifications", "list_unread"
    )
    return paginate_notification_lists(requests, store.read("notifications"))


def paginate_notification_lists(
    requests: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Paginate notifications for the given requests. See :func:`notification_pages`."""
    unread_only = F.col("route") == "list_unread"
    # The unread list is paginated by offset, the full list by page number.
    offset = F.when(
        unread_only, F.greatest(parse_int_param("offset_param"), F.lit(0))
    ).otherwise(paging.page_offset(paging.page_number(), paging.page_size()))
    requests = requests.where("user_id IS NOT NULL").select(
        "request_id",
        "user_id",
        unread_only.alias("unread_only"),
        paging.page_size().alias("page_size"),
        offset.alias("skipped"),
    )
    unread_only_flags = F.explode(
        F.expr("IF(NOT is_read, array(false, true), array(false))")
    ).alias("unread_only")
    items = live(notifications).select(
        "user_id", unread_only_flags, "delivered_at", "id"
    )

    pages = paging.paginate(
        requests,
        items,
        ["user_id", "unread_only"],
        ["delivered_at", "id"],
        descending=True,
    )
    return pages.select(
        *requests.columns, "total", F.col("ids").alias("notification_ids")
    )


def unread_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each active user's unread notifications for the inbox badge."""
    store = Store(spark, source)
    unread = (
        store.live("notifications")
        .where("NOT is_read")
        .groupBy("user_id")
        .agg(F.count("*").alias("unread_count"))
    )
    return (
        get_active_users(store.read("users"))
        .join(unread, "user_id", "left")
        .fillna({"unread_count": 0})
    )


def notification_fatigue(spark: SparkSession, source: str) -> DataFrame:
    """Compute read and repeat rates by the number of notifications a user receives per day.

    User-days are grouped into power-of-two buckets (1, 2 to 3, 4 to 7, ...). A read rate that falls as volume
    rises suggests a longer cooldown. A repeat duplicates the text of another notification for the same user and day.
    """
    user_day_key = ["user_id", "delivery_date"]
    message_counts = (
        Store(spark, source)
        .live("notifications")
        .withColumn("delivery_date", F.to_date("delivered_at"))
        .groupBy(*user_day_key, "message")
        .agg(F.count("*").alias("sent"), F.count_if("is_read").alias("read"))
    )
    repeats = F.expr("sum(IF(message IS NULL, 0, sent - 1)) AS repeats")
    daily_counts = message_counts.groupBy(*user_day_key).agg(
        F.sum("sent").alias("sent"), F.sum("read").alias("read"), repeats
    )
    return daily_counts.groupBy(
        F.expr("shiftleft(1L, length(bin(sent)) - 1) AS daily_load_from")
    ).agg(
        F.count("*").alias("user_days"),
        F.sum("sent").alias("notifications"),
        (F.sum("read") / F.sum("sent")).alias("read_share"),
        (F.sum("repeats") / F.sum("sent")).alias("repeat_share"),
    )


def back_in_stock_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Return a notification for each user who favorited a product whenever a sold-out variant is restocked."""
    return _load_restock_notices(Store(spark, source)).select(
        "history_id",
        "user_id",
        "product_id",
        "variant_id",
        "new_stock",
        "notification_type",
        "delivered_at",
    )


def notification_feed(
    spark: SparkSession, source: str, product_ids: Sequence[int] = ()
) -> DataFrame:
    """Return price-drop and restock notifications with product name, URL and image, optionally filtered by product."""
    store = Store(spark, source)

    def read_filtered(name: str, key: str = "product_id") -> DataFrame:
        return filter_by_ids(store.live(name), key, product_ids)

    columns = [
        "notification_type",
        "source_id",
        "user_id",
        "product_id",
        "is_read",
        "delivered_at",
    ]
    price_drops = read_filtered("notifications").selectExpr(
        "*", f"'{inbox.PRICE_DROP}' AS notification_type", "id AS source_id"
    )
    restocks = inbox.build_restock_notifications(
        read_filtered("stock_histories"),
        read_filtered("user_favorites"),
        read_filtered("products", "id"),
    )
    restocks = restocks.withColumns(
        {"source_id": F.col("history_id"), "is_read": F.lit(False)}
    )
    product_details = get_product_display_fields(read_filtered("products", "id")).join(
        get_cover_images(read_filtered("images")), "product_id", "left"
    )
    feed = skew_join(
        price_drops.select(columns).union(restocks.select(columns)),
        product_details,
        "product_id",
    )
    return feed.select(*columns, "product_name", "product_url", "image_url")


def new_product_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Build notifications about crawled products not yet in the catalog, for users with a favorite from that brand.

    Each user gets one notification per brand and day, regardless of launch size. It includes the number
    of new products and features the one with the highest marketplace favorite count.
    """
    store = Store(spark, source)
    brand_key = "brand_external_id"
    crawled = normalize.extract_products(
        normalize.documents(store.read("crawl_responses"))
    )
    new_products = crawled.where(F.col(brand_key) != "").join(
        store.read("products"), "external_id", "left_anti"
    )
    launches = new_products.groupBy(
        brand_key, F.to_date("created_at").alias("launch_date")
    ).agg(
        F.count("*").alias("new_products"),
        F.max(F.struct("favorite_count", "external_id", "name")).alias("featured"),
        F.max("created_at").alias("delivered_at"),
    )
    favorites = store.live("user_favorites").join(
        get_active_products(store.read("products"), brand_key), "product_id"
    )
    message_suffix = F.when(
        F.col("new_products") > 1,
        F.format_string(" and %d more", F.col("new_products") - 1),
    ).otherwise("")
    return fan_out(
        launches,
        materialize(favorites.select(brand_key, "user_id").distinct()),
        [brand_key],
    ).select(
        "user_id",
        brand_key,
        "launch_date",
        F.lit(inbox.NEW_PRODUCT).alias("notification_type"),
        "new_products",
        F.col("featured.external_id").alias("product_external_id"),
        F.format_string(
            "New from a brand you follow: %s%s", "featured.name", message_suffix
        ).alias("message"),
        "delivered_at",
    )


def _load_restock_notices(store: Store) -> DataFrame:
    return inbox.build_restock_notifications(
        store.read("stock_histories"),
        store.read("user_favorites"),
        store.read("products"),
    )
