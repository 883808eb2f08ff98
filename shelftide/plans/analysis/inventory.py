"""Supply and demand metrics derived from the stock history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions import times
from shelftide.functions.measures import is_price_drop, units_sold
from shelftide.operators.catalog import get_active_products
from shelftide.operators.joins import union_all
from shelftide.operators.timeline import Timeline, first_after, last_before, sum_before
from shelftide.sources.store import Store, live


def daily_inventory_value(
    spark: SparkSession,
    source: str,
    last_day: date = rules.DEFAULT_LAST_DAY,
    days: int = 30,
) -> DataFrame:
    """Reconstruct end-of-day stock on hand and its value per category from the price and stock histories."""
    store = Store(spark, source)
    start_date = times.date_lit(last_day - timedelta(days=days - 1))
    end_exclusive = times.date_lit(last_day + timedelta(days=1))
    # Clamp dates to the range bounds, so each variant has at most one row per reported day, plus two.
    day = F.least(F.greatest(F.to_date("created_at"), start_date), end_exclusive).alias(
        "day"
    )

    def read_changes(measure: str) -> DataFrame:
        def with_sort_key(column: str) -> Column:
            return F.struct("created_at", "id", F.col(column).alias("value")).alias(
                column
            )

        history = store.live(f"{measure}_histories")
        return history.select(
            "variant_id",
            day,
            with_sort_key(f"previous_{measure}"),
            with_sort_key(f"new_{measure}"),
        )

    daily_changes = (
        union_all([read_changes("price"), read_changes("stock")])
        .groupBy("variant_id", "day")
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("previous_price", "previous_stock")
            ),
            *(F.max(column).alias(column) for column in ("new_price", "new_stock")),
        )
    )
    variants = store.live("variants").join(
        get_active_products(store.read("products"), "category_id"), "product_id"
    )
    current_values = F.struct(
        "category_id", "price", F.col("stock_count").alias("stock")
    ).alias("stored")
    listings = variants.select(F.col("id").alias("variant_id"), day, current_values)

    running_window = Window.partitionBy("variant_id").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_closing_value(measure: str) -> Column:
        change = F.coalesce(
            F.max(f"new_{measure}").over(running_window),
            F.min(f"previous_{measure}").over(full_window),
        )
        return (
            F.when(change.isNull(), F.max("stored").over(running_window)[measure])
            .otherwise(change["value"])
            .alias(measure)
        )

    intervals = union_all([daily_changes, listings]).select(
        F.max("stored").over(running_window).alias("stored"),
        "day",
        F.coalesce(F.lead("day").over(running_window), end_exclusive).alias("next_day"),
        get_closing_value("price"),
        get_closing_value("stock"),
    )
    on_hand = F.when(F.col("stock") > 0, F.col("stock"))
    totals = {
        "variant_count": F.count("*"),
        "in_stock_count": F.count(on_hand),
        "units": F.coalesce(F.sum(on_hand), F.lit(0)),
        "stock_value": F.coalesce(F.sum(F.col("price") * on_hand), F.lit(0.0)),
    }
    # Pre-aggregate intervals with the same date range before exploding them into daily rows.
    return (
        intervals.where("stored IS NOT NULL AND day < next_day")
        .groupBy("stored.category_id", "day", "next_day")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumn(
            "closing_date", F.explode(F.sequence("day", F.date_sub("next_day", 1)))
        )
        .groupBy("closing_date", "category_id")
        .agg(*(F.sum(name).alias(name) for name in totals))
    )


def stockout_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return each variant's out-of-stock intervals, with the restock that ended each one, if any."""
    history = (
        Store(spark, source).live("stock_histories").where("new_stock IS NOT NULL")
    )
    restock = F.when(F.col("new_stock") > 0, F.struct("created_at", "new_stock"))
    timeline = Timeline.of(history, ["variant_id"], ["created_at", "id"])
    transitions = timeline.add(
        stock_before=last_before("new_stock"), restock=first_after(restock)
    ).rows
    return transitions.where(
        "new_stock <= 0 AND (stock_before IS NULL OR stock_before > 0)"
    ).select(
        F.col("id").alias("start_id"),
        "variant_id",
        F.col("created_at").alias("started_at"),
        F.col("restock.created_at").alias("ended_at"),
        F.col("restock.new_stock").alias("restocked_to"),
        (
            times.seconds_between(F.col("created_at"), F.col("restock.created_at"))
            / 3600
        ).alias("duration_hours"),
    )


def stock_cover(
    spark: SparkSession,
    source: str,
    last_day: date = rules.DEFAULT_LAST_DAY,
    days: int = 14,
) -> DataFrame:
    """Compute each product's days of cover at its recent sales rate, and how many followers a stockout would affect."""
    store = Store(spark, source)
    recent_changes = live(
        store.during("stock_histories", *times.last_days_range(days, last_day))
    )
    measures = {
        "units_in_stock": (
            store.live("variants").where("stock_count > 0"),
            F.sum("stock_count"),
        ),
        "units_sold": (recent_changes, F.sum(units_sold())),
        "followers": (store.live("user_favorites"), F.count_distinct("user_id")),
    }
    cover = get_active_products(store.read("products"))
    for name, (df, measure) in measures.items():
        cover = cover.join(
            df.groupBy("product_id").agg(measure.alias(name)), "product_id", "left"
        )
    days_left = F.try_divide(F.col("units_in_stock") * days, "units_sold")
    return cover.fillna(0, list(measures)).withColumn("days_left", days_left)


def price_drop_stock_response(
    spark: SparkSession, source: str, hours: int = 24
) -> DataFrame:
    """Compute a variant's units sold in the ``hours`` before and after each of its price drops.

    Cumulative sales are looked up at three timestamps per drop, avoiding a range join with individual sales.
    """
    store = Store(spark, source)
    sales = store.live("stock_histories").where("change_quantity < 0")
    sales = sales.select(
        "variant_id", F.col("created_at").alias("at"), "id", units_sold().alias("units")
    )
    drops = (
        store.live("price_histories")
        .where(is_price_drop())
        .withColumn("side", F.explode(F.lit([-1, 0, 1])))
    )
    probe_time = F.col("created_at") + times.interval_hours(F.col("side") * hours)
    probes = drops.select(
        "variant_id", probe_time.alias("at"), "side", "id", "change_percent"
    )
    # Sales have a null side and nulls sort first, so a probe includes sales with the same timestamp.
    timeline = Timeline.of(
        union_all([sales, probes]), ["variant_id"], ["at", "side", "id"]
    )

    def get_cumulative_sales(side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("sold")))

    return (
        timeline.add(sold=sum_before("units"))
        .rows.where("side IS NOT NULL")
        .groupBy(F.col("id").alias("history_id"), "variant_id", "change_percent")
        .agg(
            (get_cumulative_sales(0) - get_cumulative_sales(-1)).alias("units_before"),
            (get_cumulative_sales(1) - get_cumulative_sales(0)).alias("units_after"),
        )
    )
