"""Top-N ranking and batch pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftide import rules
from shelftide.functions.text import parse_int_param
from shelftide.operators.joins import skew_join
from shelftide.operators.timeline import Timeline, count_after, count_before
from shelftide.sources.scratch import materialize


def page_number(column: str = "page_param") -> Column:
    """Parse the requested page number, defaulting to 1 if it is missing or invalid."""
    return F.greatest(parse_int_param(column), F.lit(1))


def page_size(column: str = "limit_param") -> Column:
    """Parse the requested page size, using the default if it is missing or invalid."""
    size = parse_int_param(column)
    return F.when(size.between(1, rules.MAX_PAGE_SIZE), size).otherwise(
        rules.DEFAULT_PAGE_SIZE
    )


def page_offset(page: Column, size: Column) -> Column:
    """Return the number of rows before the given page."""
    return (page.cast("bigint") - 1) * size


def paginate(
    requests: DataFrame,
    items: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add to each request the ``total`` item count for its key and the ``ids`` on its page.

    Requests need ``skipped`` (the offset) and ``page_size``; items need an ``id``. The items of each
    requested key are indexed once and grouped into chunks of the maximum page size. A page spans at
    most two chunks, so the cost per request does not depend on the number of items.
    """
    key = list(key)
    chunk_size = rules.MAX_PAGE_SIZE
    requests = materialize(requests)
    items = materialize(
        skew_join(items, requests.select(*key).distinct(), key, "left_semi")
    )
    totals = items.groupBy(*key).agg(F.count("*").alias("total"))
    indexed = (
        Timeline.of(items, key, order_by)
        .add(index=count_after() if descending else count_before())
        .rows
    )
    chunks = indexed.groupBy(
        *key, F.expr(f"index DIV {chunk_size}").alias("chunk")
    ).agg(F.collect_list(F.struct("index", "id")).alias("entries"))

    page_key = [*key, "skipped", "page_size"]
    chunk_ids = F.expr(
        f"sequence(skipped DIV {chunk_size}, (skipped + page_size - 1) DIV {chunk_size})"
    )
    page_chunks = skew_join(
        requests.select(*page_key).distinct().withColumn("chunk", F.explode(chunk_ids)),
        chunks,
        [*key, "chunk"],
    )
    page_entries = F.expr(
        "filter(entries, entry -> entry.index >= skipped AND entry.index < skipped + page_size)"
    )
    pages = page_chunks.groupBy(*page_key).agg(
        F.sort_array(F.flatten(F.collect_list(page_entries)))["id"].alias("ids")
    )
    return skew_join(
        requests, skew_join(pages, totals, key).fillna({"total": 0}), page_key, "inner"
    )


def rank_top_n(df: DataFrame, n: int, lowest: Sequence[Column]) -> DataFrame:
    """Return the first ``n`` rows in ascending order of the ``lowest`` expressions, with a 1-based rank in ``place``."""
    entry = F.struct(F.struct(*lowest).alias("_rank"), *df.columns)
    top_n = (
        df.orderBy(*lowest)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    ranked = top_n.select(F.posexplode("entries").alias("index", "entry"))
    return ranked.select((F.col("index") + 1).alias("place"), "entry.*").drop("_rank")
