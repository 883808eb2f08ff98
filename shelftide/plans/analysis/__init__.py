"""Statistics, trends and findings about prices, stock and favorites.

Reports on historical market events (daily trends, findings, leaderboards) include soft-deleted
rows, since deleting a row does not undo the event. All other reports exclude them.
"""

from shelftide.plans.analysis.estimates import (
    approx_busiest_products,
    approx_category_audience,
    approx_price_change_quantiles,
    approx_rolling_repriced_variants,
)
from shelftide.plans.analysis.findings import hourly_analysis_job, product_trend_flags
from shelftide.plans.analysis.inventory import (
    daily_inventory_value,
    price_drop_stock_response,
    stock_cover,
    stockout_episodes,
)
from shelftide.plans.analysis.pricing import (
    discount_claim_audit,
    favorite_price_since_added,
    price_glitches,
    variant_price_intervals,
)
from shelftide.plans.analysis.sellers import seller_scorecard
from shelftide.plans.analysis.statistics import (
    biggest_price_drops,
    favorite_stats,
    most_favorited_products,
    price_stats,
    product_stats,
)
from shelftide.plans.analysis.trends import (
    category_brand_price_trends,
    category_price_index,
    daily_price_trend,
    daily_stock_trend,
    product_price_history,
    product_stock_history,
)

__all__ = [
    "approx_busiest_products",
    "approx_category_audience",
    "approx_price_change_quantiles",
    "approx_rolling_repriced_variants",
    "biggest_price_drops",
    "category_brand_price_trends",
    "category_price_index",
    "daily_inventory_value",
    "daily_price_trend",
    "daily_stock_trend",
    "discount_claim_audit",
    "favorite_price_since_added",
    "favorite_stats",
    "hourly_analysis_job",
    "most_favorited_products",
    "price_drop_stock_response",
    "price_glitches",
    "price_stats",
    "product_price_history",
    "product_stats",
    "product_stock_history",
    "product_trend_flags",
    "seller_scorecard",
    "stock_cover",
    "stockout_episodes",
    "variant_price_intervals",
]
