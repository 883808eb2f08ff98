"""Machine learning jobs. Each evaluates its model on held-out data and stores predictions and metrics."""

from shelftide.plans.learning.categorizing import category_classifier
from shelftide.plans.learning.clustering import pricing_behavior_clusters
from shelftide.plans.learning.forecasts import (
    price_drop_forecast,
    stock_demand_forecast,
)
from shelftide.plans.learning.recommendations import favorite_recommendations

__all__ = [
    "category_classifier",
    "favorite_recommendations",
    "price_drop_forecast",
    "pricing_behavior_clusters",
    "stock_demand_forecast",
]
