"""Business rules shared by jobs and reports."""

from datetime import date, datetime

# Price alerts: the percentage drop that triggers an alert for a favorite, the cooldown after an
# alert, the number of recent price changes inspected per product update, and the sentinel
# variant id for product-level alerts.
DEFAULT_THRESHOLD = 10.0
COOLDOWN_HOURS = 24
MAX_CHANGES_INSPECTED = 10
ANY_VARIANT = 0

# Analysis: thresholds are exclusive, so a value equal to its threshold produces no finding.
RISING_PRICE_PERCENT = 5
FALLING_STOCK_UNITS = -10
SUDDEN_DROP_PERCENT = -30
SUDDEN_RESTOCK_UNITS = 100
TRENDING_FAVORITES = 100
RECENT_HOURS = 24
MAX_PRODUCTS_PER_FINDING = 100
LEADERBOARD_SIZE = 5
TREND_DAYS = 30

# Crawl priorities, and the two tiers they fall into.
LOWEST_PRIORITY = 0
LISTED_PRIORITY = 1
HIGH_TIER_PRIORITY = 5
TRENDING_PRIORITY = 8
FAVORITE_PRIORITY = 10
HIGHEST_PRIORITY = 10
TIER_INTERVAL_MINUTES = {"high": 5, "regular": 15}
REGULAR_BATCH_SIZE = 100

# Pagination and notification retention.
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
RETENTION_DAYS = 30

# Jobs never read the system clock, so runs are reproducible. These are the default as-of
# timestamp and report end date; scheduled runs pass their own.
DEFAULT_AS_OF = datetime(2025, 6, 30, 12)
DEFAULT_LAST_DAY = date(2025, 6, 30)
