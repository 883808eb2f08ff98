"""Synthetic marketplace data with a high rate of edge cases.

Timestamps are coarse-grained, so ties and gaps of exactly 24 hours are common. ID 1 is always a hot
key, some foreign keys are just out of range, nullable columns are often null, logs contain
duplicates, and some of the JSON is deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta

from shelftide.sources.requests import ROUTES
from shelftide.sources.schemas import ALERTS_TOPIC, PRIORITIES_TOPIC, UPDATES_TOPIC

_ROW_COUNTS = {
    "categories": 14,
    "products": 12,
    "variants": 24,
    "images": 20,
    "users": 9,
    "notifications": 330,
}
_TEXTS = [
    "",
    " ",
    "Red",
    "red",
    '50% "off"\nnow',
    "a b*~+/",
    "café",
    "café",
    "\U0001f9fa",
    "￮",
    "%s",
]
_PRICES = [0.0, 0.125, 2.675, 9.0, 10.0, 10.0, 20.0, 1000.0]
_PERCENTS = [
    -100.0,
    -50.0,
    -30.0,
    -20.0,
    -10.0,
    -10.0,
    -9.75,
    -7.25,
    -5.0,
    0.0,
    5.0,
    12.5,
    250.0,
]
_STOCKS = [-3, 0, 0, 1, 5, 120]
_NUMBERS = ["", "0", "1", "2", "+3", "-1", "05", "7", "60", "99", "100", "101"]
_PARAMETERS = [*_NUMBERS, " 5", "5\n", "ten", "999999999", "1234567890"]


def generate_edge_case_tables(seed):
    """Generate rows for all exported tables and logs, keyed by table name."""
    return _MarketplaceGenerator(seed).tables()


class _MarketplaceGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        row_factories = {
            "categories": self.category,
            "products": self.product,
            "variants": self.variant,
            "images": self.image,
            "users": lambda _: {},
            "notifications": self.notification,
        }
        tables = {
            name: self.entities(_ROW_COUNTS[name], make_row)
            for name, make_row in row_factories.items()
        }
        return tables | {
            "user_favorites": self.entities(50, lambda _: self.pair()),
            "price_histories": self.entities(400, self.price_change),
            "stock_histories": self.entities(400, self.stock_change),
            "crawl_responses": self.log(220, self.response),
            "topic_messages": self.log(500, self.message),
            "api_requests": self.log(700, self.request),
        }

    def entities(self, count, make_row):
        def make_entity(row_id):
            created_at = self.time()
            audit_columns = {
                "created_at": created_at,
                "updated_at": self.pick([created_at, self.time()]),
            }
            deleted_at = self.maybe(self.time(), 0.12 if row_id > 1 else 0)
            return (
                {"id": row_id, "deleted_at": deleted_at}
                | audit_columns
                | make_row(row_id)
            )

        return [make_entity(row_id) for row_id in range(1, count + 1)]

    def log(self, count, make_row):
        rows = [make_row(row_id) for row_id in range(count)]
        rows += self.random.choices(rows, k=count // 5) + [rows[1]] * 10
        self.random.shuffle(rows)
        return rows

    def maybe(self, value, probability=0.85):
        return value if self.random.random() < probability else None

    def some(self, values):
        return self.maybe(self.pick(values))

    def flag(self):
        return self.some([True, False])

    def time(self):
        day = self.pick([-31, -30, -29, -14, -13, *range(-4, 2), *range(-4, 2)])
        jitter = self.pick([0, 0, 0, 0, 0, -1, 1, 60_000_000, 60_000_001])
        return datetime(2025, 6, 30) + timedelta(
            days=day, hours=self.pick([0, 6, 12]), microseconds=jitter
        )

    def key(self, table):
        return (
            1
            if self.random.random() < 0.35
            else self.random.randint(1, _ROW_COUNTS[table] + 3)
        )

    def pair(self):
        return {"user_id": self.key("users"), "product_id": self.key("products")}

    def category(self, row_id):
        parent_id = self.pick(
            [None, row_id - 1, row_id - 1, row_id - 1, self.key("categories")]
        )
        return {
            "external_id": str(row_id),
            "name": self.pick(_TEXTS),
            "description": self.some(_TEXTS),
            "parent_id": parent_id or None,
            "level": self.random.randint(0, 3),
            "is_active": self.flag(),
        }

    def product(self, _):
        count_columns = ("rating_count", "favorite_count", "comment_count")
        return {
            **{column: self.some(_TEXTS) for column in ("description", "url")},
            **{
                column: self.some(["", "x", "X", "y"])
                for column in ("brand_external_id", "seller_external_id")
            },
            **{column: self.some([0, 3, 100, 101, 500]) for column in count_columns},
            "name": self.pick(_TEXTS),
            "is_active": self.flag(),
            "category_id": self.maybe(self.key("categories")),
            "rating": self.some([0.0, 3.5, 5.0]),
            "last_updated": self.maybe(self.time()),
        }

    def variant(self, row_id):
        return {
            **{column: self.some(_PRICES) for column in ("price", "original_price")},
            **{
                column: self.some(_STOCKS)
                for column in (
                    "stock_count",
                    "discount_rate",
                    "max_months",
                    "bank_options",
                )
            },
            **{column: self.flag() for column in ("is_active", "available")},
            "product_id": self.owner(row_id),
        }

    def owner(self, variant_id):
        return max(1, variant_id - 10)

    def image(self, _):
        return {"product_id": self.key("products"), "is_main": self.flag()}

    def notification(self, _):
        return self.pair() | {
            "message": self.some(_TEXTS),
            "is_read": self.flag(),
            "delivered_at": self.time(),
        }

    def price_change(self, _):
        prices = {
            column: self.some(_PRICES) for column in ("previous_price", "new_price")
        }
        keys = {"product_id": self.key("products"), "variant_id": self.key("variants")}
        return keys | prices | {"change_percent": self.some(_PERCENTS)}

    def stock_change(self, _):
        stocks = {
            column: self.some(_STOCKS) for column in ("previous_stock", "new_stock")
        }
        keys = {"product_id": self.key("products"), "variant_id": self.key("variants")}
        return (
            keys | stocks | {"change_quantity": self.some([-300, -10, -1, 0, 100, 101])}
        )

    def items(self, make_item, max_items=4):
        return [
            self.maybe(make_item(), 0.95)
            for _ in range(self.random.randint(0, max_items))
        ]

    def external_id(self, table):
        return f"{table[0]}{self.key(table)}" if self.random.random() < 0.93 else ""

    def attributes(self):
        # Deliberate key collision: ID "1" with value "a-b" and ID "1-a" with value "b" produce the same key.
        ids = ["", "1", "2", "1-a"]
        values = [*_TEXTS, "a-b", "b"]
        return self.items(
            lambda: {
                "id": self.pick(ids),
                "name": self.pick(_TEXTS),
                "value": self.pick(values),
            }
        )

    def document(self):
        product_id = self.key("products")

        def make_variant():
            variant_id = (
                self.random.randint(1, 11)
                if product_id == 1
                else self.pick([product_id + 10, product_id + 10, 1, 99])
            )
            return {
                "id": self.pick([f"v{variant_id}"] * 9 + [""]),
                **{
                    field: self.pick([*_PRICES, 10])
                    for field in ("price", "originalPrice")
                },
                **{
                    field: self.pick(_STOCKS)
                    for field in ("stockCount", "discountRate")
                },
                "isInStock": self.flag(),
                "attributes": self.attributes(),
            }

        def make_media_item():
            return {
                "id": self.external_id("images"),
                "url": self.pick(_TEXTS),
                "isMain": self.flag(),
            }

        related_ids = [f"p{product_id + 4}", f"p{product_id - 4}", f"p{product_id}", ""]
        text_fields = (
            "name",
            "description",
            "url",
            "categoryName",
            "brandName",
            "brandLogoUrl",
            "sellerName",
        )
        return {
            "id": f"p{product_id}",
            **{field: self.pick(_TEXTS) for field in text_fields},
            **{
                field: self.pick(["", "x", "X", "z"])
                for field in ("brandId", "sellerId")
            },
            **{
                field: self.pick([0, 4, 4.5])
                for field in ("sellerRating", "positiveRatio", "rating")
            },
            **{
                field: self.pick([0, 6, 200])
                for field in ("ratingCount", "favoriteCount", "installmentCount")
            },
            "categoryId": str(self.key("categories")),
            "isInStock": self.flag(),
            "images": self.items(make_media_item),
            "videos": self.items(make_media_item, 2),
            "variants": self.items(make_variant, 6),
            "attributes": self.attributes(),
            "relatedProductIds": self.items(lambda: self.pick(related_ids), 2),
        }

    def listed_category(self):
        return {"name": self.pick(_TEXTS)} | {
            field: self.key("categories") for field in ("id", "parentId", "level")
        }

    def response(self, fetch_id):
        kind = self.pick(["product"] * 12 + ["listing"] * 3 + ["categories", "sitemap"])
        if kind == "listing":
            body = {
                "products": self.items(lambda: {"id": self.external_id("products")}),
                "totalCount": 3,
            }
        elif kind == "categories":
            body = {"categories": self.items(self.listed_category)}
        else:
            body = self.document()
        return {
            "fetch_id": fetch_id,
            "kind": kind,
            "target_id": self.maybe(
                str(self.key("categories"))
                if kind == "listing"
                else self.external_id("products")
            ),
            "fetched_at": self.time(),
            "http_status": self.pick([200] * 17 + [429, 500, None]),
            "body": self.as_json(body),
        }

    def message(self, offset):
        topic = self.pick(
            [UPDATES_TOPIC] * 8
            + [PRIORITIES_TOPIC, ALERTS_TOPIC, ALERTS_TOPIC, "Product-Updates"]
        )
        timestamp = self.pick(
            ["2025-06-30T12:00:00Z", "2025-06-30T12:00:00.123456789+03:00"] * 6
            + ["yesterday", ""]
        )
        payload = {
            "external_id": self.external_id("products"),
            "last_updated": timestamp,
        }
        if topic == PRIORITIES_TOPIC:
            product_id = self.pick(["p1", "p2", "p3", "other", ""])
            payload = {
                "product_id": product_id,
                "priority": self.pick([-1, 0, 4, 5, 99]),
            }
        elif topic == ALERTS_TOPIC:
            prices = {
                field: self.pick(_PRICES) for field in ("previous_price", "new_price")
            }
            payload = self.pair() | prices
            payload |= {
                "discount_percent": -self.pick(_PERCENTS),
                "product_name": self.pick(_TEXTS),
            }
        envelope = {
            "msg_offset": offset,
            "topic": topic,
            "msg_key": self.some(_TEXTS),
            "published_at": self.time(),
        }
        return envelope | {"payload": self.as_json(payload)}

    def request(self, request_id):
        route = self.pick([*ROUTES, "create_alert", "create_alert", "delete_alert"])
        arguments = {
            **self.pair(),
            **{
                name: self.pick(_PARAMETERS)
                for name in ("page_param", "limit_param", "offset_param")
            },
            "variant_id": self.pick([0, -1, self.key("variants")]),
            "notification_id": self.key("notifications"),
            "category_id": self.maybe(self.key("categories"), 0.3),
            "external_id": (
                str(self.key("categories"))
                if "category" in route
                else self.external_id("products")
            ),
            "discount_percent": self.pick(
                [-5.0, 0.0, 5.0, 7.25, 10.0, 30.0, 50.0, 100.0, 150.0]
            ),
            "priority": self.pick([-1, 0, 4, 5, 10, 11]),
            "brand_param": self.pick(["", "", "x", "X"]),
            "active_param": self.pick(["", "true", "false", "TRUE"]),
        }
        route_arguments = {
            name: self.maybe(arguments[name], 0.93) for name in ROUTES[route]
        }
        return {
            "request_id": request_id,
            "route": route,
            "received_at": self.time(),
        } | route_arguments

    def as_json(self, content):
        text = json.dumps(
            self.frayed(content) or {}, ensure_ascii=self.pick([True, False])
        )
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            f"[{text}]",
            "<html>",
            "null",
            " ",
            "",
            None,
        ]
        return self.pick([text] * 50 + malformed)

    def frayed(self, value):
        """Recursively corrupt a value by dropping fields, nulling them, or occasionally changing their type."""
        random_draw = self.random.random()
        if random_draw < 0.003 and not isinstance(value, str | None):
            return "oops"
        if random_draw < 0.03:
            return None
        if isinstance(value, dict):
            return {
                name: self.frayed(item)
                for name, item in value.items()
                if self.random.random() < 0.97
            }
        return (
            [self.frayed(item) for item in value] if isinstance(value, list) else value
        )
