"""Explicit schemas for every table, crawled document and message. Schemas are never inferred."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelftide.functions.json import PRESERVE_NULL

BOOL = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


def _entity_schema(**fields: DataType) -> StructType:
    """Build an entity schema with an id and audit timestamps. Entities are only soft-deleted, via ``deleted_at``."""
    return _struct(id=LONG, **fields, created_at=TIME, updated_at=TIME, deleted_at=TIME)


# Entities included in a database export.
EXPORTED_SCHEMAS = {
    "categories": _entity_schema(
        external_id=TEXT,
        name=TEXT,
        description=TEXT,
        parent_id=LONG,
        level=INT,
        is_active=BOOL,
    ),
    "products": _entity_schema(
        external_id=TEXT,
        name=TEXT,
        description=TEXT,
        url=TEXT,
        is_active=BOOL,
        category_id=LONG,
        brand_external_id=TEXT,
        seller_external_id=TEXT,
        rating=DOUBLE,
        rating_count=INT,
        favorite_count=INT,
        comment_count=INT,
        last_updated=TIME,
    ),
    "variants": _entity_schema(
        external_id=TEXT,
        product_id=LONG,
        price=DOUBLE,
        original_price=DOUBLE,
        discount_rate=INT,
        stock_count=INT,
        is_active=BOOL,
        available=BOOL,
        max_months=INT,
        bank_options=INT,
    ),
    "images": _entity_schema(external_id=TEXT, product_id=LONG, url=TEXT, is_main=BOOL),
    "users": _entity_schema(email=TEXT),
    "user_favorites": _entity_schema(user_id=LONG, product_id=LONG),
    "price_histories": _entity_schema(
        product_id=LONG,
        variant_id=LONG,
        previous_price=DOUBLE,
        new_price=DOUBLE,
        change_percent=DOUBLE,
    ),
    "stock_histories": _entity_schema(
        product_id=LONG,
        variant_id=LONG,
        previous_stock=INT,
        new_stock=INT,
        change_quantity=INT,
    ),
    "notifications": _entity_schema(
        user_id=LONG, product_id=LONG, message=TEXT, is_read=BOOL, delivered_at=TIME
    ),
}

# Entities populated only by crawling.
CRAWLED_SCHEMAS = {
    "brands": _entity_schema(
        external_id=TEXT, name=TEXT, logo_url=TEXT, is_active=BOOL
    ),
    "sellers": _entity_schema(
        external_id=TEXT,
        name=TEXT,
        rating=DOUBLE,
        positive_ratio=DOUBLE,
        is_active=BOOL,
    ),
    "videos": _entity_schema(external_id=TEXT, product_id=LONG, url=TEXT),
    "attributes": _entity_schema(external_id=TEXT, name=TEXT),
    "attribute_values": _entity_schema(external_id=TEXT, value=TEXT),
}

ENTITY_SCHEMAS = EXPORTED_SCHEMAS | CRAWLED_SCHEMAS

# Many-to-many link tables. Related products are referenced by external id because they may not be crawled yet.
LINK_SCHEMAS = {
    "product_attributes": _struct(product_id=LONG, attribute_id=LONG),
    "attribute_value_links": _struct(attribute_id=LONG, attribute_value_id=LONG),
    "variant_attribute_values": _struct(variant_id=LONG, attribute_value_id=LONG),
    "product_attribute_values": _struct(value=TEXT, attribute_id=LONG, product_id=LONG),
    "product_relations": _struct(related_external_id=TEXT, product_id=LONG),
}

# Service state persisted between runs. Alerts derived from favorites have a null created_at,
# and deleted alerts are retained so that history can be replayed.
STATE_SCHEMAS = {
    "price_alerts": _struct(
        origin=TEXT,
        origin_id=LONG,
        user_id=LONG,
        product_id=LONG,
        variant_id=LONG,
        discount_percent=DOUBLE,
        created_at=TIME,
        deleted_at=TIME,
    ),
    "crawl_priorities": _struct(external_id=TEXT, priority=INT, origin=TEXT),
}

# Raw logs. Delivery is at-least-once, so rows with the same id are duplicates, and may arrive late.
LOG_SCHEMAS = {
    "crawl_responses": _struct(
        fetch_id=LONG,
        kind=TEXT,
        target_id=TEXT,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    ),
    "topic_messages": _struct(
        msg_offset=LONG, topic=TEXT, msg_key=TEXT, payload=TEXT, published_at=TIME
    ),
    "api_requests": _struct(
        request_id=LONG,
        route=TEXT,
        received_at=TIME,
        user_id=LONG,
        product_id=LONG,
        variant_id=LONG,
        notification_id=LONG,
        category_id=LONG,
        external_id=TEXT,
        discount_percent=DOUBLE,
        priority=INT,
        brand_param=TEXT,
        active_param=TEXT,
        page_param=TEXT,
        limit_param=TEXT,
        offset_param=TEXT,
    ),
}

UPDATES_TOPIC = "product-updates"
PRIORITIES_TOPIC = "product-priorities"
ALERTS_TOPIC = "user-notifications"

# A message that a job enqueues for a topic. It may specify its source response (fetch_id)
# and a single target consumer on the same store.
QUEUE_RECORD_SCHEMA = StructType(
    [*LOG_SCHEMAS["topic_messages"], *_struct(fetch_id=LONG, consumer=TEXT)]
)
QUEUE_SCHEMAS = dict.fromkeys(
    (UPDATES_TOPIC, PRIORITIES_TOPIC, ALERTS_TOPIC), QUEUE_RECORD_SCHEMA
)

TABLE_SCHEMAS = (
    ENTITY_SCHEMAS | LINK_SCHEMAS | STATE_SCHEMAS | LOG_SCHEMAS | QUEUE_SCHEMAS
)

# Identifies the source response of a crawled entity's values. Stored alongside the declared columns.
LAST_SEEN_FIELD = StructField("last_seen", _struct(fetched_at=TIME, fetch_id=LONG))

# Ids generated by jobs, allocated in one block per table write. The range is far above any database
# sequence value, so an export and a store can both keep adding rows without id collisions.
GENERATED_ID_RANGE = range(62 * 10**17, 69 * 10**17, 5 * 10**10)

# The column that measures the change in each history table.
MEASURE_COLUMNS = {"price": "change_percent", "stock": "change_quantity"}

# Columns that each uniquely identify a row in an entity table.
UNIQUE_COLUMNS = ("id", "external_id", "email")

# Foreign keys between exported entities, as (table, column, referenced table).
FOREIGN_KEYS = (
    ("categories", "parent_id", "categories"),
    ("products", "category_id", "categories"),
    ("variants", "product_id", "products"),
    ("images", "product_id", "products"),
    ("user_favorites", "product_id", "products"),
    ("user_favorites", "user_id", "users"),
    ("price_histories", "product_id", "products"),
    ("price_histories", "variant_id", "variants"),
    ("stock_histories", "product_id", "products"),
    ("stock_histories", "variant_id", "variants"),
    ("notifications", "product_id", "products"),
    ("notifications", "user_id", "users"),
)

_ATTRIBUTES_TYPE = _struct_array(name=TEXT, id=TEXT, value=TEXT)
_CATEGORY_TYPE = _struct(id=LONG, name=TEXT, displayOrder=INT, level=INT, url=TEXT).add(
    "parentId", LONG, True, PRESERVE_NULL
)

# Schemas of the marketplace's JSON bodies, by response kind.
BODY_SCHEMAS = {
    "product": _struct(
        id=TEXT,
        name=TEXT,
        description=TEXT,
        url=TEXT,
        categoryId=TEXT,
        categoryName=TEXT,
        brandId=TEXT,
        brandName=TEXT,
        brandLogoUrl=TEXT,
        sellerId=TEXT,
        sellerName=TEXT,
        sellerRating=DOUBLE,
        positiveRatio=DOUBLE,
        rating=DOUBLE,
        ratingCount=INT,
        favoriteCount=INT,
        commentCount=INT,
        discountRate=INT,
        installmentCount=INT,
        isInStock=BOOL,
        hasVideo=BOOL,
        images=_struct_array(id=TEXT, url=TEXT, isMain=BOOL),
        videos=_struct_array(id=TEXT, url=TEXT),
        variants=_struct_array(
            id=TEXT,
            price=DOUBLE,
            originalPrice=DOUBLE,
            discountRate=INT,
            stockCount=INT,
            isInStock=BOOL,
            attributes=_ATTRIBUTES_TYPE,
        ),
        attributes=_ATTRIBUTES_TYPE,
        relatedProductIds=ArrayType(TEXT),
    ),
    "listing": _struct(products=_struct_array(id=TEXT), totalCount=INT),
    "categories": _struct(categories=ArrayType(_CATEGORY_TYPE)),
}

# The payload fields that each topic's consumers depend on.
PAYLOAD_SCHEMAS = {
    UPDATES_TOPIC: _struct(external_id=TEXT, last_updated=TIME),
    PRIORITIES_TOPIC: _struct(product_id=TEXT, priority=INT),
    ALERTS_TOPIC: _struct(
        user_id=LONG,
        product_id=LONG,
        variant_id=LONG,
        previous_price=DOUBLE,
        new_price=DOUBLE,
        discount_percent=DOUBLE,
        product_name=TEXT,
        product_url=TEXT,
    ),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with nulls."""
    existing_cols = {name.lower() for name in df.columns}
    source_exprs = [
        f"`{name}`" if name.lower() in existing_cols else "NULL"
        for name in schema.names
    ]
    return df.selectExpr(
        *(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for expr, field in zip(source_exprs, schema)
        )
    )
