"""Crawl scheduling and ingestion of raw marketplace responses into the catalog."""

from shelftide.plans.crawl.changes import (
    price_change_detection,
    product_field_changes,
    stock_change_detection,
    vanished_variants,
)
from shelftide.plans.crawl.cycle import scheduled_crawl_feedback
from shelftide.plans.crawl.discovery import (
    category_sync,
    listing_discovery,
    on_demand_crawl,
)
from shelftide.plans.crawl.documents import (
    attribute_value_catalog,
    brand_dimension,
    category_stubs,
    product_attribute_links,
    product_document_decode,
    product_videos,
    seller_dimension,
    variant_attribute_links,
)
from shelftide.plans.crawl.fetch_list import next_fetch_list
from shelftide.plans.crawl.ingest import product_crawl_ingest, product_update_records
from shelftide.plans.crawl.monitoring import (
    crawl_freshness,
    crawl_health_hourly,
    crawl_retry_queue,
)
from shelftide.plans.crawl.scheduling import (
    crawl_priority_schedule,
    priority_request_validation,
)
from shelftide.plans.crawl.upserts import image_upsert, product_upsert, variant_upsert

__all__ = [
    "attribute_value_catalog",
    "brand_dimension",
    "category_stubs",
    "category_sync",
    "crawl_freshness",
    "crawl_health_hourly",
    "crawl_priority_schedule",
    "crawl_retry_queue",
    "image_upsert",
    "listing_discovery",
    "next_fetch_list",
    "on_demand_crawl",
    "price_change_detection",
    "priority_request_validation",
    "product_attribute_links",
    "product_crawl_ingest",
    "product_document_decode",
    "product_field_changes",
    "product_update_records",
    "product_upsert",
    "product_videos",
    "scheduled_crawl_feedback",
    "seller_dimension",
    "stock_change_detection",
    "vanished_variants",
    "variant_attribute_links",
    "variant_upsert",
]
