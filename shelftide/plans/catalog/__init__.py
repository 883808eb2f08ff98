"""Catalog reports: browsing, the category hierarchy and related products."""

from shelftide.plans.catalog.browsing import (
    catalog_lookups,
    category_directory,
    product_detail,
    product_list_pages,
    user_favorite_products,
)
from shelftide.plans.catalog.category_tree import (
    category_paths,
    category_subtree_rollup,
)
from shelftide.plans.catalog.lookups import product_lookup, product_lookup_job
from shelftide.plans.catalog.related import (
    related_product_groups,
    related_product_links,
    related_product_rank,
)

__all__ = [
    "catalog_lookups",
    "category_directory",
    "category_paths",
    "category_subtree_rollup",
    "product_detail",
    "product_list_pages",
    "product_lookup",
    "product_lookup_job",
    "related_product_groups",
    "related_product_links",
    "related_product_rank",
    "user_favorite_products",
]
