"""A collection of food product documents, in which any field may be missing."""

from strataweave.plans.products.changes import (
    apply_product_changes,
    remove_matching_products,
)
from strataweave.plans.products.search import (
    named_products_of_brand,
    product_counts,
    products_by_place_and_store,
    products_in_categories,
    products_modified_since,
    products_of_brand_list,
)

__all__ = [
    "apply_product_changes",
    "named_products_of_brand",
    "product_counts",
    "products_by_place_and_store",
    "products_in_categories",
    "products_modified_since",
    "products_of_brand_list",
    "remove_matching_products",
]
