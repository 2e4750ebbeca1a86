"""App store jobs: load, modify and validate its seven tables, and nest them into documents."""

from strataweave.plans.appstore.changes import (
    apply_app_change_sets,
    delete_apps_cascade,
    halve_plan_prices,
    onboard_app_atomically,
)
from strataweave.plans.appstore.deliveries import append_review_files, bulk_insert_apps
from strataweave.plans.appstore.documents import (
    app_review_pages,
    assemble_app_documents,
    category_app_pages,
    category_documents,
    document_store_export,
    embed_app_benefits,
    plan_documents,
    review_documents,
)
from strataweave.plans.appstore.lookups import (
    apps_at_premium_prices,
    apps_in_category,
    clustered_review_lookup,
    most_reviewed_apps,
    reconcile_review_counts,
    reviews_with_app_details,
)
from strataweave.plans.appstore.read_back import app_store_read_back
from strataweave.plans.appstore.recommendations import recommend_apps
from strataweave.plans.appstore.searches import search_stored_documents
from strataweave.plans.appstore.store import app_foreign_key_violations, app_store_load

__all__ = [
    "app_foreign_key_violations",
    "app_review_pages",
    "app_store_load",
    "app_store_read_back",
    "append_review_files",
    "apply_app_change_sets",
    "apps_at_premium_prices",
    "apps_in_category",
    "assemble_app_documents",
    "bulk_insert_apps",
    "category_app_pages",
    "category_documents",
    "clustered_review_lookup",
    "delete_apps_cascade",
    "document_store_export",
    "embed_app_benefits",
    "halve_plan_prices",
    "most_reviewed_apps",
    "onboard_app_atomically",
    "plan_documents",
    "recommend_apps",
    "reconcile_review_counts",
    "review_documents",
    "reviews_with_app_details",
    "search_stored_documents",
]
