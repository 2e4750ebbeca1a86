"""Rental listings as a property graph of hosts, neighborhoods, amenities, reviews and users."""

from strataweave.plans.listings.graph import build_listing_graph, graph_detach_delete
from strataweave.plans.listings.lookups import stored_graph_lookups
from strataweave.plans.listings.patterns import (
    amenity_reviewers,
    graph_unique_violations,
    host_cheapest_listings,
    hosts_per_location,
    listing_reviewers,
    neighborhood_amenities,
    neighborhood_cheapest_listings,
    top_amenities,
    top_neighborhoods,
)

__all__ = [
    "amenity_reviewers",
    "build_listing_graph",
    "graph_detach_delete",
    "graph_unique_violations",
    "host_cheapest_listings",
    "hosts_per_location",
    "listing_reviewers",
    "neighborhood_amenities",
    "neighborhood_cheapest_listings",
    "stored_graph_lookups",
    "top_amenities",
    "top_neighborhoods",
]
