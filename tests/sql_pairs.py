"""Map each job that can be expressed in SQL to its equivalent DuckDB query."""

from strataweave import streaming
from strataweave.plans import (
    appstore,
    films,
    listings,
    products,
    profiling,
    regional,
    relational,
)
from strataweave.plans.appstore import duckdb_sql as appstore_sql
from strataweave.plans.films import duckdb_sql as films_sql
from strataweave.plans.listings import duckdb_sql as listings_sql
from strataweave.plans.products import duckdb_sql as products_sql
from strataweave.plans.profiling import duckdb_sql as profiling_sql
from strataweave.plans.regional import duckdb_sql as regional_sql
from strataweave.plans.relational import duckdb_sql as relational_sql
from strataweave.streaming import duckdb_sql as streaming_sql

SQL_BY_JOB = {
    films.stage_film_dumps: films_sql.STAGED_FILES,
    films.load_title_dump: films_sql.LOADED_TITLES,
    films.load_crew_by_position: films_sql.LOADED_CREW,
    films.load_regional_csv: films_sql.LOADED_MOVIES,
    films.infer_dump_schemas: films_sql.INFERRED_SCHEMAS,
    films.refine_film_tables: films_sql.REFINED_TABLE_STATS,
    films.refine_titles: films_sql.REFINED_TITLES,
    films.audit_fingerprints: films_sql.DISTINCT_REFINED_ROWS,
    films.split_genres: films_sql.SPLIT_GENRES,
    films.split_directors: films_sql.SPLIT_DIRECTORS,
    films.split_writers: films_sql.SPLIT_WRITERS,
    films.split_known_for: films_sql.SPLIT_KNOWN_FOR,
    films.split_professions: films_sql.SPLIT_PROFESSIONS,
    films.split_characters: films_sql.SPLIT_CHARACTERS,
    films.split_movie_cast: films_sql.SPLIT_MOVIE_CAST,
    films.split_movie_directors: films_sql.SPLIT_MOVIE_DIRECTORS,
    films.split_movie_genres: films_sql.SPLIT_MOVIE_GENRES,
    films.parse_character_lists: films_sql.PARSED_CHARACTERS,
    films.top_rated_titles: films_sql.TOP_RATED_TITLES,
    films.first_credits_by_name: films_sql.FIRST_CREDITS_BY_NAME,
    films.first_people_of_profession: films_sql.FIRST_PLAIN_ACTORS,
    films.titles_of_year: films_sql.TITLES_OF_YEAR,
    films.early_death_years: films_sql.EARLY_DEATH_YEARS,
    films.names_without_plain_actor: films_sql.NAMES_WITHOUT_PLAIN_ACTOR,
    films.sorted_range_export: films_sql.NUMBERED_TITLE_RANGE,
    films.series_episode_ratings: films_sql.SEASON_RATINGS,
    films.merge_rating_delivery: films_sql.MERGED_RATINGS,
    regional.performer_lookups: regional_sql.PERFORMER_LOOKUPS,
    regional.tallest_actors: regional_sql.TALLEST_ACTORS,
    regional.tallest_actor_directors: regional_sql.TALLEST_ACTOR_DIRECTORS,
    regional.actresses_matching_heights: regional_sql.ACTRESSES_MATCHING_HEIGHTS,
    regional.titles_by_director: regional_sql.TITLES_BY_DIRECTOR,
    regional.movies_of_genre_list: regional_sql.CRIME_THRILLERS,
    regional.performer_filmography: regional_sql.FILMOGRAPHIES,
    regional.link_catalogs_by_name: regional_sql.SHARED_NAMES,
    regional.shared_genre_movies: regional_sql.WAR_MOVIES,
    regional.director_film_ratings: regional_sql.DIRECTOR_FILM_RATINGS,
    regional.living_actresses: regional_sql.LIVING_ACTRESSES,
    regional.regional_movie_people: regional_sql.REGIONAL_MOVIE_PEOPLE,
    appstore.app_store_load: appstore_sql.STORE_CENSUS,
    appstore.app_foreign_key_violations: appstore_sql.FOREIGN_KEY_VIOLATIONS,
    appstore.onboard_app_atomically: appstore_sql.ONBOARDING_COUNTS,
    appstore.halve_plan_prices: appstore_sql.HALVED_PLANS,
    appstore.delete_apps_cascade: appstore_sql.CASCADE_COUNTS,
    appstore.apply_app_change_sets: appstore_sql.APPS_AFTER_CHANGE_SETS,
    appstore.bulk_insert_apps: appstore_sql.APPS_AFTER_BULK_INSERT,
    appstore.append_review_files: appstore_sql.REVIEWS_AFTER_APPEND,
    appstore.app_store_read_back: appstore_sql.METRICS_BY_VERSION,
    appstore.embed_app_benefits: appstore_sql.APPS_WITH_BENEFITS,
    appstore.assemble_app_documents: appstore_sql.APP_DOCUMENTS,
    appstore.review_documents: appstore_sql.REVIEW_DOCUMENTS,
    appstore.category_documents: appstore_sql.CATEGORY_DOCUMENTS,
    appstore.plan_documents: appstore_sql.PLAN_DOCUMENTS,
    appstore.category_app_pages: appstore_sql.CATEGORY_PAGES,
    appstore.app_review_pages: appstore_sql.REVIEW_PAGES,
    appstore.document_store_export: appstore_sql.COLLECTION_COUNTS,
    appstore.search_stored_documents: appstore_sql.EMBEDDED_MATCHES,
    appstore.most_reviewed_apps: appstore_sql.MOST_REVIEWED_APPS,
    appstore.apps_in_category: appstore_sql.APPS_IN_CATEGORY,
    appstore.apps_at_premium_prices: appstore_sql.APPS_AT_PREMIUM_PRICES,
    appstore.reviews_with_app_details: appstore_sql.REVIEWS_WITH_APP_DETAILS,
    appstore.reconcile_review_counts: appstore_sql.RECONCILED_REVIEW_COUNTS,
    appstore.clustered_review_lookup: appstore_sql.AUTHOR_REVIEWS_OF_TOP_APPS,
    products.product_counts: products_sql.PRODUCT_COUNTS,
    products.products_in_categories: products_sql.SNACK_PRODUCTS,
    products.products_modified_since: products_sql.RECENTLY_MODIFIED_PRODUCTS,
    products.products_by_place_and_store: products_sql.PRODUCTS_BY_PLACE_AND_STORE,
    products.named_products_of_brand: products_sql.NAMED_PRODUCTS_BY_BRAND,
    products.products_of_brand_list: products_sql.PRODUCTS_BY_BRAND_LIST,
    products.remove_matching_products: products_sql.PRODUCTS_AFTER_REMOVAL,
    listings.build_listing_graph: listings_sql.GRAPH_COUNTS,
    listings.graph_detach_delete: listings_sql.PRUNED_GRAPH_COUNTS,
    listings.graph_unique_violations: listings_sql.CONFLICTING_NODES,
    listings.hosts_per_location: listings_sql.HOSTS_PER_LOCATION,
    listings.host_cheapest_listings: listings_sql.CHEAPEST_PER_HOST,
    listings.neighborhood_cheapest_listings: listings_sql.CHEAPEST_PER_NEIGHBORHOOD,
    listings.listing_reviewers: listings_sql.FIRST_USERS_PER_LISTING,
    listings.amenity_reviewers: listings_sql.FIRST_USERS_FOR_AMENITY,
    listings.neighborhood_amenities: listings_sql.NEIGHBORHOOD_AMENITIES,
    listings.top_amenities: listings_sql.TOP_AMENITIES,
    listings.top_neighborhoods: listings_sql.TOP_NEIGHBORHOODS,
    listings.stored_graph_lookups: listings_sql.SINGLE_NODE_LOOKUPS,
    relational.edit_table_rows: relational_sql.EDITED_ORDERS,
    relational.customers_by_nation: relational_sql.CUSTOMERS_BY_NATION,
    profiling.quarantine_bad_lines: profiling_sql.BAD_LINES,
    streaming.stream_credit_ingest: streaming_sql.CREDITED_CHARACTERS,
    streaming.stream_review_documents: streaming_sql.LATEST_REVIEWS,
    streaming.stream_monthly_app_reviews: streaming_sql.MONTHLY_REVIEWS,
}
