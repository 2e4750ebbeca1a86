"""Film warehouse jobs for staging, refining, splitting, auditing and analysing the catalog."""

from strataweave.plans.films.catalog import (
    early_death_years,
    first_credits_by_name,
    first_people_of_profession,
    names_without_plain_actor,
    sorted_range_export,
    titles_of_year,
    top_rated_titles,
)
from strataweave.plans.films.collaboration import (
    collaboration_components,
    collaboration_distance,
)
from strataweave.plans.films.rating_model import predict_title_ratings
from strataweave.plans.films.ratings import (
    merge_rating_delivery,
    series_episode_ratings,
)
from strataweave.plans.films.refine import (
    audit_fingerprints,
    fingerprint_refined_rows,
    refine_film_tables,
    refine_titles,
)
from strataweave.plans.films.splits import (
    parse_character_lists,
    split_characters,
    split_directors,
    split_genres,
    split_known_for,
    split_movie_cast,
    split_movie_directors,
    split_movie_genres,
    split_professions,
    split_writers,
    trial_run_on_sample,
)
from strataweave.plans.films.staging import (
    infer_dump_schemas,
    load_crew_by_position,
    load_detected_feed,
    load_regional_csv,
    load_title_dump,
    stage_film_dumps,
)

__all__ = [
    "audit_fingerprints",
    "collaboration_components",
    "collaboration_distance",
    "early_death_years",
    "fingerprint_refined_rows",
    "first_credits_by_name",
    "first_people_of_profession",
    "infer_dump_schemas",
    "load_crew_by_position",
    "load_detected_feed",
    "load_regional_csv",
    "load_title_dump",
    "merge_rating_delivery",
    "names_without_plain_actor",
    "parse_character_lists",
    "predict_title_ratings",
    "refine_film_tables",
    "refine_titles",
    "series_episode_ratings",
    "sorted_range_export",
    "split_characters",
    "split_directors",
    "split_genres",
    "split_known_for",
    "split_movie_cast",
    "split_movie_directors",
    "split_movie_genres",
    "split_professions",
    "split_writers",
    "stage_film_dumps",
    "titles_of_year",
    "top_rated_titles",
    "trial_run_on_sample",
]
