"""Regional cinema: a dataset without ids, joined to the film catalog on name and title only."""

from strataweave.plans.regional.identities import resolve_performer_identities
from strataweave.plans.regional.links import (
    director_film_ratings,
    link_catalogs_by_name,
    living_actresses,
    regional_movie_people,
    shared_genre_movies,
)
from strataweave.plans.regional.performers import (
    actresses_matching_heights,
    movies_of_genre_list,
    performer_filmography,
    performer_lookups,
    tallest_actor_directors,
    tallest_actors,
    titles_by_director,
)

__all__ = [
    "actresses_matching_heights",
    "director_film_ratings",
    "link_catalogs_by_name",
    "living_actresses",
    "movies_of_genre_list",
    "performer_filmography",
    "performer_lookups",
    "regional_movie_people",
    "resolve_performer_identities",
    "shared_genre_movies",
    "tallest_actor_directors",
    "tallest_actors",
    "titles_by_director",
]
