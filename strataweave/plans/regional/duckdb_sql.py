"""Naive DuckDB reference queries used to test the regional cinema jobs."""

from strataweave.plans.duckdb_sql import top_n_sql
from strataweave.plans.films.duckdb_sql import STORED_TABLE_CTES

_ACTORS_BY_HEIGHT = "SELECT * FROM refined_actors WHERE height_cm = 180"
_ACTRESSES_BY_PREFIX = "SELECT performer_name, height_cm FROM refined_actresses WHERE performer_name[1] = 'D'"
PERFORMER_LOOKUPS = f"""{STORED_TABLE_CTES}
    SELECT 'height' AS lookup, * FROM ({top_n_sql(_ACTORS_BY_HEIGHT, "performer_name NULLS FIRST", 5)})
    UNION ALL
    SELECT 'prefix', *
    FROM ({top_n_sql(_ACTRESSES_BY_PREFIX, "height_cm NULLS FIRST, performer_name NULLS FIRST", 5)})"""

TALLEST_ACTORS = f"""{STORED_TABLE_CTES}
    SELECT * FROM refined_actors QUALIFY height_cm = max(height_cm) OVER ()"""

_DIRECTING_ACTORS = """
    SELECT director, a.height_cm
    FROM refined_actors a JOIN staging_movies ON director = a.performer_name"""
TALLEST_ACTOR_DIRECTORS = STORED_TABLE_CTES + top_n_sql(
    _DIRECTING_ACTORS, "height_cm DESC NULLS LAST, director", 10
)
ACTRESSES_MATCHING_HEIGHTS = f"""{STORED_TABLE_CTES}
    SELECT performer_name, height_cm
    FROM refined_actresses SEMI JOIN ({_DIRECTING_ACTORS}) USING (height_cm)"""

TITLES_BY_DIRECTOR = f"""{STORED_TABLE_CTES}
    SELECT DISTINCT director, title FROM staging_movies WHERE director IS NOT NULL"""
CRIME_THRILLERS = f"""{STORED_TABLE_CTES}
    SELECT DISTINCT director, title, genre FROM staging_movies WHERE genre = 'crime,thriller'"""

FILMOGRAPHIES = f"""{STORED_TABLE_CTES}
    SELECT trim(item, ' ') AS person_name,
           count(DISTINCT (title, release_year)) FILTER (acts) AS acted_in,
           count(DISTINCT (title, release_year)) FILTER (NOT acts) AS directed,
           min(release_year) AS first_year, max(release_year) AS last_year
    FROM (SELECT *, unnest(string_split(cast_names, ',')) AS item, true AS acts FROM staging_movies
          UNION ALL
          SELECT *, unnest(string_split(director, ',')), false FROM staging_movies)
    WHERE person_name NOT IN ('', 'unknown')
    GROUP BY ALL"""

SHARED_NAMES = f"""{STORED_TABLE_CTES}
    SELECT 'actor' AS kind, primary_name AS name
    FROM name_basics JOIN refined_actors ON performer_name = primary_name
    WHERE primary_profession = 'actor'
    UNION
    SELECT 'movie', title FROM title_basics JOIN refined_movies ON title = primary_title
    WHERE title_type = 'movie'"""

WAR_MOVIES = f"""{STORED_TABLE_CTES}
    SELECT DISTINCT title, genre, genres AS catalog_genre
    FROM split_movie_genres JOIN split_genres ON genres = genre WHERE genre = 'war'"""

DIRECTOR_FILM_RATINGS = f"""{STORED_TABLE_CTES}
    SELECT DISTINCT director, primary_title, average_rating
    FROM split_movie_directors JOIN title_basics ON primary_title = title
    LEFT JOIN title_ratings USING (tconst)
    WHERE director IS NOT NULL"""

LIVING_ACTRESSES = STORED_TABLE_CTES + top_n_sql(
    """SELECT primary_name, birth_year, height_cm
       FROM refined_actresses JOIN name_basics ON primary_name = performer_name
       WHERE birth_year IS NOT NULL AND death_year IS NULL""",
    "height_cm DESC NULLS LAST, primary_name, birth_year",
    25,
)

REGIONAL_MOVIE_PEOPLE = f"""{STORED_TABLE_CTES}
    SELECT DISTINCT title, title_id AS tconst, refined_people.*, average_rating
    FROM refined_movies JOIN title_akas USING (title)
    JOIN split_known_for ON known_for_titles = title_id
    JOIN refined_people USING (nconst)
    LEFT JOIN title_ratings ON title_ratings.tconst = title_id"""
