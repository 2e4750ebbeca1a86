"""Naive DuckDB reference queries that the tests compare with the output of the film jobs."""

from strataweave.plans.duckdb_sql import NULL_CELLS, top_n_sql, union_all
from strataweave.sources.duckdb_sql import (
    REGIONAL_FEEDS,
    TAB_FEEDS,
    get_feed_column_types,
    data_lines,
    type_check_sql,
    line_values_sql,
    loaded_rows,
)

_FILM_FEEDS = TAB_FEEDS + REGIONAL_FEEDS

# Ingestion

STAGED_FILES = union_all(f"""
    SELECT files.feed, file_name, count(line) AS data_lines, count(reason) AS bad_lines,
           count(*) FILTER (reason IS NULL AND len(f) < {len(get_feed_column_types(feed))}) AS short_lines,
           bad_lines <= 10000 AS accepted, if(accepted, data_lines - bad_lines, 0) AS loaded_rows
    FROM (SELECT DISTINCT feed, file_name FROM dump_lines WHERE feed = '{feed}') files
    LEFT JOIN {data_lines(feed)} USING (file_name)
    GROUP BY files.feed, file_name""" for feed in TAB_FEEDS)
LOADED_TITLES = f"SELECT * FROM {loaded_rows('title_basics')}"
LOADED_CREW = f"SELECT * FROM {loaded_rows('title_crew')}"
LOADED_MOVIES = f"SELECT * FROM {loaded_rows('movies')}"

_FILM_LINES = union_all(f"""SELECT *, {line_values_sql(feed)} AS f FROM dump_lines
        WHERE feed = '{feed}' AND line <> ''""" for feed in _FILM_FEEDS)
INFERRED_SCHEMAS = f"""
    WITH lines AS ({_FILM_LINES}),
    headers AS (
        SELECT feed, file_name, len(f) AS width, unnest(f) AS header,
               generate_subscripts(f, 1)::INT AS position
        FROM lines WHERE line_no = 1 AND list_count(f) = len(f)),
    cells AS (
        SELECT headers.*, f[position] AS value
        FROM headers LEFT JOIN lines
          ON lines.feed = headers.feed AND lines.file_name = headers.file_name
         AND line_no > 1 AND len(f) <= width)
    SELECT feed, file_name, position,
           regexp_replace(header, '[^A-Za-z0-9_]', '_', 'g') AS column_name,
           CASE WHEN bool_and({type_check_sql("value", "bigint")}) THEN 'bigint'
                WHEN bool_and({type_check_sql("value", "double")}) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(value) AS non_null
    FROM cells GROUP BY ALL"""

SEASON_RATINGS = f"""
    SELECT parent_tconst, season_number, series.primary_title AS series_title, count(*) AS episodes,
           count(average_rating) AS rated_episodes, avg(average_rating) AS mean_rating,
           coalesce(sum(num_votes), 0)::BIGINT AS total_votes
    FROM (SELECT DISTINCT tconst, parent_tconst, season_number
          FROM {loaded_rows('title_episode')}
          WHERE tconst IS NOT NULL AND parent_tconst IS NOT NULL)
    LEFT JOIN title_ratings USING (tconst)
    LEFT JOIN title_basics series ON series.tconst = parent_tconst
    GROUP BY ALL"""

MERGED_RATINGS = f"""
    WITH delivered AS (
        SELECT * EXCLUDE (line_id) FROM {loaded_rows('title_ratings')} WHERE tconst IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_id DESC) = 1)
    SELECT d.*,
           CASE WHEN s.tconst IS NULL THEN 'inserted'
                WHEN s.average_rating IS DISTINCT FROM d.average_rating
                  OR s.num_votes IS DISTINCT FROM d.num_votes THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM delivered d LEFT JOIN title_ratings s ON s.tconst = d.tconst
    UNION ALL
    SELECT *, 'kept' FROM title_ratings ANTI JOIN delivered USING (tconst)"""

# The refined and split layers, as CTEs over the staged tables

_LAYER_CTES = r"""
    refined_titles AS (
        SELECT b.tconst, title_type, primary_title, is_adult, start_year, end_year,
               if(regexp_full_match(runtime_minutes, ' *[+-]?[0-9]{1,18} *'),
                  try_cast(runtime_minutes AS BIGINT), NULL) AS runtime_min,
               average_rating, num_votes, region_code, language_code, title
        FROM staging_title_basics b
        FULL JOIN staging_title_akas a ON a.title_id = b.tconst
        FULL JOIN staging_title_ratings r ON r.tconst = b.tconst),
    refined_genres AS (SELECT tconst, genres FROM staging_title_basics),
    refined_directors AS (SELECT tconst, directors FROM staging_title_crew),
    refined_writers AS (SELECT tconst, writers FROM staging_title_crew),
    refined_people AS (
        SELECT nconst, primary_name, birth_year, death_year FROM staging_name_basics),
    refined_known_for AS (SELECT nconst, known_for_titles FROM staging_name_basics),
    refined_professions AS (SELECT nconst, primary_profession FROM staging_name_basics),
    refined_credits AS (SELECT tconst, nconst, category, job FROM staging_title_principals),
    refined_characters AS (SELECT tconst, nconst, characters FROM staging_title_principals),
    refined_movies AS (SELECT title, release_month, release_date FROM staging_movies),
    refined_movie_cast AS (SELECT title, cast_names FROM staging_movies),
    refined_movie_directors AS (SELECT title, director FROM staging_movies),
    refined_movie_genres AS (SELECT title, genre FROM staging_movies),
    refined_actors AS (SELECT performer_name, height_cm FROM staging_actors),
    refined_actresses AS (SELECT performer_name, height_cm, debut_role FROM staging_actresses)"""

# Maps each split table to (key column, item column, SQL expression to split on commas).
_LIST_SPLITS = {
    "genres": ("tconst", "genres", "lower(genres)"),
    "directors": ("tconst", "directors", "directors"),
    "writers": ("tconst", "writers", "writers"),
    "known_for": ("nconst", "known_for_titles", "known_for_titles"),
    "professions": ("nconst", "primary_profession", "primary_profession"),
    "characters": ("tconst", "characters", """translate(characters, '"[]', '')"""),
    "movie_cast": ("title", "cast_names", "cast_names"),
    "movie_directors": ("title", "director", "director"),
    "movie_genres": ("title", "genre", "lower(genre)"),
}
_LAYER_CTES += "".join(
    f""",
    split_{name} AS (
        SELECT * REPLACE (unnest(coalesce(string_split({list_expr}, ','), [NULL])) AS {item_col})
        FROM refined_{name})"""
    for name, (_, item_col, list_expr) in _LIST_SPLITS.items()
)
_REFINED = (
    "titles",
    "people",
    "credits",
    "movies",
    "actors",
    "actresses",
    *_LIST_SPLITS,
)

STORED_TABLE_CTES = f"""
    WITH staging_title_basics AS (FROM title_basics),
    staging_title_crew AS (FROM title_basics),
    staging_title_akas AS (FROM title_akas),
    staging_title_ratings AS (FROM title_ratings),
    staging_title_principals AS (FROM title_principals),
    staging_name_basics AS (FROM name_basics),
    staging_movies AS (FROM regional_cinema WHERE sheet = 'movies'),
    staging_actors AS (FROM regional_cinema WHERE sheet = 'actors'),
    staging_actresses AS (FROM regional_cinema WHERE sheet = 'actresses'),
    {_LAYER_CTES}
"""

REFINED_TITLES = STORED_TABLE_CTES + "SELECT * FROM refined_titles"
REFINED_TABLE_STATS = STORED_TABLE_CTES + union_all(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {NULL_CELLS} FROM refined_{name}"
    for name in _REFINED
)
DISTINCT_REFINED_ROWS = STORED_TABLE_CTES + union_all(
    f"""
    SELECT '{name}' AS table_name, sum(copies)::BIGINT AS row_count, count(*) AS distinct_ids,
           max(copies) AS most_copies
    FROM (SELECT *, count(*) AS copies FROM refined_{name} GROUP BY ALL) HAVING count(*) > 0"""
    for name in _REFINED
)

SPLIT_GENRES = STORED_TABLE_CTES + "SELECT * FROM split_genres"
SPLIT_DIRECTORS = STORED_TABLE_CTES + "SELECT * FROM split_directors"
SPLIT_WRITERS = STORED_TABLE_CTES + "SELECT * FROM split_writers"
SPLIT_KNOWN_FOR = STORED_TABLE_CTES + "SELECT * FROM split_known_for"
SPLIT_PROFESSIONS = STORED_TABLE_CTES + "SELECT * FROM split_professions"
SPLIT_CHARACTERS = STORED_TABLE_CTES + "SELECT * FROM split_characters"
SPLIT_MOVIE_CAST = STORED_TABLE_CTES + "SELECT * FROM split_movie_cast"
SPLIT_MOVIE_DIRECTORS = STORED_TABLE_CTES + "SELECT * FROM split_movie_directors"
SPLIT_MOVIE_GENRES = STORED_TABLE_CTES + "SELECT * FROM split_movie_genres"

# DuckDB's JSON parser accepts a trailing comma in an array, which is not valid JSON.
PARSED_CHARACTERS = r"""
    WITH lists AS (
        SELECT *, if(json_valid(characters) AND NOT regexp_matches(characters, ',\s*\]\s*$'),
                     characters, 'null') AS list
        FROM title_principals),
    decided AS (
        SELECT *,
               CASE WHEN characters IS NULL THEN 'missing'
                    WHEN json_type(list) <> 'ARRAY' THEN 'invalid'
                    WHEN json_array_length(list) = 0 THEN 'empty'
                    WHEN list_distinct(json_type(list, '$[*]')) = ['VARCHAR'] THEN 'ok'
                    ELSE 'invalid' END AS status,
               if(status = 'ok', json_extract_string(list, '$[*]'), [NULL]) AS names
        FROM lists)
    SELECT tconst, ordering, nconst, if(status = 'ok', place, NULL)::INT AS position,
           character_name, status
    FROM (SELECT *, unnest(names) AS character_name, generate_subscripts(names, 1) AS place
          FROM decided)"""

# Audits

KEY_MULTIPLICITY = STORED_TABLE_CTES + union_all(
    f"""SELECT '{name}' AS table_name, {key_col} AS key_value, count(*) AS row_count
        FROM split_{name} GROUP BY {key_col}"""
    for name, (key_col, _, _) in _LIST_SPLITS.items()
)
DUPLICATE_ROWS = STORED_TABLE_CTES + union_all(
    f"""
    SELECT '{name}' AS table_name, {key_col} AS key_value,
           {"nconst" if name == "characters" else "NULL::VARCHAR"} AS credited_nconst,
           {item_col} AS item, count(*) AS copies
    FROM split_{name} GROUP BY ALL HAVING copies > 1"""
    for name, (key_col, item_col, _) in _LIST_SPLITS.items()
)
_CHILD_COLUMNS_BY_PARENT = {
    "tconst FROM refined_titles": """genres.tconst directors.tconst writers.tconst characters.tconst
        known_for.known_for_titles""",
    "nconst FROM refined_people": """characters.nconst known_for.nconst professions.nconst
        directors.directors writers.writers""",
    "title FROM refined_movies": "movie_cast.title movie_directors.title movie_genres.title",
}
PARENT_MATCHES = STORED_TABLE_CTES + union_all(
    f"""
    SELECT '{table}' AS child_table, '{column}' AS child_column, count(*) AS child_rows,
           count(*) - count(value) AS null_rows, count(*) FILTER (found) AS matched_rows,
           count(value) - count(*) FILTER (found) AS orphan_rows
    FROM (SELECT {column} AS value, {column} IN (SELECT {parent}) AS found FROM split_{table})"""
    for parent, children in _CHILD_COLUMNS_BY_PARENT.items()
    for table, column in (child.split(".") for child in children.split())
)
CHARACTERS_WITH_PEOPLE = f"""{STORED_TABLE_CTES}
    SELECT primary_name, nconst, characters FROM split_characters JOIN name_basics USING (nconst)"""
ITEMS_WITH_TITLES = STORED_TABLE_CTES + union_all(
    f"""SELECT '{name}' AS table_name, tconst, primary_title, s.{name} AS item
        FROM split_{name} s JOIN title_basics USING (tconst)"""
    for name in ("genres", "directors", "writers", "characters")
)

# Insights

_VIEWS = {
    "view_above_average_titles": """
        SELECT tconst, primary_title, average_rating FROM refined_titles
        QUALIFY round(average_rating - favg(average_rating) OVER (), 11) > 0""",
    "view_region_votes": """
        SELECT region_code, sum(num_votes)::BIGINT AS total_votes FROM refined_titles
        GROUP BY ALL HAVING total_votes > 1000000""",
    "view_actor_professions": """
        SELECT DISTINCT performer_name, primary_profession
        FROM split_professions JOIN refined_people USING (nconst)
        JOIN refined_actors ON performer_name = primary_name
        WHERE length(primary_profession) > 0""",
    "view_top_genres": """
        SELECT genres AS genre, count(*) AS genre_count FROM split_genres WHERE genres IS NOT NULL
        GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10""",
    "view_top_regional_genres": """
        SELECT genre, count(*) AS genre_count FROM split_movie_genres WHERE genre <> 'unknown'
        GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10""",
    "view_height_popularity": """
        SELECT primary_name, height_cm, count(known_for_titles) AS number_movies
        FROM refined_actors JOIN refined_people ON primary_name = performer_name
        JOIN split_known_for USING (nconst)
        GROUP BY ALL""",
}
ABOVE_AVERAGE_TITLES = STORED_TABLE_CTES + _VIEWS["view_above_average_titles"]
REGION_VOTES = STORED_TABLE_CTES + _VIEWS["view_region_votes"]
ACTOR_PROFESSIONS = STORED_TABLE_CTES + _VIEWS["view_actor_professions"]
TOP_GENRES = STORED_TABLE_CTES + _VIEWS["view_top_genres"]
TOP_REGIONAL_GENRES = STORED_TABLE_CTES + _VIEWS["view_top_regional_genres"]
HEIGHT_POPULARITY = STORED_TABLE_CTES + _VIEWS["view_height_popularity"]

HEIGHT_POPULARITY_FIT = f"""
    SELECT count(*) AS points,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
    FROM ({HEIGHT_POPULARITY}) points(name, x, y) WHERE x IS NOT NULL"""

_STAGING_CTES = ", ".join(
    f"staging_{feed} AS {loaded_rows(feed)}" for feed in _FILM_FEEDS
)
_WAREHOUSE_CONTENTS = [
    *(("staging", feed, f"staging_{feed}") for feed in _FILM_FEEDS),
    *(("refined", name, f"refined_{name}") for name in _REFINED),
    ("refined", "episodes", "staging_title_episode"),
    *(("split", name, f"split_{name}") for name in _LIST_SPLITS),
    *(("insights", name, f"({query})") for name, query in _VIEWS.items()),
]
WAREHOUSE_TABLE_STATS = f"WITH {_STAGING_CTES}, {_LAYER_CTES}\n" + union_all(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {relation}"
    for layer, name, relation in _WAREHOUSE_CONTENTS
)


def _upsert_feed_sql(feed: str) -> str:
    """Build a CTE that upserts a feed's latest delivered row per key into its stored rows."""
    first_col, second_col, *_ = columns = list(get_feed_column_types(feed))
    merge_key = f"{first_col}, ordering" if second_col == "ordering" else first_col
    stored_table = "title_basics" if feed == "title_crew" else feed
    return f"""staging_{feed} AS (
        WITH latest AS (
            SELECT * EXCLUDE (line_id) FROM {loaded_rows(feed)}
            WHERE COLUMNS({merge_key.split(", ")}) IS NOT NULL
            QUALIFY line_id = max(line_id) OVER (PARTITION BY {merge_key}))
        SELECT {", ".join(columns)} FROM {stored_table} ANTI JOIN latest USING ({merge_key})
        UNION ALL FROM latest)"""


_REFRESHED = [
    (layer, name, relation)
    for layer, name, relation in _WAREHOUSE_CONTENTS
    if layer != "staging" and name != "episodes"
]
_ROWS_AS_TEXT = union_all(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, to_json(t)::VARCHAR AS row FROM {relation} t"
    for layer, name, relation in _REFRESHED
)
_MERGED_TABLE_CTES = f"""
    WITH {", ".join(_upsert_feed_sql(feed) for feed in TAB_FEEDS if feed != "title_episode")},
    staging_movies AS (FROM regional_cinema WHERE sheet = 'movies'),
    staging_actors AS (FROM regional_cinema WHERE sheet = 'actors'),
    staging_actresses AS (FROM regional_cinema WHERE sheet = 'actresses'),
    {_LAYER_CTES}
"""
WAREHOUSE_CHANGES = f"""
    SELECT layer, table_name, coalesce(sum(old), 0)::BIGINT AS rows_before,
           sum(greatest(old - new, 0))::BIGINT AS rows_removed,
           sum(greatest(new - old, 0))::BIGINT AS rows_added,
           coalesce(sum(new), 0)::BIGINT AS rows_after
    FROM (VALUES {", ".join(str(entry[:2]) for entry in _REFRESHED)}) names(layer, table_name)
    LEFT JOIN (
        SELECT layer, table_name, row, count(*) FILTER (NOT is_new) AS old,
               count(*) FILTER (is_new) AS new
        FROM (SELECT *, false AS is_new FROM ({STORED_TABLE_CTES} {_ROWS_AS_TEXT})
              UNION ALL
              SELECT *, true FROM ({_MERGED_TABLE_CTES} {_ROWS_AS_TEXT}))
        GROUP BY ALL) USING (layer, table_name)
    GROUP BY ALL"""

# Catalog queries

TOP_RATED_TITLES = top_n_sql(
    """SELECT tconst, primary_title, average_rating
       FROM title_ratings JOIN title_basics USING (tconst)""",
    "average_rating DESC NULLS LAST, tconst",
    10,
)
FIRST_CREDITS_BY_NAME = top_n_sql(
    "SELECT primary_name, category FROM name_basics JOIN title_principals USING (nconst)",
    "primary_name NULLS FIRST, category NULLS FIRST",
    10,
)
FIRST_PLAIN_ACTORS = top_n_sql(
    """SELECT nconst, primary_name, primary_profession FROM name_basics
       WHERE primary_profession = 'actor'""",
    "primary_name NULLS FIRST, nconst",
    5,
)
TITLES_OF_YEAR = """
    SELECT DISTINCT start_year, primary_title FROM title_basics WHERE start_year = 2018"""
EARLY_DEATH_YEARS = top_n_sql(
    "SELECT nconst, primary_name, death_year FROM name_basics WHERE death_year < '0100'",
    "death_year, nconst",
    10,
)
NAMES_WITHOUT_PLAIN_ACTOR = """
    SELECT nconst, primary_name FROM name_basics WHERE primary_name NOT IN (
        SELECT primary_name FROM name_basics WHERE primary_profession = 'actor')"""
NUMBERED_TITLE_RANGE = """
    SELECT row_number() OVER (ORDER BY start_year, primary_title NULLS FIRST, tconst) AS position,
           tconst, start_year, primary_title
    FROM title_basics WHERE start_year BETWEEN 1950 AND 2010"""
