"""Decompose the wide staged film tables into refined entity tables and (key, list) tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.typed_text import integer_or_null
from strataweave.operators.census import (
    Tables,
    null_cells,
    union_with_label,
    sum_columns,
    union_all,
)
from strataweave.operators.fingerprints import with_fingerprint
from strataweave.operators.integrity import IntegrityError
from strataweave.operators.joins import full_join
from strataweave.sinks.layers import Warehouse
from strataweave.sources.tables import SHEETS, read_table, select_sheet

TITLE_SOURCES = ("title_basics", "title_akas", "title_ratings")

# Every refined table except `titles` is a projection of a single staged table.
PROJECTIONS = {
    "genres": ("title_basics", ["tconst", "genres"]),
    "directors": ("title_crew", ["tconst", "directors"]),
    "writers": ("title_crew", ["tconst", "writers"]),
    "people": ("name_basics", ["nconst", "primary_name", "birth_year", "death_year"]),
    "known_for": ("name_basics", ["nconst", "known_for_titles"]),
    "professions": ("name_basics", ["nconst", "primary_profession"]),
    "credits": ("title_principals", ["tconst", "nconst", "category", "job"]),
    "characters": ("title_principals", ["tconst", "nconst", "characters"]),
    "movies": ("movies", ["title", "release_month", "release_date"]),
    "movie_cast": ("movies", ["title", "cast_names"]),
    "movie_directors": ("movies", ["title", "director"]),
    "movie_genres": ("movies", ["title", "genre"]),
    "actors": ("actors", ["performer_name", "height_cm"]),
    "actresses": ("actresses", ["performer_name", "height_cm", "debut_role"]),
}
REFINED_TABLES = ("titles", *PROJECTIONS)

# Maps a feed to its stored table when the two names differ.
_STORED_TABLE_BY_FEED = {"title_crew": "title_basics"}
_STORED_TABLE_BY_FEED |= dict.fromkeys(SHEETS["regional_cinema"], "regional_cinema")


def get_stored_table_name(feed: str) -> str:
    """Return the name of the stored table that contains a feed's rows."""
    return _STORED_TABLE_BY_FEED.get(feed, feed)


def select_feed_rows(stored: DataFrame, feed: str) -> DataFrame:
    """Select a feed's rows from its stored table."""
    return select_sheet(stored, feed) if feed in SHEETS["regional_cinema"] else stored


def read_stored_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read all stored rows for a feed."""
    return select_feed_rows(
        read_table(spark, data_dir, get_stored_table_name(feed)), feed
    )


def merge_titles(
    basics: DataFrame,
    alternates: DataFrame,
    ratings: DataFrame,
    unique_ids: bool = False,
) -> DataFrame:
    """Return one row per title and alternate title, joined with the title's rating.

    Alternate titles and ratings without a base title are kept as separate rows with null `tconst`.
    Set `unique_ids` if IDs are unique in both `basics` and `ratings`, as they are in stored tables.
    """
    has_base = F.lit(True).alias("has_base")
    titles = basics.select(
        F.col("tconst").alias("title_id"),
        has_base,
        *(
            "tconst",
            "title_type",
            "primary_title",
            "is_adult",
            "start_year",
            "end_year",
        ),
        integer_or_null(F.col("runtime_minutes")).alias("runtime_min"),
    )
    title_ratings = ratings.selectExpr(
        "tconst AS title_id", "average_rating", "num_votes"
    )
    alt_titles = alternates.select(
        "title_id", has_base, "region_code", "language_code", "title"
    )
    if unique_ids:
        # `tconst` duplicates the join key, so drop it before the shuffle and restore it afterwards.
        titles = titles.drop("tconst")
        alt_titles = alt_titles.drop("has_base")
        merged = full_join(
            titles, alt_titles, "title_id", unique_left=True, details=title_ratings
        )
        tconst = F.when(F.col("has_base"), F.col("title_id")).alias("tconst")
        return merged.select(tconst, "*").drop("title_id", "has_base")
    # Join ratings first, before alternate titles fan out the rows. Orphan ratings keep their IDs,
    # avoiding skew in the next shuffle, but have null `has_base`, so they match no alternate title.
    with_ratings = full_join(titles, title_ratings, "title_id")
    join_keys = ["title_id", "has_base"]
    left_inputs = union_all([titles, title_ratings])
    return full_join(with_ratings, alt_titles, join_keys, left_like=left_inputs).drop(
        *join_keys
    )


def malformed_runtimes(basics: DataFrame) -> DataFrame:
    """Return titles whose runtime is non-null but cannot be parsed as an integer."""
    runtime = F.col("runtime_minutes")
    is_malformed = runtime.isNotNull() & integer_or_null(runtime).isNull()
    return basics.filter(is_malformed).select("tconst", runtime)


def refine(
    staged: Tables,
    table_names: Sequence[str] = REFINED_TABLES,
    unique_ids: bool = False,
) -> dict[str, DataFrame]:
    """Build the requested refined tables from staged tables keyed by feed name."""

    def build_table(name: str) -> DataFrame:
        if name == "titles":
            return merge_titles(
                *(staged[source] for source in TITLE_SOURCES), unique_ids
            )
        source, columns = PROJECTIONS[name]
        return staged[source].select(*columns)

    return {name: build_table(name) for name in table_names}


def refine_stored(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = REFINED_TABLES
) -> dict[str, DataFrame]:
    """Build the requested refined tables from the stored catalog, reading only required inputs."""
    sources = {PROJECTIONS[name][0] for name in table_names if name in PROJECTIONS}
    sources.update(TITLE_SOURCES if "titles" in table_names else ())
    staged = {source: read_stored_feed(spark, data_dir, source) for source in sources}
    return refine(staged, table_names, unique_ids=True)


def refine_film_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fifteen refined tables and return the row and null cell counts of each."""
    with Warehouse(spark, output_dir).layer("refined").draft() as draft:
        written = draft.replace(refine_stored(spark, data_dir))
    return sum_columns(
        {
            name: df.select(
                F.lit(1).alias("row_count"), null_cells(df).alias("null_cells")
            )
            for name, df in written.items()
        }
    )


def refine_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the full outer join of titles, alternate titles and ratings as one table.

    Malformed runtimes are set to null and recorded in the `malformed_runtimes` table. With
    `strict`, a malformed runtime raises `IntegrityError` before anything is written.
    """
    basics, alternates, ratings = (
        read_table(spark, data_dir, name) for name in TITLE_SOURCES
    )
    malformed = malformed_runtimes(basics)
    if strict and (bad_row := malformed.first()):
        raise IntegrityError(
            f"{bad_row.tconst} has the runtime {bad_row.runtime_minutes!r}"
        )
    titles = merge_titles(basics, alternates, ratings, unique_ids=True)
    with Warehouse(spark, output_dir).layer("refined").draft() as draft:
        return draft.replace({"titles": titles, "malformed_runtimes": malformed})[
            "titles"
        ]


def fingerprint_refined_rows(
    spark: SparkSession, data_dir: str, *, table: str = "credits"
) -> DataFrame:
    """Add a 64-bit fingerprint to each row of a refined table by hashing the whole row as JSON."""
    return with_fingerprint(refine_stored(spark, data_dir, [table])[table])


def audit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether row fingerprints could be a unique key for each non-empty refined table."""
    fingerprints = {
        name: with_fingerprint(df).select("fingerprint")
        for name, df in refine_stored(spark, data_dir).items()
    }
    return (
        union_with_label(fingerprints)
        .groupBy("table_name", "fingerprint")
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_ids"),
            F.max("count").alias("most_copies"),
        )
    )
