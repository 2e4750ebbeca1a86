"""Queries that use only the regional cinema data. String comparisons are exact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.census import union_with_label
from strataweave.operators.joins import semi_join
from strataweave.operators.normalize import ListSplit
from strataweave.operators.ranking import rows_at_max, top_k, top_k_of_copies
from strataweave.sources.tables import read_sheet

UNKNOWN = "unknown"


def _read_heights(spark: SparkSession, data_dir: str, sheet: str) -> DataFrame:
    return read_sheet(spark, data_dir, sheet).select("performer_name", "height_cm")


def explode_movie_credits(movies: DataFrame) -> DataFrame:
    """Explode cast and director lists into one row per trimmed `person_name`, with its `role`."""

    def explode_names(column: str) -> DataFrame:
        names = ListSplit(["title", "release_year"], column, trim=True).apply(movies)
        return names.withColumnRenamed(column, "person_name")

    credits = union_with_label(
        {"cast": explode_names("cast_names"), "director": explode_names("director")},
        "role",
    )
    return credits.filter(~F.col("person_name").isin("", UNKNOWN))


def performer_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    height_cm: int = 180,
    initial: str = "D",
    limit: int = 5
) -> DataFrame:
    """Look up actors by exact height and actresses by name prefix, up to `limit` rows each."""
    actors = _read_heights(spark, data_dir, "actors").filter(
        F.col("height_cm") == height_cm
    )
    actresses = _read_heights(spark, data_dir, "actresses")
    actresses = actresses.filter(F.col("performer_name").startswith(initial))
    lookups = {
        "height": top_k(actors, ["performer_name"], limit),
        "prefix": top_k(actresses, ["height_cm", "performer_name"], limit),
    }
    return union_with_label(lookups, "lookup")


def tallest_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all actors tied for the maximum height."""
    return rows_at_max(_read_heights(spark, data_dir, "actors"), "height_cm")


def tallest_actor_directors(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """List the top movie-actor pairs by height, joined on the unsplit `director` string."""
    movie_counts = read_sheet(spark, data_dir, "movies").groupBy("director").count()
    actor_counts = (
        _read_heights(spark, data_dir, "actors")
        .groupBy("performer_name", "height_cm")
        .count()
    )
    joined = movie_counts.toDF("director", "movies").join(
        actor_counts.toDF("director", "height_cm", "actors"), "director"
    )
    pair_counts = joined.selectExpr("director", "height_cm", "movies * actors AS pairs")
    return top_k_of_copies(
        pair_counts, "pairs", [F.desc_nulls_last("height_cm"), "director"], limit
    )


def actresses_matching_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actresses with the same height as any actor who also directs."""
    directors = (
        read_sheet(spark, data_dir, "movies").select("director").toDF("performer_name")
    )
    actor_directors = semi_join(
        _read_heights(spark, data_dir, "actors"), directors, "performer_name"
    )
    return semi_join(
        _read_heights(spark, data_dir, "actresses"), actor_directors, "height_cm"
    )


def titles_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct titles for each unsplit `director` string."""
    movies = read_sheet(spark, data_dir, "movies").filter(F.isnotnull("director"))
    return movies.select("director", "title").distinct()


def movies_of_genre_list(
    spark: SparkSession, data_dir: str, *, genres: str = "crime,thriller"
) -> DataFrame:
    """List the distinct movies whose unsplit `genre` string equals `genres`."""
    movies = read_sheet(spark, data_dir, "movies").filter(F.col("genre") == genres)
    return movies.select("director", "title", "genre").distinct()


def performer_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acting and directing credit counts and the release year range for each name."""
    credits = explode_movie_credits(read_sheet(spark, data_dir, "movies")).distinct()
    return credits.groupBy("person_name").agg(
        F.count_if(F.col("role") == "cast").alias("acted_in"),
        F.count_if(F.col("role") == "director").alias("directed"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )
