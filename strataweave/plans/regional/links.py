"""Queries that join regional cinema data to the film catalog on exact names and titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.census import union_with_label
from strataweave.operators.joins import inner_join, lookup_join, semi_join
from strataweave.operators.ranking import top_k_of_copies
from strataweave.plans.films.splits import SPLITS
from strataweave.sources.tables import read_sheet, read_table


def link_catalogs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regional actors and movies that the catalog lists as exactly 'actor' or 'movie'."""
    people = read_table(spark, data_dir, "name_basics").filter(
        "primary_profession = 'actor'"
    )
    titles = read_table(spark, data_dir, "title_basics").filter("title_type = 'movie'")
    catalog_names = {
        "actor": people.select("primary_name"),
        "movie": titles.select("primary_title"),
    }
    regional_names = {
        "actor": read_sheet(spark, data_dir, "actors").select("performer_name"),
        "movie": read_sheet(spark, data_dir, "movies").select("title"),
    }
    regional, catalog = (
        union_with_label(
            {kind: names.toDF("name") for kind, names in source.items()}, "kind"
        ).distinct()
        for source in (regional_names, catalog_names)
    )
    return regional.join(catalog, ["kind", "name"])


def shared_genre_movies(
    spark: SparkSession, data_dir: str, *, genre: str = "war"
) -> DataFrame:
    """List regional movies in the given lowercase genre, if that genre exists in the catalog."""
    titles = read_table(spark, data_dir, "title_basics")
    in_catalog = not titles.filter(
        F.array_contains(SPLITS["genres"].items(), genre)
    ).isEmpty()
    has_genre = F.array_contains(SPLITS["movie_genres"].items(), genre)
    movies = read_sheet(spark, data_dir, "movies").filter(has_genre & in_catalog)
    genre_columns = {"genre": F.lit(genre), "catalog_genre": F.lit(genre)}
    return movies.select("title").distinct().withColumns(genre_columns)


def director_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog ratings of every regional director's movies, joined on title."""
    credits = SPLITS["movie_directors"].apply(read_sheet(spark, data_dir, "movies"))
    credits = credits.filter(F.isnotnull("director")).toDF("primary_title", "director")
    distinct_credits = credits.distinct()
    titles = read_table(spark, data_dir, "title_basics").select(
        "tconst", "primary_title"
    )
    ratings = (
        semi_join(titles, distinct_credits, "primary_title")
        .join(read_table(spark, data_dir, "title_ratings"), "tconst", "left")
        .select("primary_title", "average_rating")
        .distinct()
    )
    joined = lookup_join(distinct_credits, ratings, "primary_title", keys_like=credits)
    return joined.select("director", "primary_title", "average_rating")


def living_actresses(
    spark: SparkSession, data_dir: str, *, limit: int = 25
) -> DataFrame:
    """List the tallest regional actresses with a birth year and no death year in the catalog."""
    people = read_table(spark, data_dir, "name_basics")
    living = people.filter("birth_year IS NOT NULL AND death_year IS NULL")
    actresses = (
        read_sheet(spark, data_dir, "actresses")
        .groupBy(F.col("performer_name").alias("primary_name"), "height_cm")
        .agg(F.count("*").alias("copies"))
    )
    # Each matched (name, height) yields at least one row, so it is safe to limit before the join.
    order = [F.desc_nulls_last("height_cm"), "primary_name"]
    names = living.select("primary_name").distinct()
    tallest = actresses.join(names, "primary_name", "semi").orderBy(*order).limit(limit)
    joined = living.join(F.broadcast(tallest), "primary_name")
    candidates = joined.select("primary_name", "birth_year", "height_cm", "copies")
    return top_k_of_copies(candidates, "copies", [*order, "birth_year"], limit)


def regional_movie_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich regional movies with people and ratings from the catalog.

    Each movie is joined to every catalog title with a matching alternate title, and then to the
    people who are known for that title.
    """
    alternates = read_table(spark, data_dir, "title_akas").selectExpr(
        "title", "title_id AS tconst"
    )
    matched_titles = semi_join(
        alternates, read_sheet(spark, data_dir, "movies"), "title"
    ).distinct()
    ratings = read_table(spark, data_dir, "title_ratings").select(
        "tconst", "average_rating"
    )
    person_columns = ["nconst", "primary_name", "birth_year", "death_year"]
    known_for = read_table(spark, data_dir, "name_basics").select(
        *person_columns,
        F.explode(F.array_distinct(SPLITS["known_for"].items())).alias("tconst")
    )
    with_ratings = lookup_join(
        matched_titles, ratings, "tconst", "left", keys_like=alternates
    )
    people = inner_join(with_ratings, known_for, "tconst", left_like=alternates)
    return people.select("title", "tconst", *person_columns, "average_rating")
