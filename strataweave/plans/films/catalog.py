"""Queries over the titles and people in the stored catalog. Strings sort by code point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.joins import not_in
from strataweave.operators.ranking import top_k, top_k_of_copies
from strataweave.operators.sequences import number_in_order
from strataweave.operators.sieve import KeySieve
from strataweave.session import create_local_df
from strataweave.sinks.layers import Warehouse
from strataweave.sinks.scratch import Scratch
from strataweave.sources.tables import read_table

# Headroom for candidates without credits. Affects shuffle size only, never the result.
EXTRA_CANDIDATE_PEOPLE = 1_000


def top_rated_titles(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top `limit` titles by average rating."""
    titles = read_table(spark, data_dir, "title_basics").select(
        "tconst", "primary_title"
    )
    ratings = read_table(spark, data_dir, "title_ratings").select(
        "tconst", "average_rating"
    )
    sort_keys = [F.desc_nulls_last("average_rating"), "tconst"]
    return top_k(titles.join(ratings, "tconst"), sort_keys, limit)


def _get_first_people_by_name(people: DataFrame, count: int) -> DataFrame:
    """Return the first `count` people by name, plus ties and everyone with a null name.

    All remaining people sort after these rows.
    """
    name = F.col("primary_name")
    cutoff_name = (
        people.filter(name.isNotNull()).orderBy(name).limit(count).agg(F.max(name))
    )
    return people.filter(name.isNull() | (name <= cutoff_name.scalar())).select(
        "nconst", name
    )


def _get_first_credits(credits: DataFrame, people: DataFrame, limit: int) -> DataFrame:
    credit_counts = credits.groupBy("nconst", "category").count()
    with_names = credit_counts.join(people, "nconst").select(
        "primary_name", "category", "count"
    )
    return top_k_of_copies(with_names, "count", ["primary_name", "category"], limit)


def first_credits_by_name(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the first `limit` credits ordered by person name, then category.

    If the people who sort first have at least `limit` credits, no one else can appear in the
    result, so only their credits are shuffled. Otherwise, fall back to ranking all credits.
    """
    credits = read_table(spark, data_dir, "title_principals")
    people = read_table(spark, data_dir, "name_basics")
    with Scratch(spark) as scratch:
        candidates = scratch.materialize(
            _get_first_people_by_name(people, limit + EXTRA_CANDIDATE_PEOPLE)
        )
        key_filter = KeySieve.of(candidates.select("nconst"), scratch)
        top_credits = _get_first_credits(
            key_filter.caught(credits, ["nconst"]), candidates, limit
        )
        if len(rows := top_credits.collect()) == limit:
            return create_local_df(spark, rows, top_credits.schema)
    return _get_first_credits(credits, people, limit)


def first_people_of_profession(
    spark: SparkSession, data_dir: str, *, profession: str = "actor", limit: int = 5
) -> DataFrame:
    """Return the first `limit` people by name whose entire profession list equals `profession`."""
    people = read_table(spark, data_dir, "name_basics")
    filtered = people.filter(F.col("primary_profession") == profession)
    projected = filtered.select("nconst", "primary_name", "primary_profession")
    return top_k(projected, ["primary_name", "nconst"], limit)


def titles_of_year(
    spark: SparkSession, data_dir: str, *, year: int = 2018
) -> DataFrame:
    """Return the distinct primary titles with the given start year."""
    titles = read_table(spark, data_dir, "title_basics").filter(
        F.col("start_year") == year
    )
    return titles.select("start_year", "primary_title").distinct()


def early_death_years(
    spark: SparkSession, data_dir: str, *, before: str = "0100", limit: int = 10
) -> DataFrame:
    """Return the first `limit` people whose death year sorts lexicographically below `before`."""
    people = read_table(spark, data_dir, "name_basics").filter(
        F.col("death_year") < before
    )
    projected = people.select("nconst", "primary_name", "death_year")
    return top_k(projected, ["death_year", "nconst"], limit)


def names_without_plain_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose name does not match that of anyone whose only profession is actor.

    Follows SQL NOT IN semantics: if any such actor has a null name, the result is empty.
    """
    people = read_table(spark, data_dir, "name_basics")
    actor_only_people = people.filter(F.col("primary_profession") == "actor")
    return not_in(
        people.select("nconst", "primary_name"), actor_only_people, "primary_name"
    )


def sorted_range_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = 1950,
    last_year: int = 2010,
) -> DataFrame:
    """Export titles in a year range with row numbers, globally sorted in file name order."""
    titles = read_table(spark, data_dir, "title_basics")
    in_range = titles.filter(F.col("start_year").between(first_year, last_year))
    numbered = number_in_order(
        in_range.select("tconst", "start_year", "primary_title"),
        ["start_year", "primary_title", "tconst"],
    )
    with Warehouse(spark, output_dir).layer("exports").draft() as draft:
        return draft.replace({"titles_by_year": numbered})["titles_by_year"]
