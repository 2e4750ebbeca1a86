"""Nine jobs that explode a refined list column into a table with one item per row.

Each job incrementally appends rows from unprocessed source files. Rows from rewritten files are
replaced and rows from removed files are deleted, so reruns are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strataweave.operators.census import Tables, count_rows
from strataweave.operators.normalize import ListSplit, explode_json_list
from strataweave.plans.films.refine import (
    PROJECTIONS,
    select_feed_rows,
    refine,
    refine_stored,
    get_stored_table_name,
)
from strataweave.session import run_concurrently
from strataweave.sinks.increments import append_new_files
from strataweave.sinks.layers import Warehouse
from strataweave.sinks.logs import log_tables
from strataweave.sources.tables import SCHEMAS, read_table, table_path

SPLITS = {
    "genres": ListSplit(["tconst"], "genres", lower=True),
    "directors": ListSplit(["tconst"], "directors"),
    "writers": ListSplit(["tconst"], "writers"),
    "known_for": ListSplit(["nconst"], "known_for_titles"),
    "professions": ListSplit(["nconst"], "primary_profession"),
    "characters": ListSplit(["tconst", "nconst"], "characters", strip='"[]'),
    "movie_cast": ListSplit(["title"], "cast_names"),
    "movie_directors": ListSplit(["title"], "director"),
    "movie_genres": ListSplit(["title"], "genre", lower=True),
}


def split_lists(refined_tables: Tables) -> dict[str, DataFrame]:
    """Explode each refined table that has a list column and apply its declared schema."""
    return {
        name: split.apply(refined_tables[name]).to(split.text_schema)
        for name, split in SPLITS.items()
        if name in refined_tables
    }


def count_list_items(refined_tables: Tables) -> dict[str, DataFrame]:
    """Return each list's key columns and its exploded row count as `copies`."""
    return {
        name: refined_tables[name].select(
            *split.keys, split.row_count().alias("copies")
        )
        for name, split in SPLITS.items()
    }


def append_split(
    warehouse: Warehouse, data_dir: str, name: str, log_rows: bool = True
) -> DataFrame:
    """Explode unprocessed source files, append the rows to the table and optionally log them."""
    layer, (feed, _) = warehouse.layer("split"), PROJECTIONS[name]
    source_table = get_stored_table_name(feed)

    def split_files(paths: Sequence[str]) -> DataFrame:
        source_df = warehouse.spark.read.schema(SCHEMAS[source_table]).parquet(*paths)
        return split_lists(refine({feed: select_feed_rows(source_df, feed)}, [name]))[
            name
        ]

    with layer.draft() as draft:
        appended_df = append_new_files(
            draft, name, table_path(data_dir, source_table), split_files
        )
        if log_rows and appended_df is not None:
            draft.report["log"] = log_tables(layer, {name: appended_df})
    return layer.table(name)


def split_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per title and lower-case genre."""
    return append_split(Warehouse(spark, output_dir), data_dir, "genres")


def split_directors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per title and director id."""
    return append_split(Warehouse(spark, output_dir), data_dir, "directors")


def split_writers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per title and writer id."""
    return append_split(Warehouse(spark, output_dir), data_dir, "writers")


def split_known_for(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per person and known-for title."""
    return append_split(Warehouse(spark, output_dir), data_dir, "known_for")


def split_professions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per person and profession."""
    return append_split(Warehouse(spark, output_dir), data_dir, "professions")


def split_characters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per credit and character, splitting the bracketed list on every comma."""
    return append_split(Warehouse(spark, output_dir), data_dir, "characters")


def split_movie_cast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per regional movie and cast name."""
    return append_split(Warehouse(spark, output_dir), data_dir, "movie_cast")


def split_movie_directors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per regional movie and director name."""
    return append_split(Warehouse(spark, output_dir), data_dir, "movie_directors")


def split_movie_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per regional movie and genre, lowercased to match the catalog genres."""
    return append_split(Warehouse(spark, output_dir), data_dir, "movie_genres")


def trial_run_on_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sample_rows: int = 250,
    cast_sample_rows: int = 50,
) -> DataFrame:
    """Run all nine splits on small samples and write the results to a separate trial layer."""
    sources = refine_stored(spark, data_dir, list(SPLITS))
    layer = Warehouse(spark, output_dir).layer("trial")
    with layer.draft() as draft:

        def sample_table(name: str) -> DataFrame:
            # limit() is non-deterministic, so materialize the sample to evaluate it only once.
            sample_size = cast_sample_rows if name == "movie_cast" else sample_rows
            return draft.scratch.materialize(sources[name].limit(sample_size))

        samples = run_concurrently(spark, sample_table, list(sources))
        split_tables = draft.replace(split_lists(samples))
        draft.report["log"] = log_tables(layer, split_tables)
        counts_df = count_rows(sampled_rows=samples, split_rows=split_tables)
        return draft.replace({"row_counts": counts_df})["row_counts"]


def parse_character_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and explode the character lists as JSON, preserving commas and quotes in names."""
    credits_df = read_table(spark, data_dir, "title_principals")
    keys = ["tconst", "ordering", "nconst"]
    return explode_json_list(credits_df, keys, "characters", "character_name")
