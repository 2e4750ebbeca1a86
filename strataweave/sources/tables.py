"""Schemas and readers for source tables stored at `<data_dir>/<name>.parquet` (file or folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "title_basics": """
        tconst string, title_type string, primary_title string, original_title string,
        is_adult bigint, start_year bigint, end_year bigint, runtime_minutes string,
        genres string, directors string, writers string""",
    "title_akas": """
        title_id string, ordering bigint, title string, region_code string, language_code string,
        aka_types string, aka_attributes string, is_original_title bigint""",
    "title_ratings": "tconst string, average_rating double, num_votes bigint",
    "title_principals": """
        tconst string, ordering bigint, nconst string, category string, job string,
        characters string""",
    "name_basics": """
        nconst string, primary_name string, birth_year string, death_year string,
        primary_profession string, known_for_titles string""",
    "regional_cinema": """
        sheet string, performer_name string, height_cm bigint, debut_role string,
        release_year bigint, title string, director string, cast_names string, genre string,
        release_month string, release_date string, top_gross double""",
    "apps": """
        id string, url string, title string, developer string, developer_link string, icon string,
        rating double, reviews_count bigint""",
    "app_details": """
        row_no bigint, sheet string, app_id string, category_id string, plan_id string,
        title string, description string, price double, feature string""",
    "app_reviews": "row_no bigint, app_id string, author string, rating bigint, posted_at date",
    "food_products": """
        product_id string, code string, product_name string, creator string, brands string,
        categories string, category_tags array<string>, packaging string,
        manufacturing_places string, stores string, last_modified_t bigint""",
    "listings": """
        listing_id string, listing_name string, property_type string, price double,
        availability_365 bigint, bedrooms bigint, host_id string, host_location string,
        neighborhood_id string, neighborhood_name string, amenities array<string>,
        reviews array<struct<review_id: string, user_id: string, user_name: string>>""",
    "dump_lines": "line_id bigint, feed string, file_name string, line_no bigint, line string",
}

# These two tables each union several source files. The `sheet` column identifies a row's source.
SHEETS = {
    "regional_cinema": {
        "movies": """
            release_year bigint, title string, director string, cast_names string, genre string,
            release_month string, release_date string, top_gross double""",
        "actors": "performer_name string, height_cm bigint",
        "actresses": "performer_name string, height_cm bigint, debut_role string",
    },
    "app_details": {
        "categories": "row_no bigint, category_id string, title string",
        "apps_categories": "row_no bigint, app_id string, category_id string",
        "key_benefits": "row_no bigint, app_id string, title string, description string",
        "pricing_plans": "row_no bigint, plan_id string, app_id string, title string, price double",
        "pricing_plan_features": "row_no bigint, app_id string, plan_id string, feature string",
    },
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(",") if column)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def _find_table_for_sheet(sheet: str) -> str:
    (table,) = (name for name, sheets in SHEETS.items() if sheet in sheets)
    return table


def select_sheet(df: DataFrame, sheet: str) -> DataFrame:
    """Filter a multi-sheet table to one sheet and select that sheet's columns."""
    columns = parse_column_types(SHEETS[_find_table_for_sheet(sheet)][sheet])
    return df.filter(F.col("sheet") == sheet).select(*columns)


def read_sheet(spark: SparkSession, data_dir: str, sheet: str) -> DataFrame:
    """Read one sheet from the multi-sheet table that contains it."""
    return select_sheet(
        read_table(spark, data_dir, _find_table_for_sheet(sheet)), sheet
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a stream that picks up new files as they arrive."""
    # The file stream source needs a directory or glob. Braces form a glob that also matches a file.
    path_glob = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)
