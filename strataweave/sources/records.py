"""Read CSV exports with multiline quoted fields.

Multiline CSV files are not splittable, so each is read by one task; large exports should be split
into many files. A malformed record fails the read because the next record boundary is unknown.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strataweave.operators.sequences import number_in_order
from strataweave.sinks.scratch import Scratch


def read_csv_records(
    spark: SparkSession, path_glob: str, schema: StructType, line_sep: str | None = None
) -> DataFrame:
    """Read the CSV files matching `path_glob`, each of which must have a header.

    Fields map to the schema by position, and empty fields are read as null. If `line_sep` is
    omitted, line endings are auto-detected and normalized to LF, including inside quoted fields.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST"}
    return spark.read.csv(path_glob, schema, lineSep=line_sep, **options)


def with_file_order_position(df: DataFrame) -> DataFrame:
    """Prepend a 1-based `position` column, ordered by file path and then by record order.

    `df` must come directly from a file read.
    """
    order_columns = {
        "_file": F.col("_metadata.file_path"),
        "_record": F.monotonically_increasing_id(),
    }
    with Scratch(df.sparkSession) as scratch:
        materialized_df = scratch.materialize(df.withColumns(order_columns))
        return number_in_order(materialized_df, list(order_columns)).drop(
            *order_columns
        )
