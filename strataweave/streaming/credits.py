"""Stream raw film credit lines and explode them into one row per credited character."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.plans.films.feeds import TITLE_PRINCIPALS
from strataweave.plans.films.splits import SPLITS
from strataweave.sinks.layers import Warehouse
from strataweave.sources.delimited import bad_lines, validate_lines, parse_valid_rows
from strataweave.sources.deliveries import LINES_TABLE
from strataweave.sources.intake import QUARANTINE
from strataweave.sources.tables import stream_table
from strataweave.streaming.runner import FILES_PER_BATCH, run_available_now


def explode_credited_characters(lines_df: DataFrame) -> DataFrame:
    """Explode each valid credit line into one row per character, with a 1-based `position`."""
    exploded_characters = F.posexplode_outer(SPLITS["characters"].items()).alias(
        "index", "characters"
    )
    position = (F.zeroifnull("index") + 1).alias("position")
    return (
        parse_valid_rows(lines_df, TITLE_PRINCIPALS)
        .select("line_id", "tconst", "nconst", exploded_characters)
        .select("line_id", position, "tconst", "nconst", "characters")
    )


def stream_credit_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the characters from new credit lines and quarantine invalid lines.

    Both outputs use Spark's file sink, whose metadata log guarantees exactly-once output.
    """
    base_dir = f"{Warehouse(spark, output_dir).location}/credit_stream"
    lines_df = stream_table(spark, data_dir, LINES_TABLE, files_per_batch)
    outputs = {
        "characters": explode_credited_characters(lines_df),
        QUARANTINE: bad_lines(validate_lines(lines_df, [TITLE_PRINCIPALS])),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{base_dir}/{name}")
        for name, df in outputs.items()
    }
    run_available_now(base_dir, writers)
    return spark.read.schema(outputs["characters"].schema).parquet(
        f"{base_dir}/characters"
    )
