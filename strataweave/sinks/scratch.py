"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from strataweave.session import is_local
from strataweave.sinks.files import FileSystem, generate_unique_name

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may omit the setting; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="strataweave-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def freeze(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitions and the row order within each."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame backed by those files."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to files that are not cleaned up. Use `Scratch` for intermediate results."""
    return materialize_to_parquet(
        df, f"{get_checkpoint_dir(df.sparkSession)}/rows_{generate_unique_name()}"
    )


class Scratch:
    """Temporary storage for intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        checkpoint_dir = get_checkpoint_dir(spark)
        self._files = FileSystem(spark, checkpoint_dir)
        self._folder = self._files.new_folder(f"{checkpoint_dir}/scratch_")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.discard(self._folder)

    def materialize(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df` to temporary Parquet, giving later plans accurate size statistics."""
        return materialize_to_parquet(
            df, f"{self._folder}/{generate_unique_name()}", partition_by
        )
