"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.llm.execution import repartition_small_input, staged_work
from strataweave.llm.jaccard import drop_near_duplicates
from strataweave.llm.mixing import mix_sources
from strataweave.llm.packing import pack_documents
from strataweave.llm.quality import filter_quality
from strataweave.llm.queries import (
    TRAINING_MIX,
    cycled_weight,
    with_checksums,
    load_word_vocabulary,
)
from strataweave.llm.repeats import remove_repeats
from strataweave.llm.shingles import SimilarityConfig
from strataweave.sinks.scratch import materialize
from strataweave.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail any quality rule."""
    return repartition_small_input(filter_quality(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that duplicate earlier text; recompute `n_chars`."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original ID."""
    return mix_sources(docs, cycled_weight, TRAINING_MIX).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and assign each chunk of token IDs a position in a 2,048-token sequence."""
    return with_checksums(pack_documents(docs, load_word_vocabulary()))


STAGES = [
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each output as Parquet to the shared directory.

    Intermediate outputs are deleted when the run ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with staged_work(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
