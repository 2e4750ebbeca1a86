"""Run a corpus operator from the command line: `python -m strataweave.llm JOB INPUT [options]`.

Reports take a directory of stored tables. Steps take a single Parquet table, so the saved output of
one step can be the input of the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave import cli
from strataweave.llm.chat import format_chats
from strataweave.llm.jaccard import drop_near_duplicates
from strataweave.llm.mixing import MixConfig, mix_sources
from strataweave.llm.packing import PackingConfig, assemble_sequences, pack_documents
from strataweave.llm.quality import filter_quality
from strataweave.llm.queries import REPORTS
from strataweave.llm.repeats import RepeatSearchConfig, remove_repeats
from strataweave.llm.shingles import SimilarityConfig
from strataweave.llm.tokens import Vocabulary


def filter_documents(spark: SparkSession, documents: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return filter_quality(spark.read.parquet(documents))


def deduplicate_documents(
    spark: SparkSession,
    documents: str,
    words: int = SimilarityConfig.words,
    percent: int = SimilarityConfig.percent,
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(
        spark.read.parquet(documents), SimilarityConfig(words, percent)
    )


def deduplicate_passages(
    spark: SparkSession, documents: str, min_bytes: int = RepeatSearchConfig.min_bytes
) -> DataFrame:
    """Remove passages that duplicate earlier text."""
    return remove_repeats(spark.read.parquet(documents), RepeatSearchConfig(min_bytes))


def mix_documents(
    spark: SparkSession,
    documents: str,
    weights: Mapping[str, str],
    budget: float = MixConfig.budget,
    passes: int = MixConfig.passes,
    seed: int = MixConfig.seed,
) -> DataFrame:
    """Mix documents using weights given as SOURCE=WEIGHT. Sources with no weight are excluded."""

    def get_source_weight(source: Column, source_index: Column) -> Column:
        cases = (
            F.when(source == name, float(weight)) for name, weight in weights.items()
        )
        return F.coalesce(*cases)

    mixed = mix_sources(
        spark.read.parquet(documents),
        get_source_weight,
        MixConfig(budget, passes, seed=seed),
    )
    return mixed.select("doc.*")


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    capacity: int = PackingConfig.capacity,
    end_id: int = PackingConfig.end_id,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize the documents and pack them into padded training sequences."""
    vocabulary = Vocabulary.from_file(tokenizer_file)
    config = PackingConfig(capacity, end_id)
    chunks = pack_documents(spark.read.parquet(documents), vocabulary, config)
    return assemble_sequences(chunks, capacity, pad_id)


def format_chat_log(spark: SparkSession, log: str) -> DataFrame:
    """Convert a chat event log into training text with a loss mask."""
    return format_chats(spark.read.parquet(log))


STEPS = (
    filter_documents,
    deduplicate_documents,
    deduplicate_passages,
    mix_documents,
    pack_sequences,
    format_chat_log,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected step or report, and print or save the result."""
    cli.main(argv, cli.build_parser(STEPS + REPORTS, __package__))
