"""Reports that each run one corpus operator on a full table with its production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.llm.columns import null_to_empty, total
from strataweave.llm.execution import salted_lookup
from strataweave.llm.jaccard import find_jaccard_components
from strataweave.llm.license_rules import SIGNATURES, Signature
from strataweave.llm.licenses import scan_licenses
from strataweave.llm.mixing import MixConfig, plan_mix
from strataweave.llm.neighbours import PermutationIndex
from strataweave.llm.packing import pack_documents
from strataweave.llm.quality import assess_quality
from strataweave.llm.repeats import mark_repeats, remove_spans
from strataweave.llm.shingles import SimilarityConfig
from strataweave.llm.tokens import Vocabulary
from strataweave.llm.toxicity import score_toxicity, train_toxicity
from strataweave.llm.urls import UrlRule, classify_urls, url_path
from strataweave.sources.tables import read_table

TRAINING_MIX = MixConfig(budget=1.5, passes=2)

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# The license report lists every occurrence of these phrases, even where other signatures match.
BASE_PHRASES = (
    Signature("mit", "license", "under the mit license", pinned=True),
    Signature("apache-2", "apache", "apache license version 2", pinned=True),
    Signature("cc-by-nc", "cc", "cc by nc", pinned=True),
)


def cycled_weight(source: Column, place: Column) -> Column:
    """Assign the repeating weights 3, 1, 2 to sources in name order."""
    return F.lit([3, 1, 2])[place % 3]


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase word BPE vocabulary from `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(Path(directory, "word_bpe_49k.json"), wordwise=True)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to packed pieces so that readers can verify `ids`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at a 90% Jaccard threshold over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_jaccard_components(docs, SimilarityConfig(words=3, percent=90))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose quality rules; `base_failed` flags short or repetitive documents."""
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = F.array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = train_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(
        pack_documents(docs, load_word_vocabulary(tokenizer_dir))
    ).drop("ids")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return PermutationIndex.build(embeddings).search(queries, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and report byte counts per document."""
    marked = mark_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    span_lengths = F.transform(
        "repeated_spans", lambda span: span["end"] - span["start"]
    )
    deduplicated_bytes = remove_spans("text", "repeated_spans", whole_characters=False)
    return marked.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        total(span_lengths).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2(deduplicated_bytes, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus and report the number of words sampled per document."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cycled_weight, TRAINING_MIX
    )
    grouped = plan.groupBy(
        "doc_id", "lot", "twin", "size", "source_size", "target", "source"
    )
    word_counts = grouped.agg((F.col("size") * F.count("shard")).alias("taken"))
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's rate of bad pages.

    The last number in a page's path is its document id. A page is bad if that document is labelled
    toxic or low quality, and has no outcome if the document is unlabelled.
    """
    pages = read_table(spark, data_dir, "pages")
    is_bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    doc_id = F.regexp_extract(url_path("url"), r"(?<!\d)(\d++)\D*+$", 1).try_cast(
        "long"
    )
    keyed_pages = pages.select("url", doc_id.alias("doc_id"), "page_id").dropna(
        subset="doc_id"
    )
    outcomes = salted_lookup(keyed_pages, labels, "doc_id", F.col("page_id"))
    return classify_urls(pages, outcomes, URL_RULES)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of base phrase matches."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), BASE_PHRASES + SIGNATURES
    )
    base_detections = F.filter("detections", lambda detection: detection["pinned"])
    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


REPORTS = (
    near_duplicate_groups,
    quality_report,
    toxicity_scores,
    packed_pieces,
    nearest_embeddings,
    repeated_passages,
    source_mix,
    url_verdicts,
    license_report,
)
