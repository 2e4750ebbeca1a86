"""Helpers for building small corpora to test the corpus operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.session import create_local_df

# Names the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    anchor block bytes cell component_id doc end found home key kept label labels lot n_words offset
    position rank row score serial shard size spans start target task variant whole a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One\ttwo",
    "a\xa0b \x00 É é 😀\u2028İ",
]
EDGE_CASE_TEXTS.append("x" * 5000)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words in which every fourth word is 'the'."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 9) for _ in range(num_words))
    random_words = (
        "".join(rng.choices("abcdefghijklmnopé", k=length)) for length in lengths
    )
    return " ".join(
        "the" if i % 4 == 0 else word for i, word in enumerate(random_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "doc_id long, text string")
    )


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
