import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strataweave.llm.mixing import MixConfig, mix_sources, plan_mix
from strataweave.llm.queries import cycled_weight, source_mix
from strataweave.llm.quota_tree import sample_hypergeometric, split_quotas
from strataweave.session import create_local_df
from tests.llm.corpus import (
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def targets_by_redistribution(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(weights.pop(name) * budget_per_weight, 2 * sizes[name])
    return targets


def test_hypergeometric_samples_match_exact_distribution(spark):
    successes, population, draws = (F.lit(number).cast("long") for number in (7, 12, 8))
    grouped_samples = spark.range(20_000).groupBy(
        sample_hypergeometric(successes, population, draws, F.col("id"))
    )
    frequencies = {
        outcome: count / 20_000 for outcome, count in grouped_samples.count().collect()
    }
    expected = {
        n: math.comb(7, n) * math.comb(5, 8 - n) / math.comb(12, 8) for n in range(3, 8)
    }
    assert frequencies == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize(
    ("quotas", "shards"), [([700, 0, 1, 300], 37), ([10**9, 3 * 10**9], 2)]
)
def test_split_quotas_preserves_totals_and_balances_shards(spark, quotas, shards):
    quotas_df = create_local_df(
        spark, list(enumerate(quotas)), "source_no int, quota long"
    )
    allocated = [0] * len(quotas)
    shard_sizes = Counter()
    for shard, source, offset, count in sorted(
        split_quotas(quotas_df, sum(quotas), shards, 0).collect()
    ):
        assert offset == allocated[source]
        assert (
            abs(count - quotas[source] / shards)
            <= 5 * math.sqrt(quotas[source] / shards) + 1
        )
        allocated[source] += count
        shard_sizes[shard] += count
    assert allocated == quotas and len(shard_sizes) == shards
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_mix_upsamples_whole_rows_into_balanced_shards_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [
        (i, generate_text(i, i % 9), ["hot", "hot", "a", None][i % 4])
        for i in range(300)
    ]
    rows += [rows[6], rows[6], (None, "no id", "a"), (None, None, "empty")]
    docs = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    docs = docs.withColumn("tags", F.expr("map('a', 1)"))
    config = MixConfig(1.5, 2, 20, 16)
    mixed = mix_sources(docs, cycled_weight, config)
    assert mixed.select("doc.*").columns == docs.columns
    mixed = mixed.select(
        "shard", "position", "doc.doc_id", "doc.text", "doc.source"
    ).collect()
    plan_df = plan_mix(docs.repartition(3), cycled_weight, config).dropna(
        subset="shard"
    )
    assert_same_rows(plan_df.select("shard", "doc_id"), [row[:3:2] for row in mixed])
    assert Counter(row[2:] for row in mixed) <= Counter(rows * 2)

    shards = defaultdict(list)
    for row in mixed:
        shards[row.shard].append(row)
    word_counts = [
        sum(len(split_words(row.text)) for row in shard) for shard in shards.values()
    ]
    assert len(shards) > 4 and max(word_counts) < 1.3 * min(word_counts)
    for shard in shards.values():
        assert [row.position for row in shard] == list(range(1, len(shard) + 1))
        assert len({row.source for row in shard}) > 1


def test_budget_exceeding_available_data_exhausts_weighted_sources(spark):
    docs = create_local_df(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    plan_df = plan_mix(
        docs,
        lambda source, source_index: F.when(source == "x", 0.1),
        MixConfig(9.0, passes=3),
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "shard"), [(1, 6.0, 0), (2, 0.0, None)] * 3
    )


def test_report_samples_each_source_close_to_its_target(spark, corpus_dir):
    rows = stored(corpus_dir, "documents", "doc_id", "text", "source")
    report = source_mix(spark, corpus_dir).collect()
    sizes = Counter()
    assert_same_rows(
        [row[:2] for row in report],
        [(doc_id, len(split_words(t))) for doc_id, t, _ in rows],
    )
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for source, target in targets_by_redistribution(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert_same_rows(
            {row[2:4] for row in source_rows}, [(sizes[source], float(target))]
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
