import re
from collections import Counter

from strataweave.llm.quality import Threshold, assess_quality, filter_quality
from strataweave.llm.queries import quality_report
from tests.llm.corpus import documents, generate_text, stored, split_words
from tests.support import assert_same_rows, physical_plan


def counts_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_report_counts_match_brute_force(spark, corpus_dir):
    rows = stored(corpus_dir, "documents", "doc_id", "text")
    report = quality_report(spark, corpus_dir).collect()
    expected = [(doc_id, *counts_by_brute_force(text)) for doc_id, text in rows]
    assert_same_rows([row[:7] for row in report], expected)
    assert not any(row.base_failed and row.kept for row in report)


def test_each_rule_rejects_only_documents_that_violate_it(spark):
    lines = [generate_text(seed, 12) for seed in range(9)]
    failing_texts = {
        "n_words": generate_text(0, 49),
        "mean_word_length": generate_text(0, 60) + " " + "x" * 900,
        "symbol_ratio": generate_text(0, 60) + "#" * 7,
        "stop_word_ratio": generate_text(0, 90).replace("the ", ""),
        "letter_word_ratio": generate_text(0, 60)
        + "".join(f" {n}" for n in range(100, 130)),
        "upper_word_ratio": generate_text(0, 60).upper(),
        "repeat_word_ratio": generate_text(0, 60) + " again" * 61,
        "dup_line_ratio": "\n".join(line + "\nMenu\nHome" for line in lines),
        "bullet_line_ratio": "\n".join("• " + line for line in lines),
        "ellipsis_line_ratio": "\n".join(line + "..." for line in lines),
    }
    boundary_texts = [
        generate_text(0, 50),
        generate_text(0, 60) + "#" * 6,
        generate_text(0, 60) + " again" * 60,
    ]
    docs = documents(spark, enumerate([*failing_texts.values(), *boundary_texts]))
    failed_rules = [row.failed_rules for row in sorted(assess_quality(docs).collect())]
    assert failed_rules == [[metric] for metric in failing_texts] + [[]] * len(
        boundary_texts
    )
    assert_same_rows(
        filter_quality(docs), docs.filter(f"doc_id >= {len(failing_texts)}")
    )


def test_thresholds_and_stop_words_are_configurable(spark):
    docs = documents(spark, [(1, "och Och två"), (2, "the the the"), (3, None)])
    filtered_df = filter_quality(
        docs, [Threshold("n_stop_words", least=2)], stop_words=["och"]
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert filter_quality(docs, []).count() == 3


def test_rules_run_as_a_projection_that_splits_each_text_once(spark, odd_corpus_dir):
    docs = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    for plan in map(physical_plan, (assess_quality(docs), filter_quality(docs))):
        assert not re.search("Exchange|Generate|Python|Arrow", plan)
        assert plan.split("FileScan")[0].count(r"\x0D]+, 0)") == 1
