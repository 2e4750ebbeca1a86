import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataweave.llm.buffers import mix64
from strataweave.llm.components import find_connected_components
from strataweave.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_links,
)
from strataweave.llm.queries import near_duplicate_groups
from strataweave.llm.shingles import SimilarityConfig, compute_partition_signatures
from strataweave.llm.signature_tree import SignatureTree
from strataweave.session import create_local_df
from strataweave.sinks.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lower_ascii,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_same_rows


def build_shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def similar_pairs_by_brute_force(shingle_sets, threshold_percent):
    """Compare all (id, set) entries and yield the pairs that meet the Jaccard threshold.

    Each result is (id_a, id_b, intersection size, union size).
    """
    sorted_sets = sorted(
        (pair for pair in shingle_sets if pair[0] is not None), key=lambda pair: pair[0]
    )
    for (id_a, set_a), (id_b, set_b) in combinations(sorted_sets, 2):
        sizes = len(set_a), len(set_b)
        if (
            id_a != id_b
            and set_a
            and 100 * min(sizes) >= threshold_percent * max(sizes)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= threshold_percent * (sum(sizes) - overlap):
                yield id_a, id_b, overlap, sum(sizes) - overlap


def assign_component_ids(links):
    components = {}
    for a, b, *_ in links:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def components_by_brute_force(rows, similarity):
    shingle_sets = [
        (doc_id, build_shingles(text, similarity.words)) for doc_id, text in rows
    ]
    component_ids = assign_component_ids(
        similar_pairs_by_brute_force(shingle_sets, similarity.percent)
    )
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]


def generate_near_duplicates():
    """Generate texts with varying degrees of overlap.

    Includes near-duplicates above and below the threshold, a chain of transitively similar texts,
    and texts that share only one passage.
    """
    texts = [
        replace_random_words(generate_text(0, 150), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    texts += [
        generate_text(1, 200),
        *(
            f"{generate_text(2, 80)} {generate_text(seed, seed)}"
            for seed in range(3, 40)
        ),
    ]
    texts += [
        " ".join(generate_text(99, 400).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    random.Random(0).shuffle(texts)
    return texts


def hashed(numbers):
    return np.sort(mix64(np.array(sorted(numbers), np.uint64)))


@given(
    *(
        st.integers(*bounds)
        for bounds in ((0, 2**40), (1, 400), (0, 40), (0, 40), (50, 99))
    )
)
@settings(deadline=None, max_examples=300)
def test_similar_sets_share_a_required_signature_in_any_order(
    start, overlap, left_only, right_only, threshold_percent
):
    def count_shared_signatures(left, right):
        return len(np.intersect1d(left["signatures"], right["signatures"]))

    similarity = SimilarityConfig(3, threshold_percent)
    numbers = range(start, start + left_only + overlap + right_only)
    if left_only + right_only and similarity.reached(
        overlap, 2 * overlap + left_only + right_only
    ):
        sets = numbers[: left_only + overlap], numbers[left_only:]
        partitioning_pairs = product(
            *(
                compute_partition_signatures(hashed(elements), similarity)
                for elements in sets
            )
        )
        assert any(
            count_shared_signatures(left, right) > max(left["spare"], right["spare"])
            for left, right in partitioning_pairs
        )


@pytest.mark.parametrize("universe", [30, 100_000])
def test_signature_tree_finds_all_links_despite_bit_collisions(universe):
    rng = random.Random(universe)
    base_sets = [rng.sample(range(universe), rng.randint(1, 20)) for _ in range(100)]
    sets = [
        {*rng.choice(base_sets), *rng.sample(range(universe), i % 3)}
        for i in range(400)
    ]
    expected = list(similar_pairs_by_brute_force(enumerate(sets), 80))

    def build_tree():
        return SignatureTree(
            list(map(hashed, sets)), np.arange(len(sets)), SimilarityConfig()
        )

    assert sorted(build_tree().all_links()) == expected
    assert assign_component_ids(build_tree().spanning_links()) == assign_component_ids(
        expected
    )


def test_finds_connected_components_across_tasks(spark, as_if_large):
    links = [(node, node + 1) for node in range(150)]
    links += [(900, 901), *((-7, node) for node in range(500, 560))]
    with Scratch(spark) as scratch:
        components_df = find_connected_components(
            create_local_df(spark, links, "a long, b long"), scratch, 80
        )
        assert dict(components_df.collect()) == assign_component_ids(links)


@pytest.mark.parametrize(
    ("similarity", "block_load"),
    [(SimilarityConfig(), 1 << 19), (SimilarityConfig(3, 90), 2000)],
)
def test_components_match_brute_force(spark, as_if_large, similarity, block_load):
    texts = [
        *generate_near_duplicates(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_text(1, 200).replace("the ", "THE\n"),
    ]
    rows = list(enumerate(texts, start=-20))
    rows += [*rows[:5], (None, generate_text(1, 200)), (rows[0][0], "one two")]
    components_df = find_jaccard_components(
        documents(spark, rows), similarity, block_load
    )
    assert_same_rows(components_df, components_by_brute_force(rows, similarity))


def test_finds_all_links_between_distinct_shingle_sets(spark):
    rows = list(enumerate(generate_near_duplicates()))
    shingle_sets = [(doc_id, build_shingles(text, 5)) for doc_id, text in rows]
    links_df = find_jaccard_links(
        documents(spark, [*rows, (999, rows[0][1])]), block_load=4000
    )
    duplicate_link = (0, 999, len(shingle_sets[0][1]), len(shingle_sets[0][1]))
    assert_same_rows(
        links_df, [*similar_pairs_by_brute_force(shingle_sets, 80), duplicate_link]
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (4, None),
        (5, None),
        (7, replace_random_words(text, 1, 1)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[1:5])


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir):
    rows = stored(corpus_dir, "documents", "doc_id", "text")
    expected = components_by_brute_force(rows, SimilarityConfig(3, 90))
    assert_same_rows(near_duplicate_groups(spark, corpus_dir), expected)
