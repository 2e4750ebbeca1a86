"""Test that the top-k credits by name are exact, even if the first candidates have too few."""

from unittest.mock import patch

import pytest

from strataweave.plans.films import catalog
from tests.support import write_tables

PEOPLE = [(f"nm{number}", f"Name {number:05}") for number in range(20_000)]


def write_catalog(data_dir, people, credits) -> str:
    return write_tables(
        data_dir,
        name_basics=[{"nconst": key, "primary_name": name} for key, name in people],
        title_principals=[
            {"nconst": key, "category": category} for key, category in credits
        ],
    )


def run_first_credits(spark, data_dir, **options) -> list[tuple]:
    rows = catalog.first_credits_by_name(spark, data_dir, **options).collect()
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    return [(row.primary_name, row.category) for row in rows]


def test_prunes_credits_before_ranking(spark, as_if_large, tmp_path):
    input_dir = write_catalog(tmp_path, PEOPLE, [(key, "actor") for key, _ in PEOPLE])
    row_counts = []
    original_top_k = catalog.top_k_of_copies

    def top_k_spy(df, *args):
        row_counts.append(df.count())
        return original_top_k(df, *args)

    with patch.object(catalog, "top_k_of_copies", top_k_spy):
        assert run_first_credits(spark, input_dir) == [
            (name, "actor") for _, name in PEOPLE[:10]
        ]
    assert sum(row_counts) < len(PEOPLE) / 10


def test_falls_back_to_later_names_when_candidates_have_too_few_credits(
    spark, tmp_path
):
    credits = [("nm0", "writer")] * 9 + [("nm19999", "writer"), ("nm19999", "actor")]
    expected = [("Name 00000", "writer")] * 9 + [("Name 19999", "actor")]
    assert (
        run_first_credits(spark, write_catalog(tmp_path, PEOPLE, credits)) == expected
    )


@pytest.mark.parametrize("name", [None, "", "Ana"])
def test_category_breaks_ties_among_many_duplicate_names(spark, tmp_path, name):
    people = [(key, name) for key, _ in PEOPLE[:5_000]] + PEOPLE[5_000:]
    actors = [(key, "actor") for key in ("nm0", "nm2500", "nm4999")]
    input_dir = write_catalog(
        tmp_path, people, [(key, "writer") for key, _ in people] + actors
    )
    assert (
        run_first_credits(spark, input_dir)
        == [(name, "actor")] * 3 + [(name, "writer")] * 7
    )


@pytest.mark.parametrize("limit", [0, 1, 8, 10])
def test_nulls_sort_first_and_duplicate_ids_join_many_to_many(spark, tmp_path, limit):
    people = [
        ("a", "Ana"),
        ("a", "Ana"),
        ("b", None),
        ("b", "Bo"),
        (None, "Al"),
        ("idle", ""),
    ]
    credits = [(key, "actor") for key in ("a", "a", "b", None, "unknown")] + [
        ("b", None)
    ]
    expected = [
        (None, None),
        (None, "actor"),
        *[("Ana", "actor")] * 4,
        ("Bo", None),
        ("Bo", "actor"),
    ]
    input_dir = write_catalog(tmp_path, people, credits)
    assert run_first_credits(spark, input_dir, limit=limit) == expected[:limit]
