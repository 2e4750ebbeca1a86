"""Test approximate and predictive jobs against their error bounds or held-out accuracy."""

import random
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest

from strataweave.operators import tastes
from strataweave.operators.sketches import estimate_cardinalities, find_frequent_values
from strataweave.operators.spelling import find_single_edit_pairs
from strataweave.plans import appstore, films, profiling, regional
from strataweave.plans.appstore.recommendations import suggest_apps
from strataweave.plans.profiling.keys import CANDIDATE_KEYS, JOIN_KEYS
from strataweave.session import create_local_df
from strataweave.sinks.scratch import Scratch
from tests.support import assert_same_rows, physical_plan, run_sql, write_tables


def records(data_dir, query):
    return run_sql(data_dir, query).to_pylist()


def value_counts(data_dir, table, column):
    return Counter(run_sql(data_dir, f"SELECT {column} FROM {table}")[0].to_pylist())


def test_cardinalities_are_within_five_percent(spark, data_dir):
    rows = profiling.approx_key_cardinality(spark, data_dir).collect()
    expected = [
        (table, column)
        for table, columns in CANDIDATE_KEYS.items()
        for column in columns
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    for table, column, row_count, null_count, estimate in rows:
        counts = value_counts(data_dir, table, column)
        assert (row_count, null_count) == (counts.total(), counts.pop(None, 0))
        assert abs(estimate - len(counts)) <= 0.05 * len(counts)


def test_frequent_keys_include_all_heavy_hitters(spark, data_dir):
    rows = profiling.approx_frequent_keys(spark, data_dir).collect()
    for table, column in JOIN_KEYS.items():
        counts = value_counts(data_dir, table, column)
        del counts[None]
        total, actual = counts.total(), [row for row in rows if row.table_name == table]
        assert {key for key in counts if counts[key] * 100 >= total} <= {
            r.key_value for r in actual
        }
        for row in actual:
            assert (row.column_name, row.non_null_rows) == (column, total)
            assert 0 <= row.count_estimate - counts[row.key_value] <= total / 2000


def test_sketches_stay_within_error_bounds_when_over_capacity(spark):
    key_expr = "CAST(IF(id % 100 = 0, -1, IF(id % 250 = 1, -2, id)) AS string) AS key"
    df = spark.range(1_000_000, numPartitions=16).selectExpr(key_expr)
    (heavy_hitter,) = find_frequent_values(df, "key", 0.01).collect()
    assert (
        heavy_hitter.key_value == "-1"
        and 10_000 <= heavy_hitter.count_estimate <= 10_500
    )
    (cardinality,) = estimate_cardinalities(df, ["key"]).collect()
    assert cardinality.distinct_estimate == pytest.approx(986_002, rel=0.05)


def test_every_title_has_expected_split_and_valid_prediction(spark, data_dir):
    rows = films.predict_title_ratings(spark, data_dir).collect()
    roles_query = """
        SELECT tconst, CASE WHEN average_rating IS NULL THEN 'unrated'
                            WHEN tconst[-1] IN ('3', '7') THEN 'test' ELSE 'train' END
        FROM title_basics LEFT JOIN title_ratings USING (tconst)"""
    assert_same_rows([row[:2] for row in rows], records(data_dir, roles_query))
    assert all(1 <= row.predicted_rating <= 10 for row in rows)


def test_rating_model_beats_baseline_without_label_leakage(
    spark, sample_dir, tmp_path, warehouse
):
    rows = films.predict_title_ratings(spark, sample_dir, warehouse.location).collect()
    ratings = records(sample_dir, "FROM title_ratings WHERE average_rating IS NOT NULL")
    labels = {rating["tconst"]: rating["average_rating"] for rating in ratings}
    train_mean = fmean(labels[row.tconst] for row in rows if row.role == "train")
    held_out = [row for row in rows if row.role == "test"]
    metrics = {
        "test_rows": len(held_out),
        "model_rmse": fmean(
            (labels[r.tconst] - r.predicted_rating) ** 2 for r in held_out
        )
        ** 0.5,
        "mean_rmse": fmean((labels[r.tconst] - train_mean) ** 2 for r in held_out)
        ** 0.5,
    }
    assert metrics["model_rmse"] <= 0.9 * metrics["mean_rmse"]
    assert warehouse.layer("models").current.report == pytest.approx(metrics)

    corrupted = [
        r | {"average_rating": 1.0} if r["tconst"][-1] in "37" else r for r in ratings
    ]
    titles = records(sample_dir, "FROM title_basics ORDER BY tconst DESC")
    input_dir = write_tables(tmp_path, title_basics=titles, title_ratings=corrupted)
    assert sorted(films.predict_title_ratings(spark, input_dir).collect()) == sorted(
        rows
    )


@pytest.mark.parametrize(
    ("labels", "estimate"),
    [({"tt3": 5.0}, None), ({"tt1": 12.0}, 10.0), ({"tt1": 4.0, "tt2": 6.0}, 5.0)],
)
def test_rating_predictions_with_little_or_no_training_data(
    spark, tmp_path, labels, estimate
):
    input_dir = write_tables(
        tmp_path,
        title_basics=[{"tconst": f"tt{n}"} for n in range(4)],
        title_ratings=[
            {"tconst": key, "average_rating": label} for key, label in labels.items()
        ],
    )
    predictions_df = films.predict_title_ratings(spark, input_dir).select(
        "predicted_rating"
    )
    assert_same_rows(predictions_df, [(estimate,)] * 4)


def test_rare_value_of_high_cardinality_feature_affects_prediction(spark, tmp_path):
    genres = {f"tt{n}0": f"genre {n // 2}" for n in range(10_000)} | {"tt1": "rare"}
    input_dir = write_tables(
        tmp_path,
        title_basics=[
            {"tconst": key, "genres": genre} for key, genre in genres.items()
        ],
        title_ratings=[
            {"tconst": key, "average_rating": 5 + 4 * (key == "tt1")} for key in genres
        ],
    )
    predictions = dict(
        films.predict_title_ratings(spark, input_dir).drop("role").collect()
    )
    assert predictions.pop("tt1") > 5 and set(predictions.values()) == {5.0}


def test_single_edit_pairs_match_brute_force(spark, scratch):
    def generate_edits(word):
        for i in range(len(word) + 1):
            head, tail = word[:i], word[i:]
            yield from (
                head + char + rest for char in ("", *"abé") for rest in (tail, tail[1:])
            )
            yield head + tail[1:2] + tail[:1] + tail[2:]

    words = {
        "".join(letters) for size in range(5) for letters in product("abé", repeat=size)
    }
    df = create_local_df(spark, [(word,) for word in (*words, "ab", None)], "a string")
    expected = [
        (word, other)
        for word in words
        for other in set(generate_edits(word)) & words - {word}
    ]
    assert_same_rows(
        find_single_edit_pairs(df, "a", df.toDF("b"), "b", scratch), expected
    )


def test_resolves_misspelled_performer_names(spark, sample_dir, tmp_path):
    rng = random.Random(5)

    def misspell(name):
        # These typos are synthetic, not taken from real data.
        i = rng.randrange(1, len(name) - 2)
        head = name[:i]
        char = name[i]
        next_char = name[i + 1]
        tail = name[i + 2 :]
        typos = [next_char, "x" + next_char, next_char + char, char + char + next_char]
        return rng.choice(
            [name, f" {name.upper()}", *(head + typo + tail for typo in typos)]
        )

    people = records(sample_dir, "FROM name_basics")
    name_counts = Counter(
        person["primary_name"] for person in people if person["primary_name"]
    )
    unique = [person for person in people if name_counts[person["primary_name"]] == 1]
    expected_ids = {
        misspell(person["primary_name"]): person["nconst"] for person in unique[:600]
    }
    excluded_people = unique[600:800]
    expected_ids |= {person["primary_name"]: None for person in excluded_people}
    input_dir = write_tables(
        tmp_path,
        name_basics=[person for person in people if person not in excluded_people],
        regional_cinema=[
            {"sheet": "actors", "performer_name": name} for name in expected_ids
        ],
    )
    actual = regional.resolve_performer_identities(spark, input_dir).collect()
    assert len(actual) == len(expected_ids)
    assert (
        fmean(row.nconst == expected_ids[row.performer_name] for row in actual) >= 0.98
    )


def test_duplicate_names_are_disambiguated_by_career_data(spark, tmp_path):
    people = [
        ("nm1", "Ana Vel", "actress", None),
        ("nm2", "Ana Vel", "editor", None),
        ("nm3", "Bo Riske", "actress", "1990"),
        ("nm4", "Bo Riske", "actress", "1930"),
        ("nm5", "Cy Twin", None, None),
        ("nm6", "Cy Twin", None, None),
        ("nm7", "Al", None, None),
        ("nm8", "unknown", None, None),
    ]
    columns = ("nconst", "primary_name", "primary_profession", "birth_year")
    names = ["ána  vel", "Bo Risek", "Cy Twin", "Cy Twin", "El", "unknown", "", None]
    input_dir = write_tables(
        tmp_path,
        name_basics=[dict(zip(columns, person)) for person in people],
        title_basics=[{"tconst": "tt1", "primary_title": "Rain"}],
        title_principals=[{"tconst": "tt1", "ordering": 1, "nconst": "nm2"}],
        regional_cinema=[
            *({"sheet": "actresses", "performer_name": name} for name in names),
            {"sheet": "movies", "title": "RAIN", "cast_names": "Ana Vel"},
            {
                "sheet": "movies",
                "release_year": 1960,
                "cast_names": "unknown, Bo Risek",
            },
        ],
    )
    actual_df = regional.resolve_performer_identities(spark, input_dir)
    assert_same_rows(
        actual_df.select(
            "performer_name", "nconst", "status", "name_match", "candidates"
        ),
        [
            ("ána  vel", "nm2", "matched", "folded", 2),
            ("Bo Risek", "nm4", "matched", "typo", 2),
            ("Cy Twin", "nm5", "ambiguous", "exact", 2),
            *((name, None, "unmatched", None, 0) for name in ("El", "unknown", "")),
        ],
    )


def test_resolution_counts_all_shared_titles_and_allows_typos_in_short_names(
    spark, tmp_path
):
    credited_people = {
        "nm1": ("Ana Vel", 10),
        "nm2": ("Ana Vel", 40),
        "nm3": ("Bo Riske", 300),
    }
    people = credited_people | {"nm4": ("Bo Riske", 299), "nm5": ("Rekha", 0)}
    input_dir = write_tables(
        tmp_path,
        name_basics=[
            {"nconst": key, "primary_name": name} for key, (name, _) in people.items()
        ],
        title_basics=[
            {"tconst": f"tt{n}", "primary_title": f"Film {n}"} for n in range(300)
        ],
        title_principals=[
            {"tconst": f"tt{n}", "ordering": int(key[2:]), "nconst": key}
            for key, (_, title_count) in people.items()
            for n in range(title_count)
        ],
        regional_cinema=[
            *(
                {"sheet": "actors", "performer_name": n}
                for n in ("Ana Vel", "Bo Riske", "Rehka")
            ),
            *(
                {
                    "sheet": "movies",
                    "title": f"Film {n}",
                    "cast_names": "Ana Vel,Bo Riske",
                }
                for n in range(300)
            ),
        ],
    )
    actual_df = regional.resolve_performer_identities(spark, input_dir).select(
        "nconst", "status"
    )
    assert_same_rows(
        actual_df, [("nm2", "matched"), ("nm3", "matched"), ("nm5", "matched")]
    )


def test_resolution_returns_one_row_per_performer(spark, data_dir):
    performers_query = """
        SELECT DISTINCT sheet, performer_name FROM regional_cinema
        WHERE sheet IN ('actors', 'actresses') AND performer_name IS NOT NULL"""
    actual = regional.resolve_performer_identities(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], records(data_dir, performers_query))


def test_recommend_unseen_items_matches_brute_force_ranking(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(tastes, "RANKS_PER_ARRAY", 7)
    rng = random.Random(2)
    scores = [
        (segment, item, rng.randrange(9)) for segment in range(3) for item in range(30)
    ]
    users = [(user, user % 3) for user in range(31)]
    seen = [(user, item) for user, _ in users for item in rng.sample(range(30), user)]
    expected = []
    for user, user_segment in users:
        candidates = [
            (-score, item) for segment, item, score in scores if segment == user_segment
        ]
        ranking = sorted(
            candidate for candidate in candidates if (user, candidate[1]) not in seen
        )
        expected += [
            (user, n, item) for n, (_, item) in enumerate(ranking[:4], start=1)
        ]
    actual_df = tastes.recommend_unseen_items(
        create_local_df(spark, users, "user int, segment int"),
        create_local_df(spark, scores, "segment int, item int, score int"),
        create_local_df(spark, seen, "user int, item int"),
        k=4,
        scratch=scratch,
    )
    assert_same_rows(actual_df.select("user", "position", "item"), expected)


def test_training_and_ranking_exclude_string_app_ids_and_titles(
    spark, scratch, monkeypatch
):
    schemas = []
    original_materialize = Scratch.materialize

    def materialize_spy(self, rows):
        schemas.append(dict(rows.dtypes))
        return original_materialize(self, rows)

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    apps = [("c", "C"), ("b", "B"), ("a", "A"), ("a", "A"), (None, "N")]
    reviews = [(1, "a", "Ana", 1), (2, "gone", "Bo", 5), (3, None, "Bo", 5)]
    actual_df = suggest_apps(
        create_local_df(
            spark, reviews, "row_no long, app_id string, author string, rating long"
        ),
        create_local_df(spark, apps, "id string, title string"),
        scratch,
        limit=2,
    )
    assert {schema["item"] for schema in schemas if "item" in schema} == {"bigint"}
    plan = physical_plan(actual_df).splitlines()
    assert not any("app_title" in node and "item#" in node for node in plan)
    assert_same_rows(
        actual_df.select("author", "position", "app_id", "app_title"),
        [
            ("Ana", 1, None, "N"),
            ("Ana", 2, "b", "B"),
            ("Bo", 1, None, "N"),
            ("Bo", 2, "a", "A"),
        ],
    )


@pytest.mark.parametrize("tables", ["hostile_dir", "empty_dir"])
def test_recommends_only_unreviewed_apps_to_each_shop(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    apps = {app["id"] for app in records(input_dir, "FROM apps")}
    unreviewed = defaultdict(apps.copy)
    for review in records(input_dir, "FROM app_reviews WHERE trim(author) <> ''"):
        unreviewed[review["author"]].discard(review["app_id"])
    actual_df = appstore.recommend_apps(spark, input_dir, limit=len(apps)).select(
        "author", "app_id"
    )
    assert_same_rows(
        actual_df, [(shop, app) for shop in unreviewed for app in unreviewed[shop]]
    )


def test_recommendations_beat_popularity_baseline_on_held_out_data(
    spark, sample_dir, tmp_path
):
    reviews, apps = records(sample_dir, "FROM app_reviews"), records(
        sample_dir, "FROM apps"
    )
    random.Random(0).shuffle(reviews)
    held_out = reviews[: len(reviews) // 5]
    train = reviews[len(reviews) // 5 :]
    input_dir = write_tables(tmp_path, apps=apps, app_reviews=train)
    actual = {
        (r.author, r.app_id)
        for r in appstore.recommend_apps(spark, input_dir).collect()
    }

    def get_positives(rows):
        return {
            (row["author"], row["app_id"]) for row in rows if row["rating"] in (4, 5)
        }

    reviewed = {(review["author"], review["app_id"]) for review in train}
    ranking = [
        app
        for app, _ in Counter(
            app for _, app in get_positives(train) if app
        ).most_common()
    ]
    baseline = {
        pair
        for shop in {shop for shop, _ in actual}
        for pair in [(shop, app) for app in ranking if (shop, app) not in reviewed][:10]
    }
    assert not actual & reviewed
    assert len(actual & get_positives(held_out)) >= 1.15 * len(
        baseline & get_positives(held_out)
    )
