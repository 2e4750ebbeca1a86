import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from strataweave.operators.integrity import IntegrityError
from strataweave.plans import films
from strataweave.plans.films import duckdb_sql as films_sql
from strataweave.plans.films.splits import SPLITS
from strataweave.sinks.logs import log_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    run_sql,
    stopped_before_publishing,
    write_tables,
)


def read_logged_rows(layer, table):
    log_dir = Path(layer.current.report["log"].removeprefix("file:"))
    assert re.match(r"\d{4}(_\d\d){5}", log_dir.name)
    files = (log_dir / table).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_large_table_log_is_complete_and_compressed(spark, scratch, warehouse):
    df = scratch.materialize(
        spark.range(40_000).selectExpr("sha2(string(id), 256) AS key")
    )
    log_dir = Path(
        log_tables(warehouse.layer("split"), {"keys": df}).removeprefix("file:")
    )
    texts = [
        gzip.decompress(file.read_bytes()) for file in (log_dir / "keys").glob("part-*")
    ]
    assert_same_rows(
        [json.loads(line) for text in texts for line in text.splitlines()], df
    )


def test_incremental_split_matches_full_refresh_after_source_changes(
    spark, tmp_path, warehouse
):
    def assert_split_matches_source():
        films.split_genres(spark, input_dir, warehouse.location)
        genres_df = spark.table(f"{warehouse.database('split')}.genres").select(
            "tconst", "genres"
        )
        assert_matches_sql(genres_df, input_dir, films_sql.SPLIT_GENRES)

    input_dir = write_tables(
        tmp_path, title_basics=[{"tconst": "tt0", "genres": "War,News"}]
    )
    first_file = tmp_path / "title_basics.parquet" / "part-000.parquet"
    assert_split_matches_source()
    first_file.touch()
    assert_split_matches_source()
    for tconst in ("tt1", "tt2"):
        add_rows(tmp_path, "title_basics", [{"tconst": tconst, "genres": "Noir"}])
        with stopped_before_publishing("split"):
            films.split_genres(spark, input_dir, warehouse.location)
        assert_split_matches_source()
    assert read_logged_rows(warehouse.layer("split"), "genres") == [
        {"tconst": "tt2", "genres": "noir"}
    ]
    pq.write_table(pq.read_table(first_file).slice(0, 0), first_file)
    assert_split_matches_source()


def test_split_appends_each_input_once_and_logs_it(spark, tmp_path, warehouse):
    first_dir = write_tables(
        tmp_path / "a", title_basics=[{"tconst": "tt1", "genres": "War,WAR,"}]
    )
    second_dir = write_tables(tmp_path / "b", title_basics=[{"tconst": "tt2"}])
    with stopped_before_publishing("split"):
        films.split_genres(spark, first_dir, warehouse.location)
    for input_dir in (first_dir, first_dir, second_dir, first_dir):
        genres_df = films.split_genres(spark, input_dir, warehouse.location)
    assert_same_rows(
        genres_df, [("tt1", "war"), ("tt1", "war"), ("tt1", ""), ("tt2", None)]
    )
    assert read_logged_rows(warehouse.layer("split"), "genres") == [
        {"tconst": "tt2", "genres": None}
    ]


def test_trial_run_splits_sample_of_each_source_into_separate_layer(
    spark, data_dir, warehouse
):
    def read_all_rows(table):
        return run_sql(
            data_dir, f"{films_sql.STORED_TABLE_CTES} FROM {table}"
        ).to_pylist()

    report = films.trial_run_on_sample(spark, data_dir, warehouse.location).collect()
    assert sorted(row.table_name for row in report) == sorted(SPLITS)
    trial_layer = warehouse.layer("trial")
    for name, sample_count, split_count in report:
        source_count = len(read_all_rows(f"refined_{name}"))
        full_split = to_multiset(read_all_rows(f"split_{name}"))
        actual = to_multiset(trial_layer.table(name))
        assert sample_count == min(source_count, 50 if name == "movie_cast" else 250)
        assert sample_count <= split_count == actual.total()
        assert (
            actual == full_split
            if sample_count == source_count
            else actual <= full_split
        )
        assert actual == to_multiset(read_logged_rows(trial_layer, name))
    assert warehouse.layer("split").current.number == 0


def test_malformed_runtimes_are_reported_or_raise_in_strict_mode(
    spark, tmp_path, warehouse
):
    runtimes = {"tt1": "90 min", "tt2": " 90", "tt3": None}
    titles = [
        {"tconst": tconst, "runtime_minutes": text} for tconst, text in runtimes.items()
    ]
    input_dir = write_tables(tmp_path, title_basics=titles)
    with pytest.raises(IntegrityError, match="90 min"):
        films.refine_titles(spark, input_dir, warehouse.location, strict=True)
    assert "titles" not in warehouse.layer("refined")
    assert films.refine_titles(spark, input_dir, warehouse.location).count() == 3
    assert_same_rows(
        warehouse.layer("refined").table("malformed_runtimes"), [("tt1", "90 min")]
    )


def test_export_is_globally_sorted_in_file_name_order(
    spark, as_if_large, sample_dir, output_dir
):
    exported_df = films.sorted_range_export(spark, sample_dir, output_dir)
    files = sorted(Path(output_dir).rglob("part-*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))
    assert_matches_sql(exported_df, sample_dir, films_sql.NUMBERED_TITLE_RANGE)
