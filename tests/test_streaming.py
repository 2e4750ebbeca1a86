from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from strataweave import streaming
from strataweave.session import create_local_df
from strataweave.streaming import duckdb_sql as streaming_sql
from strataweave.streaming.runner import StreamingUpsertTable, count_parts_to_keep
from tests.support import add_rows, assert_matches_sql, assert_same_rows, run_sql


def add_source_file(source_dir, data_dir, table, part):
    """Copy one of the source's three shuffled files to simulate out-of-order arrival."""
    file = f"{source_dir}/{table}.parquet/part-{part:03}.parquet"
    add_rows(data_dir, table, run_sql(source_dir, f"FROM '{file}'").to_pylist())


def test_credit_lines_are_ingested_exactly_once_across_restarts(
    spark, hostile_dir, tmp_path, output_dir
):
    def ingest():
        return streaming.stream_credit_ingest(
            spark, str(tmp_path), output_dir, files_per_batch=1
        )

    add_source_file(hostile_dir, tmp_path, "dump_lines", 0)
    ingest()
    add_source_file(hostile_dir, tmp_path, "dump_lines", 1)
    add_source_file(hostile_dir, tmp_path, "dump_lines", 2)
    for _ in range(2):
        assert_matches_sql(ingest(), hostile_dir, streaming_sql.CREDITED_CHARACTERS)
    lines_sql = (
        "FROM dump_lines WHERE feed = 'title_principals' AND line_no > 1 AND line <> ''"
    )
    ingested_sql = f"SELECT line_id FROM ({streaming_sql.CREDITED_CHARACTERS})"
    rejected_sql = f"SELECT line_id {lines_sql} EXCEPT {ingested_sql}"
    quarantine_df = spark.read.parquet(f"{output_dir}/credit_stream/quarantine")
    assert_matches_sql(quarantine_df.select("line_id"), hostile_dir, rejected_sql)


@pytest.mark.parametrize(
    ("job", "expected", "layer", "rejected"),
    [
        pytest.param(
            streaming.stream_review_documents,
            streaming_sql.LATEST_REVIEWS,
            "review_stream",
            "WHERE app_id IS NULL OR author IS NULL",
            id="documents",
        ),
        pytest.param(
            streaming.stream_monthly_app_reviews,
            streaming_sql.MONTHLY_REVIEWS,
            "monthly_stream",
            "ANTI JOIN apps ON id = app_id",
            id="monthly",
        ),
    ],
)
def test_micro_batch_replay_is_idempotent(
    spark, hostile_dir, tmp_path, warehouse, job, expected, layer, rejected
):
    add_batch = StreamingUpsertTable.add_batch

    def fail_after_publishing(table, batch_df, batch_id):
        add_batch(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the checkpoint was written")

    add_rows(tmp_path, "apps", run_sql(hostile_dir, "FROM apps").to_pylist())
    add_source_file(hostile_dir, tmp_path, "app_reviews", 0)
    add_source_file(hostile_dir, tmp_path, "app_reviews", 1)
    with patch.object(StreamingUpsertTable, "add_batch", fail_after_publishing):
        with pytest.raises(StreamingQueryException):
            job(spark, str(tmp_path), warehouse.location, files_per_batch=1)
    add_source_file(hostile_dir, tmp_path, "app_reviews", 2)

    result_df = job(spark, str(tmp_path), warehouse.location, files_per_batch=1)
    assert_matches_sql(result_df, hostile_dir, expected)
    quarantine_df = warehouse.layer(layer).table("quarantine")
    assert_matches_sql(quarantine_df, hostile_dir, f"FROM app_reviews {rejected}")
    assert not spark.streams.active


def test_catalog_table_has_one_row_per_key_across_batches_and_restarts(
    spark, warehouse
):
    merge_sql = "SELECT key, sum(n) AS n FROM {rows} GROUP BY key"
    for batch_count in range(1, 21):
        layer = warehouse.layer("sums")
        table = StreamingUpsertTable(
            layer, "sums", lambda df: (df, df.limit(1)), merge_sql
        )
        batch_df = create_local_df(
            spark, [(0, 1), (batch_count, 1)], "key int, n bigint"
        )
        table.add_batch(batch_df, batch_count - 1)
        if batch_count in (1, 3, 20):
            expected = [(0, batch_count), *((key + 1, 1) for key in range(batch_count))]
            assert_same_rows(spark.table(f"{layer.database}.sums"), expected)
    assert len(layer.loads("sums_parts")) <= 5
    assert len(layer.loads("quarantine")) == layer.table("quarantine").count() == 20


def test_compaction_write_amplification_is_logarithmic():
    part_sizes, rows_written = [], 0
    for _ in range(4096):
        retained_count = count_parts_to_keep(part_sizes)
        part_sizes[retained_count:] = [sum(part_sizes[retained_count:]) + 1]
        rows_written += part_sizes[-1]
        assert len(part_sizes) <= 13
    assert rows_written <= 12 * 4096
