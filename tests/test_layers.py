from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from strataweave.sinks.files import FileSystem
from strataweave.sinks.layers import Warehouse
from strataweave.sinks.scratch import Scratch, get_checkpoint_dir
from tests.support import assert_same_rows, snapshot_files, stopped_before_publishing


def publish_tables(layer, **tables):
    with layer.draft() as draft:
        draft.replace(tables)


def test_publish_registers_and_replaces_tables(spark, warehouse):
    layer = warehouse.layer("things")
    publish_tables(layer, a=spark.range(3), b=spark.range(1))
    previous_df = layer.table("a")
    publish_tables(layer, a=spark.range(5))
    assert spark.table(f"{layer.database}.a").count() == 5
    assert spark.table(f"{layer.database}.b").count() == 1
    assert previous_df.count() == layer.table("a", layer.version(1)).count() == 3


def test_append_starts_from_seed_and_preserves_existing_files(
    spark, warehouse, output_dir
):
    layer = warehouse.layer("things", {"a": spark.range(1)})
    with layer.draft() as draft:
        draft.append({"a": spark.range(1, 2)})
    files_before = snapshot_files(f"{output_dir}/things/a")
    with layer.draft() as draft:
        draft.append({"a": spark.sql("SELECT 'new' AS note, 2 AS id")})
    expected = [(0, None), (1, None), (2, "new")]
    assert_same_rows(layer.table("a"), expected)
    assert_same_rows(
        spark.table(f"{layer.database}.a_added").select("id", "note"), expected[1:]
    )
    assert files_before.items() < snapshot_files(f"{output_dir}/things/a").items()


def test_failed_write_rolls_back_without_orphan_files(spark, warehouse, output_dir):
    layer = warehouse.layer("things")
    publish_tables(layer, a=spark.range(3))
    files_before = snapshot_files(output_dir)
    failing_df = spark.range(1, numPartitions=1).filter(F.raise_error("lost").isNull())
    with pytest.raises(Exception, match="lost"):
        publish_tables(layer, a=spark.range(9), b=failing_df)
    assert snapshot_files(output_dir) == files_before


def test_interrupted_publish_preserves_previous_version(spark, warehouse):
    publish_tables(warehouse.layer("things"), a=spark.range(3), b=spark.range(3))
    with stopped_before_publishing("things"):
        publish_tables(warehouse.layer("things"), a=spark.range(9), b=spark.range(9))
    assert [df.count() for df in warehouse.layer("things").tables().values()] == [3, 3]


@pytest.mark.parametrize(
    ("stop_at", "rows"), [("_releases", 3), ("one", 9), ("two", 9)]
)
def test_interrupted_release_is_atomic_across_layers(spark, warehouse, stop_at, rows):
    def publish_release(row_count):
        with warehouse.release(["one", "two"]) as drafts:
            for draft in drafts.values():
                draft.replace({"a": spark.range(row_count)})

    publish_release(3)
    with stopped_before_publishing(stop_at):
        publish_release(9)
    assert [warehouse.layer(name).table("a").count() for name in ("two", "one")] == [
        rows,
        rows,
    ]


def test_stale_writer_is_rejected(spark, warehouse):
    writer = warehouse.layer("things")
    stale_writer = warehouse.layer("things")
    publish_tables(writer, a=spark.range(3))
    with pytest.raises(FileExistsError):
        publish_tables(stale_writer, a=spark.range(9))
    assert warehouse.layer("things").table("a").count() == 3


def test_opening_layer_restores_catalog_entries(spark, warehouse):
    publish_tables(warehouse.layer("things"), a=spark.range(3))
    spark.sql(f"DROP TABLE {warehouse.database('things')}.a")
    assert spark.table(f"{warehouse.layer('things').database}.a").count() == 3


def test_database_name_collision_between_warehouses_is_rejected(
    spark, warehouse, tmp_path
):
    warehouse.layer("things")
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path / "elsewhere" / warehouse.name)).layer("things")


def test_managed_table_is_never_dropped(spark, warehouse):
    layer = warehouse.layer("things")
    spark.range(2).write.saveAsTable(f"{layer.database}.a")
    with pytest.raises(ValueError, match="not an external table"):
        publish_tables(layer, a=spark.range(9))
    assert spark.catalog.getTable(f"{layer.database}.a").tableType == "MANAGED"


def test_warehouse_location_supports_spaces_and_quotes(spark, tmp_path):
    layer = Warehouse(spark, f"{tmp_path}/Ana's lake 100%/").layer("things")
    for _ in range(2):
        with layer.draft() as draft:
            draft.append({"a": spark.range(3)})
    assert spark.table(f"{layer.database}.a").count() == 6


def test_discard_rejects_directories_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
