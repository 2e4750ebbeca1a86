"""Load arbitrarily named files into tables using a caller-supplied path-to-table mapping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.census import null_cells, union_with_label, union_all
from strataweave.plans.films.feeds import FILM_FEEDS
from strataweave.session import create_local_df, run_concurrently
from strataweave.sinks.layers import Layer, Warehouse
from strataweave.sources.delimited import Feed
from strataweave.sources.deliveries import FILE_KEY, SKIPPED_FILES, Delivery
from strataweave.sources.intake import FILE_LOG, MAX_BAD_LINES, stage_feeds

_COUNT_COLUMNS = ["bad_lines", "loaded_rows", "null_cells"]


def _group_feeds_by_layer(mapping: Mapping[str, str]) -> dict[str, list[Feed]]:
    feeds_by_name = {feed.name: feed for feed in FILM_FEEDS}
    feeds_by_layer = {}
    for target in sorted(set(mapping.values())):
        layer, _, table = target.partition(".")
        if table not in feeds_by_name:
            raise ValueError(
                f"{target!r} is not LAYER.TABLE with a table among {sorted(feeds_by_name)}"
            )
        feeds_by_layer.setdefault(layer, []).append(feeds_by_name[table])
    if not feeds_by_layer:
        raise ValueError("no path is mapped to a table")
    return feeds_by_layer


def _build_file_load_report(
    layer: Layer, layer_name: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Report each feed file's load status, with row and null counts from the written tables."""

    def count_nulls_per_row(feed: Feed) -> DataFrame:
        df = layer.table(feed.name)
        return df.select(
            "file_name", null_cells(df.select(*feed.columns)).alias("nulls")
        )

    by_file = union_with_label(
        {feed.name: count_nulls_per_row(feed) for feed in feeds}, "feed"
    ).groupBy(*FILE_KEY)
    counts = by_file.agg(
        F.count("*").alias("loaded_rows"), F.sum("nulls").alias("null_cells")
    )
    file_log = layer.table(FILE_LOG).filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )
    return file_log.join(counts, list(FILE_KEY), "left").select(
        F.col("file_name").alias("path"),
        F.concat(F.lit(f"{layer_name}."), "feed").alias("target_table"),
        F.when(F.col("accepted"), "loaded").otherwise("refused").alias("status"),
        *_COUNT_COLUMNS,
    )


def load_mapped_files(
    spark: SparkSession,
    folder: str,
    mapping: Mapping[str, str],
    output_dir: str | None = None,
    *,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Load files according to a PATH=LAYER.TABLE mapping and report the status of every file.

    Paths are relative to `folder`. Each table must be named after a film feed, which determines the
    file format and schema. `status` is 'loaded', 'refused' (too many bad lines), 'unassigned' (not
    in the mapping), 'missing' (file not found) or 'hidden' (a file name that Spark ignores).
    """
    warehouse = Warehouse(spark, output_dir)
    feeds_by_layer = _group_feeds_by_layer(mapping)

    def load_layer(name: str) -> Layer:
        layer = warehouse.layer(name)
        table_by_path = {
            path: target.removeprefix(f"{name}.") for path, target in mapping.items()
        }
        stage_feeds(
            layer,
            Delivery(spark, folder, table_by_path),
            feeds_by_layer[name],
            max_bad_lines,
        )
        return layer

    layers = run_concurrently(spark, load_layer, list(feeds_by_layer))
    processed_files = union_all(
        _build_file_load_report(layer, name, feeds_by_layer[name])
        for name, layer in layers.items()
    )
    targets = create_local_df(
        spark, list(mapping.items()), "path string, target_table string"
    )
    skipped_files = (
        union_all(layer.table(SKIPPED_FILES) for layer in layers.values())
        .groupBy(F.col("file_name").alias("path"))
        .agg(F.min("reason").alias("status"))
        .join(processed_files, "path", "anti")
        .join(targets, "path", "left")
    )
    return union_all([processed_files, skipped_files]).fillna(0, _COUNT_COLUMNS)
