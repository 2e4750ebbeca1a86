"""Run streaming queries with the `availableNow` trigger and upsert batches into keyed tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strataweave.operators.census import union_all
from strataweave.session import create_local_df
from strataweave.sinks.layers import Layer
from strataweave.sources.intake import QUARANTINE

FILES_PER_BATCH = 1000


def run_available_now(base_dir: str, writers: Mapping[str, DataStreamWriter]) -> None:
    """Run the streams concurrently over all available data, checkpointing under `base_dir`."""
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", f"{base_dir}/_checkpoints/{name}"
            )
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def count_parts_to_keep(part_sizes: Sequence[int]) -> int:
    """Return how many of the oldest parts to exclude from compaction with the next batch.

    A part is compacted once the newer parts together have at least as many rows as it does. This
    keeps both the number of rewrites per row and the number of parts logarithmic.
    """
    newer_row_count = sum(part_sizes)
    for index, size in enumerate(part_sizes):
        newer_row_count -= size
        if size <= newer_row_count:
            return index
    return len(part_sizes)


@dataclass(frozen=True)
class StreamingUpsertTable:
    """A keyed table upserted from a stream, sharing its layer only with the quarantine table.

    `prepare` splits a batch into rows to upsert and rows to quarantine. `merge` is a SQL query that
    reduces `{rows}` to one row per key; it must be associative and commutative.

    Each batch is merged and appended to `<name>_parts`, so write cost scales with the batch rather
    than the table. `<name>` is a merge-on-read view over the parts and always has one row per key.
    There is no per-key streaming state and no watermark, so late rows are never dropped.
    """

    layer: Layer
    name: str
    prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    merge: str

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch together with its ID, skipping batches replayed after a restart."""
        last_report = self.layer.current.report
        if last_report and batch_id <= last_report["batch_id"]:
            return
        upserts_df, rejected_df = self.prepare(batch_df)
        part_sizes = last_report.get("part_rows", [])
        superseded_loads = []
        if (keep_count := count_parts_to_keep(part_sizes)) < len(part_sizes):
            superseded_loads = self.layer.current.tables[self._parts]["loads"][
                keep_count:
            ]
            upserts_df = union_all(
                [upserts_df, *self.layer.loads(self._parts)[keep_count:]]
            )
        upserts_df = upserts_df.sparkSession.sql(self.merge, rows=upserts_df)
        with self.layer.draft() as draft:
            part_df = draft.append(
                {self._parts: upserts_df, QUARANTINE: rejected_df}, superseded_loads
            )[self._parts]
            draft.report = {
                "batch_id": batch_id,
                "part_rows": [*part_sizes[:keep_count], part_df.count()],
            }
        self._publish_view()

    def follow(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data from the stream and return the merged table."""
        run_available_now(
            self.layer.location,
            {self.name: stream_df.writeStream.foreachBatch(self.add_batch)},
        )
        if self._parts not in self.layer:
            self.add_batch(
                create_local_df(self.layer.spark, [], stream_df.schema), batch_id=-1
            )
        return self._publish_view()

    @property
    def _parts(self) -> str:
        return f"{self.name}_parts"

    def _publish_view(self) -> DataFrame:
        query = self.merge.format(rows=f"{self.layer.database}.{self._parts}")
        return self.layer.create_view(self.name, query)
