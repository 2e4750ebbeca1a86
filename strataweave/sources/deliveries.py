"""Read deliveries of source files as one row per line.

The columns are `line_id` (unique and increasing across the delivery), `feed` (the type of file),
`file_name`, `line_no` (1-based within the file) and `line`.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.joins import anti_join
from strataweave.session import create_local_df
from strataweave.sinks.files import FileSystem, ListedFile
from strataweave.sinks.layers import Draft
from strataweave.sinks.scratch import Scratch
from strataweave.sources.tables import SCHEMAS, read_table, table_path

LINES_TABLE = "dump_lines"
FILE_KEY = ("feed", "file_name")
LINE_COLUMNS = ("line_id", *FILE_KEY, "line_no", "line")

# Table of a directory's skipped files, each with a reason: 'unassigned', 'hidden' or 'missing'.
SKIPPED_FILES = "skipped_files"
SKIPPED_SCHEMA = "file_name string, reason string"

_TEXT_EXTENSION_PATTERN = r"(\.(tsv|csv|txt|dat|jsonl?))?(\.(gz|bz2|zst))?"


def last_line_id() -> Column:
    """Return the aggregate for the `line_id` high-water mark recorded in a file log."""
    return F.max("line_id").alias("last_line_id")


def infer_feed_from_file_name(file_name: str, feeds: Sequence[str]) -> str | None:
    """Return the feed matching a file name like `title_crew-7.tsv` or `Title.Crew.txt`, if any."""
    for feed in sorted(feeds, key=len, reverse=True):
        feed_pattern = "[._ -]".join(map(re.escape, feed.split("_")))
        pattern = rf"{feed_pattern}(-[^.]*)?([._ ]\d[^.]*)*{_TEXT_EXTENSION_PATTERN}"
        if re.fullmatch(pattern, file_name.rsplit("/", 1)[-1], re.IGNORECASE):
            return feed
    return None


def _strip_scheme(path: str) -> str:
    return re.sub(r"^[^/]*:(//[^/]*)?", "", path)


def read_files(
    spark: SparkSession,
    feed_by_file: Mapping[ListedFile, str],
    scratch: Scratch,
    base_id: int = 0,
) -> DataFrame:
    """Read files and number their lines in file name order, with line IDs starting after `base_id`.

    Large files are split across tasks. Each task numbers the lines in its block, and per-block
    counts convert those numbers to positions in the file. An empty file yields one empty line.
    """
    if not feed_by_file:
        return create_local_df(spark, [], SCHEMAS[LINES_TABLE])
    raw_df = scratch.materialize(
        spark.read.text([file.pattern for file in feed_by_file], lineSep="\n").select(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    block_stats = (
        raw_df.groupBy("file_path", "block")
        .agg(F.count("*"), F.max("serial"))
        .collect()
    )
    blocks_by_path = {
        _strip_scheme(unquote(uri)): list(blocks)
        for uri, blocks in groupby(sorted(block_stats), lambda block: block.file_path)
    }
    offsets, empty_file_rows = [], []
    for file, feed in sorted(feed_by_file.items()):
        line_no = 0
        for uri, block, line_count, max_serial in blocks_by_path.get(
            _strip_scheme(file.path), ()
        ):
            line_no += line_count
            offsets.append((uri, block, feed, file.name, base_id, line_no - max_serial))
        base_id += max(line_no, 1)
        if not line_no:
            empty_file_rows.append((base_id, feed, file.name, 1, ""))
    if len(offsets) < len(block_stats):
        raise RuntimeError("Spark read files other than those that were listed")

    schema = "file_path string, block long, feed string, file_name string, base long, shift long"
    line_no = F.col("serial") + F.col("shift")
    return (
        raw_df.join(create_local_df(spark, offsets, schema), ["file_path", "block"])
        .withColumns({"line_no": line_no, "line_id": line_no + F.col("base")})
        .select(*LINE_COLUMNS)
        .union(create_local_df(spark, empty_file_rows, SCHEMAS[LINES_TABLE]))
    )


@dataclass(frozen=True)
class Delivery:
    """The input at a location: its lines table if one exists, otherwise the files under it.

    `assigned` maps file paths, relative to the location, to feeds. If omitted, each file's feed is
    inferred from its name.
    """

    spark: SparkSession
    location: str
    assigned: Mapping[str, str] | None = None

    def lines(self, feeds: Sequence[str], scratch: Scratch) -> DataFrame:
        """Read all lines of the given feeds."""
        if self._has_table():
            return self._table_lines(feeds)
        return read_files(self.spark, self._sort_files(feeds)[0], scratch)

    def unseen_lines(
        self, draft: Draft, log_table: str, feeds: Sequence[str]
    ) -> DataFrame | None:
        """Incrementally read the feeds' files that are not yet recorded in the layer's `log_table`.

        Return None if the log exists and there are no new files. For a directory, only new files
        are opened, line IDs continue from the log's, and skipped files are recorded in the draft.
        """
        log_df = draft.layer.table(log_table) if log_table in draft.layer else None
        if self._has_table():
            if log_df is None:
                return self._table_lines(feeds)
            unprocessed = anti_join(self._table_lines(feeds), log_df, FILE_KEY)
            return None if unprocessed.isEmpty() else unprocessed

        # Safe to collect: the log has one row per file, like the listing it is compared with.
        log_rows = (
            [] if log_df is None else log_df.select(*FILE_KEY, "last_line_id").collect()
        )
        last_ids = {(feed, name): last_id for feed, name, last_id in log_rows}
        readable, skipped = self._sort_files(feeds)
        ingested = {file.name for file in readable} | {name for _, name in last_ids}
        self._note_skipped(draft, skipped, ingested)
        unprocessed = {
            file: feed
            for file, feed in readable.items()
            if (feed, file.name) not in last_ids
        }
        if not unprocessed and log_df is not None:
            return None
        return read_files(
            self.spark, unprocessed, draft.scratch, max(last_ids.values(), default=0)
        )

    def _has_table(self) -> bool:
        path = table_path(self.location, LINES_TABLE)
        return self.assigned is None and FileSystem(self.spark, path).exists(path)

    def _table_lines(self, feeds: Sequence[str]) -> DataFrame:
        return read_table(self.spark, self.location, LINES_TABLE).filter(
            F.col("feed").isin(*feeds)
        )

    def _sort_files(
        self, feeds: Sequence[str]
    ) -> tuple[dict[ListedFile, str], dict[str, str]]:
        """Return the readable files mapped to their feeds, and skip reasons keyed by file name."""
        readable = {}
        skipped = {
            name: "missing"
            for name, feed in (self.assigned or {}).items()
            if feed in feeds
        }
        for file in FileSystem(self.spark, self.location).listing(self.location):
            should_infer = self.assigned is None
            feed = (
                infer_feed_from_file_name(file.name, feeds)
                if should_infer
                else self.assigned.get(file.name)
            )
            if feed is None or file.is_hidden:
                skipped[file.name] = "unassigned" if feed is None else "hidden"
            elif feed in feeds:
                readable[file] = feed
        return readable, skipped

    def _note_skipped(
        self, draft: Draft, skipped: dict[str, str], ingested: set[str]
    ) -> None:
        """Update the skipped files table. A file stays listed until a run ingests it."""
        layer = draft.layer
        existing = (
            dict(layer.table(SKIPPED_FILES).collect()) if SKIPPED_FILES in layer else {}
        )
        updated = {
            name: reason
            for name, reason in (existing | skipped).items()
            if name not in ingested
        }
        if updated != existing or SKIPPED_FILES not in layer:
            skipped_df = create_local_df(
                self.spark, sorted(updated.items()), SKIPPED_SCHEMA
            )
            draft.replace({SKIPPED_FILES: skipped_df.coalesce(1)})
