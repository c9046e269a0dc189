"""Output tables that remain consistent across reruns, interruptions and replays."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, substring_index
from pyspark.sql.types import StructType

from headword.folder import HadoopDirectory
from headword.plans.joins import fits_broadcast
from headword.plans.ranking import max_row_per_key
from headword.sources.commits import Commit, CommitLog

# Commit labels, used in commit directory names.
SNAPSHOT = "snapshot"
CHANGE = "change"
MICRO_BATCH = "portion"
MERGED_FROM = "mergedfrom"

LAYOUT_FILE = "_layout.json"
# Deltas are compacted into a new snapshot once they reach this count and this size relative to the
# previous snapshot, which keeps the total data rewritten proportional to the data ingested.
COMPACT_AFTER_CHANGES = 16
COMPACTION_THRESHOLD_RATIO = 0.25
# Appended directories are merged up to this size, so their count scales with data volume, not micro-batch count.
SMALL_FOLDER_BYTES = 128 * 1024**2
# By default the JSON reader rejects strings longer than 20 million characters.
READ_OPTIONS = {"json": {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}}


@dataclass(frozen=True)
class _Layout:
    """Table metadata for reads. Rows with the same ``key`` are either summed or deduplicated to the latest."""

    schema: dict
    file_format: str = "parquet"
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    summed: bool = False

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple commits into one row per key. ``_commit`` holds each row's commit number."""
        columns = rows.drop("_commit").columns
        if self.summed:
            sum_exprs = [
                F.sum(name).alias(name) for name in columns if name not in self.key
            ]
            return rows.groupBy(*self.key).agg(*sum_exprs).select(*columns)
        return max_row_per_key(rows, self.key, [*self.newest_by, "_commit"]).select(
            *columns
        )


def _commit_number() -> Column:
    """Extract a row's commit number from the prefix of its source directory name."""
    return substring_index(
        substring_index("_metadata.file_path", "/", -2), "-", 1
    ).cast("long")


class Table:
    """A merge-on-read table stored as a snapshot plus subsequent deltas, each in its own subdirectory.

    Writes are atomic, and their cost depends only on the rows written. A write with a micro-batch ID
    (``portion``) is skipped if that micro-batch is already committed. Old snapshots are never
    deleted; :meth:`superseded_folders` lists them for external retention management.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._log = CommitLog(HadoopDirectory(spark, path), "_commits")

    def exists(self) -> bool:
        return bool(self._log.commits())

    def portions(self) -> set[int]:
        """Return the IDs of the committed micro-batches."""
        labels = (commit.label for commit in self._log.commits())
        return {
            int(label.removeprefix(MICRO_BATCH))
            for label in labels
            if label.startswith(MICRO_BATCH)
        }

    def current_folders(self) -> list[str]:
        """Return the active directories. A replace or compaction leaves a single directory of plain files."""
        return [commit.path for commit in self._current()]

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by a later snapshot or merge."""
        active_commits = set(self._current())
        return [
            commit.path
            for commit in self._log.commits()
            if commit not in active_commits
        ]

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        base, *deltas = commits = self._current()
        layout = self._layout(commits[-1])
        if not deltas or not layout.key:
            return self._load(commits, layout)
        base_df = self._load([base], layout).withColumn("_commit", lit(base.number))
        delta_df = self._load(deltas, layout).withColumn("_commit", _commit_number())
        key = struct(*layout.key)
        delta_keys = delta_df.select(key.alias("_key"))
        if not fits_broadcast(delta_keys):
            return layout.merge(base_df.unionByName(delta_df))
        # Broadcast the delta keys while they are small enough, so that unchanged base rows avoid a shuffle.
        matched_df, unmatched_df = (
            base_df.join(broadcast(delta_keys), key == col("_key"), how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.drop("_commit").unionByName(
            layout.merge(matched_df.unionByName(delta_df))
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        """Atomically overwrite the table with ``rows``. Readers see the old data until the write commits."""
        self._write(
            rows, SNAPSHOT, _Layout(rows.schema.jsonValue(), file_format), partition_by
        )
        return self

    def append(self, rows: DataFrame, *, portion: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._change(rows, portion, _Layout(rows.schema.jsonValue()))

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        portion: int | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. An existing row with a greater ``newest_by`` is kept."""
        self._change(
            rows,
            portion,
            _Layout(rows.schema.jsonValue(), key=key, newest_by=newest_by),
        )

    def increment(
        self, rows: DataFrame, key: Sequence[str], *, portion: int | None = None
    ) -> None:
        """Add the values in ``rows``, which must be unique by key, to the stored totals."""
        self._change(
            rows, portion, _Layout(rows.schema.jsonValue(), key=key, summed=True)
        )

    def compact(self) -> Table:
        """Compact all deltas into a new snapshot that any Parquet reader can read directly."""
        commits = self._current()
        if len(commits) > 1:
            self._write(self.read(), SNAPSHOT, self._layout(commits[-1]))
        return self

    def _current(self) -> list[Commit]:
        commits = self._log.commits()
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        start = max(
            (index for index, commit in enumerate(commits) if commit.label == SNAPSHOT),
            default=0,
        )
        active_commits = []
        for commit in commits[start:]:
            if commit.label.startswith(MERGED_FROM):
                first_merged = int(commit.label.removeprefix(MERGED_FROM))
                while active_commits and active_commits[-1].number >= first_merged:
                    active_commits.pop()
            active_commits.append(commit)
        return active_commits

    def _layout(self, commit: Commit) -> _Layout:
        return _Layout(
            **json.loads(
                HadoopDirectory(self.spark, commit.path).read_file(LAYOUT_FILE)
            )
        )

    def _load(self, commits: list[Commit], layout: _Layout) -> DataFrame:
        reader = self.spark.read.format(layout.file_format).options(
            **READ_OPTIONS.get(layout.file_format, {})
        )
        return reader.schema(StructType.fromJson(layout.schema)).load(
            [commit.path for commit in commits]
        )

    def _write(
        self,
        rows: DataFrame,
        label: str,
        layout: _Layout,
        partition_by: Sequence[str] = (),
    ) -> None:
        with self._log.writing(label) as commit_dir:
            rows.write.save(
                commit_dir.path,
                format=layout.file_format,
                partitionBy=list(partition_by) or None,
            )
            commit_dir.create_file(LAYOUT_FILE, json.dumps(asdict(layout)))

    def _change(self, rows: DataFrame, portion: int | None, layout: _Layout) -> None:
        if portion in self.portions():
            # A replayed micro-batch must still be evaluated so that the stream commits its state.
            rows.write.save(format="noop", mode="append")
            return
        self._write(
            rows, CHANGE if portion is None else f"{MICRO_BATCH}{portion}", layout
        )
        if not layout.key:
            self._merge_small_folders(layout)
        elif self._compaction_is_due():
            self.compact()

    def _merge_small_folders(self, layout: _Layout) -> None:
        commits = self._current()
        if len(commits) % COMPACT_AFTER_CHANGES:
            return
        commit_sizes = (
            (commit, HadoopDirectory(self.spark, commit.path).size())
            for commit in reversed(commits)
        )
        small_commits = [
            commit
            for commit, _ in takewhile(
                lambda pair: pair[1] < SMALL_FOLDER_BYTES, commit_sizes
            )
        ]
        if len(small_commits) > 1:
            self._write(
                self._load(small_commits, layout),
                f"{MERGED_FROM}{small_commits[-1].number}",
                layout,
            )

    def _compaction_is_due(self) -> bool:
        base, *deltas = self._current()
        if not deltas or len(deltas) % COMPACT_AFTER_CHANGES:
            return False
        delta_bytes = sum(
            HadoopDirectory(self.spark, delta.path).size() for delta in deltas
        )
        return (
            delta_bytes
            >= COMPACTION_THRESHOLD_RATIO
            * HadoopDirectory(self.spark, base.path).size()
        )
