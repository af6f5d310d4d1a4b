"""Parquet tables with atomic overwrite, append and upsert operations."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.operators.dedup import last_per_key
from cardmill.sinks.commits import CommitLog, encode_folder_name

BATCH_COLUMN = "_batch"
# Parquet compression codec for large tables that gain another full snapshot on every run.
COMPACT_CODEC = "zstd"

# Writes a DataFrame under a table name and returns the written data.
TableWriter = Callable[[str, DataFrame], DataFrame]


def write_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `df` as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_table_writer(base_dir: str, compression: str | None = None) -> TableWriter:
    """Return a writer that saves each table to `<base_dir>/<name>`, for tables that are committed together."""
    return lambda name, df: write_parquet(df, f"{base_dir}/{name}", compression)


class StoredTable(ABC):
    """Base class for a Parquet table `name` stored under the directory `destination`."""

    def __init__(self, spark: SparkSession, destination: str, name: str):
        self.spark = spark
        self.commits = CommitLog(spark, f"{destination}/{encode_folder_name(name)}")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.commits.exist()

    def has(self, label: str | int) -> bool:
        """Return whether the write with this label has been committed."""
        return self.commits.find(label) is not None

    def part(self, label: str | int) -> DataFrame:
        """Read the rows committed under this label."""
        return self._read([self.commits.find(label)])

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._read(self._folders_in_use())

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and abandoned writes, safe to delete while no job uses the table."""
        return self.commits.folders_other_than(self._folders_in_use())

    @abstractmethod
    def _folders_in_use(self) -> list[str]:
        """List the committed directories that make up the table's current state."""

    def _write(
        self, df: DataFrame, label: str | int, compression: str | None = None
    ) -> DataFrame:
        """Write `df` under a label unless it is already committed, and return the rows stored under that label."""
        if self.has(label):
            return self.part(label)
        path = self.commits.begin(label)
        written_df = write_parquet(df, path, compression)
        self.commits.commit(path)
        return written_df

    def _read(self, paths: Iterable[str | None]) -> DataFrame:
        paths = list(filter(None, paths))
        if not paths:
            raise FileNotFoundError(f"No table has been stored at {self.commits.root}.")
        return self.spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths)


class OverwriteTable(StoredTable):
    """A table that is fully overwritten by each write. Readers see the previous version until the write commits."""

    def replace(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(df, self.commits.next_number(), compression)

    def _folders_in_use(self) -> list[str]:
        return list(filter(None, [self.commits.latest()]))


class AppendTable(StoredTable):
    """An append-only table. Later writes may add columns to the schema."""

    def append(self, df: DataFrame, label: str | int | None = None) -> DataFrame:
        """Append `df` and return the stored rows. Idempotent per label: reusing one appends nothing."""
        return self._write(df, uuid.uuid4().hex if label is None else label)

    def read_as(
        self, schema: StructType | str, labels: Iterable[str | int] | None = None
    ) -> DataFrame:
        """Read all commits, or only those in `labels`, with an explicit schema to avoid schema merging."""
        paths = (
            self._folders_in_use() if labels is None else self.commits.find_all(labels)
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _folders_in_use(self) -> list[str]:
        return list(self.commits.finished().values())


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per non-null key, where a write stores only the changed rows.

    Reads merge these deltas into the latest full snapshot. Every `batches_per_copy`-th batch is compacted into
    a new snapshot to bound the read cost; this interval must not change over the table's lifetime. The
    `_batch` column records the batch that last wrote each row. Files are sorted by `sort_by`, if given, so that a
    filter on that column skips most of their row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        name: str,
        keys: Sequence[str],
        sort_by: str | None = None,
        batches_per_copy: int = 32,
    ):
        super().__init__(spark, destination, name)
        self.keys = list(keys)
        self.sort_by = sort_by
        self.batches_per_copy = batches_per_copy

    def last_batch(self) -> int:
        """Return the last committed batch number, or -1 if there is none."""
        return self.commits.next_number() - 1

    def upsert(
        self, df: DataFrame, batch: int | None = None, skip_empty: bool = False
    ) -> None:
        """Upsert `df`, which must have one row per key, as the given batch (by default, the next one).

        Batch numbers must increase; replaying one is a no-op. With `skip_empty`, an empty batch is not committed.
        """
        last_batch = self.last_batch()
        batch = last_batch + 1 if batch is None else batch
        if batch <= last_batch:
            return
        df = df.withColumn(BATCH_COLUMN, F.lit(batch).cast("bigint"))
        if last_batch >= 0 and self._generation(batch) != self._generation(last_batch):
            df = self._overlay(self.read(), df)
        path = self.commits.begin(batch)
        written_df = write_parquet(
            df.sortWithinPartitions(self.sort_by) if self.sort_by else df, path
        )
        if not (
            skip_empty and written_df.filter(F.col(BATCH_COLUMN) == batch).isEmpty()
        ):
            self.commits.commit(path)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._folders_in_use()
        base_df = self._read(paths[:1])
        delta_paths = paths[1:]
        if not delta_paths:
            return base_df
        delta_df = self.spark.read.schema(base_df.schema).parquet(*delta_paths)
        return self._overlay(
            base_df,
            (
                last_per_key(delta_df, self.keys, [BATCH_COLUMN])
                if delta_paths[1:]
                else delta_df
            ),
        )

    def written_after(self, batch: int) -> DataFrame:
        """Return every row version written after `batch`. The result may contain duplicates."""
        return self._read(self.commits.numbered(since=batch + 1).values()).filter(
            F.col(BATCH_COLUMN) > batch
        )

    def _folders_in_use(self) -> list[str]:
        return list(
            self.commits.numbered(
                since=self._generation(self.last_batch()) * self.batches_per_copy
            ).values()
        )

    def _generation(self, batch: int) -> int:
        """Return a batch's generation. The first batch of a generation holds the snapshot that the rest build on."""
        return batch // self.batches_per_copy

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return delta_df.unionByName(
            base_df.join(delta_df.select(*self.keys), self.keys, "left_anti")
        )


def replace_table(df: DataFrame, destination: str, name: str) -> DataFrame:
    """Overwrite the table `name` under `destination` and return the written rows."""
    return OverwriteTable(df.sparkSession, destination, name).replace(df)


def build_date_filter(df: DataFrame, date_col: str) -> Column:
    """Build a predicate that matches the distinct dates in the `date_col` column of `df`.

    Dates have bounded cardinality, so they are inlined as literals to let Parquet scans skip all other days.
    They are collected as epoch days, because Python dates are limited to the years 1 to 9999 and Spark's are not.
    """
    epoch_days = df.select(F.collect_set(F.unix_date(date_col))).first()[0]
    return F.col(date_col).isin(
        [F.date_from_unix_date(F.lit(epoch_day)) for epoch_day in epoch_days]
    )
