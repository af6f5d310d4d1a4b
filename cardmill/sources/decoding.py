"""Decode coded CSV headers such as `03-01` into column names.

Each file is decoded using its own header, so reordered, padded, missing and extra columns are resolved by name.
Headers are untrusted input, so they are never interpolated into SQL.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.text import strip
from cardmill.operators.columns import typed_literal, let
from cardmill.operators.joins import (
    ROW_BYTES,
    broadcast_if_small,
    lookup_join,
    materialize_and_broadcast_if_small,
)
from cardmill.sources import landing
from cardmill.sources.column_map import Feed
from cardmill.sources.folder import (
    read_large_file_blocks,
    read_landing_folder,
    filter_whole_files,
)
from cardmill.sources.landing import MALFORMED, inspect_files, split_records
from cardmill.sources.large_csv import inspect_blocks
from cardmill.sources.tables import FILE_POSITION, ROW_POSITION
from cardmill.workspace import checkpoint_with_metrics

# Maps a header field to a column name. Rows must include their feed's `table_id` and `codes` columns.
DecodingRule = Callable[[Column], Column]

# Files larger than this many bytes have their records decoded and written by multiple tasks.
BYTES_PER_TASK = 4 << 20

_FEEDS_BY_FILE = "map<string,array<struct<table_id:string,table_name:string,codes:map<string,string>>>>"


class UnreadableFile(ValueError):
    """Raised when a file is empty or malformed, so none of its records may be used."""


def by_suffix(header: Column) -> Column:
    """Look up the code after the header's last `-`, ignoring the prefix. Fall back to the unchanged header."""
    return F.coalesce(
        F.try_element_at("codes", F.substring_index(header, "-", -1)), header
    )


def by_key(header: Column) -> Column:
    """Look up the code if the header is exactly `<table id>-<code>`. Fall back to the stripped header."""
    prefix = F.concat("table_id", F.lit("-"))
    code = F.when(header.startswith(prefix), F.substr(header, F.length(prefix) + 1))
    return F.coalesce(F.try_element_at("codes", code), strip(header))


def inspect_feeds(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Inspect each file once per feed matching its name, adding the feed's `table_id`, `table_name` and `codes`."""
    return inspect_files(_with_feeds(files_df, feeds))


def decode_headers(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Decode every header field of the readable files with both rules.

    If several feeds match a file, the one with the lowest table id is used.
    """
    feed_by_file = {
        feed.file_name: feed
        for feed in sorted(feeds, key=lambda feed: feed.table_id, reverse=True)
    }
    inspected_df = inspect_feeds(files_df, list(feed_by_file.values()))
    fields_df = inspected_df.select(
        "file_id", "table_id", "codes", F.posexplode("header").alias("place", "header")
    )
    return fields_df.select(
        "file_id",
        (F.col("place") + 1).alias("field_no"),
        "header",
        by_suffix(F.col("header")).alias("by_suffix"),
        by_key(F.col("header")).alias("by_key"),
    )


def scan_feed(
    files_df: DataFrame,
    feed: Feed,
    rule: DecodingRule,
    columns: Sequence[str],
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse a feed's records into the given columns. Only records from large files are shuffled.

    `metadata_cols` lists the `inspect_files` output columns to include on every record.
    """

    def prepare_files(df: DataFrame) -> DataFrame:
        readable_df = inspect_feeds(df, [feed]).filter(
            F.col("state") == landing.READABLE
        )
        return readable_df.withColumn("places", _column_indices(rule, columns))

    has_large_files = not files_df.filter(
        (F.col("file_name") == feed.file_name) & _is_large()
    ).isEmpty()
    return _select_fields(
        _parse_file_records(files_df, prepare_files, has_large_files, metadata_cols),
        columns,
        metadata_cols,
    )


def scan_blocks(
    blocks: DataFrame, feed: Feed, rule: DecodingRule, columns: Sequence[str]
) -> DataFrame:
    """Parse a feed like `scan_feed`, but from files split into blocks in the format `inspect_blocks` expects."""
    inspected_df, parts_df = inspect_blocks(blocks)
    inspected_df = _with_feeds(
        inspected_df.withColumn("file_name", F.lit(feed.file_name)), [feed]
    )
    return _select_fields(
        _parse_part_records(parts_df, inspected_df, rule, columns), columns
    )


def scan_large_csv(
    spark: SparkSession, path: str, feed: Feed, rule: DecodingRule = by_suffix
) -> DataFrame:
    """Read a single CSV file, regardless of size or name, as a decoded extract that is ready for cleaning."""
    delivery = Delivery(
        read_landing_folder(spark, path).withColumn("file_name", F.lit(feed.file_name)),
        [feed],
        rule,
    )
    if not delivery.has_records_for(feed):
        raise UnreadableFile(
            f"{path}: {delivery.files.select(landing.describe_file_error()).first()[0]}."
        )
    return delivery.table(feed)


class Delivery:
    """The landing files of several feeds, inspected once. Each table's schema is the union of its files' columns.

    Only the inspection results in `files` are checkpointed; table records are parsed from the raw bytes.
    """

    def __init__(self, files_df: DataFrame, feeds: Sequence[Feed], rule: DecodingRule):
        self._whole = filter_whole_files(files_df)
        self._rule = rule
        self._parts = None
        inspected_df = inspect_feeds(
            self._whole.withColumn("is_large", _is_large()), feeds
        ).drop("content", "text")
        blocks = read_large_file_blocks(
            files_df.filter(F.col("file_name").isin([feed.file_name for feed in feeds]))
        )
        if blocks is not None:
            split_files_df, self._parts = inspect_blocks(blocks)
            self._in_parts = _with_feeds(
                split_files_df.join(files_df.select("file_id", "file_name"), "file_id"),
                feeds,
            )
            inspected_df = inspected_df.unionByName(
                self._in_parts, allowMissingColumns=True
            )
        is_malformed = F.col("state") == MALFORMED
        self.files, metrics = checkpoint_with_metrics(
            inspected_df.withColumn("names", F.transform("header", rule)).drop(
                "header", "codes"
            ),
            malformed=F.count_if(is_malformed),
            with_large_files=F.collect_set(
                F.when(F.col("is_large"), F.col("table_id"))
            ),
        )
        malformed_df = self.files.filter(is_malformed).select("file_id")
        self._malformed = broadcast_if_small(
            malformed_df, metrics["malformed"] * ROW_BYTES
        )
        self._with_large_files = metrics["with_large_files"]
        self._found = _collect_decoded_names(self.files)

    def has_records_for(self, feed: Feed) -> bool:
        """Return whether the feed has a readable file, even one that contains only a header."""
        return feed.table_id in self._found

    def files_of(self, feed: Feed) -> DataFrame:
        """Return the inspection results for a feed's files."""
        return self.files.filter(F.col("table_id") == feed.table_id)

    def table(self, feed: Feed) -> DataFrame:
        """Return a feed's records as strings, with their file position and the union of its files' columns.

        If the feed has no readable file, return an empty DataFrame with its mapped columns.
        """
        source_cols = dict.fromkeys(self._found.get(feed.table_id, feed.mapped_columns))
        columns = list(
            dict.fromkeys(
                [
                    *(name for name in feed.mapped_columns if name in source_cols),
                    *source_cols,
                ]
            )
        )

        def prepare_files(df: DataFrame) -> DataFrame:
            text_df = landing.with_decoded_text(
                _with_feeds(df, [feed]).join(self._malformed, "file_id", "left_anti")
            )
            with_header_df = text_df.withColumn(
                "header", landing.first_record_fields(F.col("text"))
            )
            return with_header_df.withColumn(
                "places", _column_indices(self._rule, columns)
            )

        records_df = _parse_file_records(
            self._whole, prepare_files, feed.table_id in self._with_large_files
        )
        if self._parts is not None:
            feed_files_df = self._in_parts.filter(F.col("table_id") == feed.table_id)
            records_df = records_df.unionByName(
                _parse_part_records(self._parts, feed_files_df, self._rule, columns)
            )
        return _select_fields(records_df, column_names(columns, feed))


def column_names(decoded: Sequence[str], feed: Feed) -> list[str]:
    """Return a unique column name for each decoded header.

    Spark column names are case-insensitive, so a collision such as `ID` with `id`, or a name reserved by this
    library, gets a numeric suffix. Mapped names and `id` reserve their exact casing even if no file has them.
    """
    used_names = {*FILE_POSITION, *ROW_POSITION}
    canonical_names = {name.lower(): name for name in ("id", *feed.mapped_columns)}
    names = []
    for name in decoded:
        base_name = f"column{name}" if not name or name.startswith("_") else name
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        available = (
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        names.append(
            next(
                candidate
                for candidate in available
                if canonical_names.get(candidate.lower(), candidate) == candidate
            )
        )
        used_names.add(names[-1].lower())
    return names


def _with_feeds(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    feeds_by_file = defaultdict(list)
    for feed in feeds:
        if feed.file_name is not None:
            feeds_by_file[feed.file_name].append(asdict(feed))
    matching_feeds = F.try_element_at(
        typed_literal(feeds_by_file, _FEEDS_BY_FILE), "file_name"
    )
    return files_df.filter(F.col("file_name").isin(list(feeds_by_file))).select(
        "*", F.inline(matching_feeds)
    )


def _collect_decoded_names(files_df: DataFrame) -> dict[str, list[str]]:
    """Collect each table's decoded column names, most frequent first. The driver needs them to build the schema."""
    fields_df = files_df.select(
        "table_id", F.posexplode("names").alias("place", "name")
    )
    counts_df = fields_df.groupBy("table_id", "name").agg(
        F.count("*").alias("files"), F.min("place").alias("place")
    )
    names_by_table = defaultdict(list)
    for row in sorted(
        counts_df.collect(), key=lambda row: (-row.files, row.place, row.name)
    ):
        names_by_table[row.table_id].append(row.name)
    return dict(names_by_table)


def _is_large() -> Column:
    return F.octet_length("content") > BYTES_PER_TASK


def _column_indices(rule: DecodingRule, columns: Sequence[str]) -> Column:
    """Return each column's index in the decoded `header`, or -1 if missing. Duplicates resolve to the first match."""

    def find_indices(names: Column) -> Column:
        return F.transform(
            typed_literal(columns, "array<string>"),
            lambda name: F.array_position(names, name) - 1,
        )

    return let(F.transform("header", rule), find_indices).cast("array<int>")


def _parse_file_records(
    files_df: DataFrame,
    prepare_files: Callable[[DataFrame], DataFrame],
    has_large_files: bool,
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse whole files into records. `prepare_files` must filter to readable files and add `text` and `places`."""
    if not has_large_files:
        return split_records(prepare_files(files_df), "places", *metadata_cols)
    large_file_records_df = split_records(
        prepare_files(files_df.filter(_is_large())),
        "places",
        *metadata_cols,
        spread=True,
    )
    return split_records(
        prepare_files(files_df.filter(~_is_large())), "places", *metadata_cols
    ).unionByName(large_file_records_df)


def _parse_part_records(
    parts_df: DataFrame,
    inspected_df: DataFrame,
    rule: DecodingRule,
    columns: Sequence[str],
) -> DataFrame:
    indices_df = materialize_and_broadcast_if_small(
        inspected_df.select("file_id", _column_indices(rule, columns).alias("places")),
        4 * len(columns),
    )
    return split_records(
        lookup_join(parts_df, indices_df, "file_id", "inner"), "places"
    )


def _select_fields(
    records_df: DataFrame, columns: Sequence[str], metadata_cols: Sequence[str] = ()
) -> DataFrame:
    fields = F.col("fields")
    field_indices = F.col("places")
    values = (F.get(fields, field_indices[index]) for index in range(len(columns)))
    return records_df.select(*FILE_POSITION, *metadata_cols, *values).toDF(
        *FILE_POSITION, *metadata_cols, *columns
    )
