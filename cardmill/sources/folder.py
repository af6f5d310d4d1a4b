"""Read a landing folder, on any file system that Spark supports, into the file rows that ingest jobs consume."""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.columns import typed_literal, union_all
from cardmill.operators.joins import BROADCAST_BYTES, ROW_BYTES
from cardmill.operators.ordered import with_row_numbers
from cardmill.sinks.tables import AppendTable
from cardmill.sources.landing import BYTE_ORDER_MARK
from cardmill.workspace import to_scala_seq, checkpoint, checkpoint_with_metrics

# Maximum file size that one task loads whole. Larger files get a `location` instead and are read in blocks.
WHOLE_FILE_BYTES = 32 << 20
FILE_REGISTRY = "landed_files"

_FILE_IDENTITY_COLUMNS = ["path", "byte_count", "modified"]
_BLOCK_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "block_id": pa.int64(), "content": pa.binary()}
)

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    expected_names: Iterable[str] = (),
    destination: str | None = None,
) -> DataFrame:
    """Read a file, or a folder recursively, as rows of `file_id`, `file_name` and either `content` or `location`.

    File ids are assigned in path order, so deliveries that share a name belong in subfolders that sort by time.
    With a `destination`, the ids are persisted there: a file keeps its id while its path, size and modification
    time are unchanged, and new files get higher ids than all earlier ones. Each of `expected_names` that matches no
    file gets a row with a negative id and null content, which the audit trail records as a failed fetch.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    registry = AppendTable(spark, destination, FILE_REGISTRY) if destination else None
    listing, metrics = checkpoint_with_metrics(
        _assign_file_ids(_list_file_metadata(files), registry),
        size=F.sum(F.octet_length("path") + ROW_BYTES),
    )
    name = F.url_decode(
        F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
    is_large = F.col("byte_count") > WHOLE_FILE_BYTES
    is_empty = F.col("byte_count") == 0
    large_or_empty = listing.filter(is_large | is_empty).select(
        "file_id",
        name,
        F.when(is_empty, b"").alias("content"),
        F.when(is_large, F.col("path")).alias("location"),
    )
    loaded = _with_content(
        listing, files, lots=(metrics["size"] or 0) // BROADCAST_BYTES + 1
    )
    expected = spark.range(1, numPartitions=1).select(
        F.posexplode(typed_literal(sorted(set(expected_names)), "array<string>"))
    )
    missing = expected.select(
        (-1 - F.col("pos")).alias("file_id"), F.col("col").alias("file_name")
    )
    missing = missing.join(listing.select(name), "file_name", "left_anti")
    return large_or_empty.unionByName(
        loaded.select("file_id", name, "content"), True
    ).unionByName(missing, True)


def filter_whole_files(files: DataFrame) -> DataFrame:
    """Return the delivered files that are not read in blocks."""
    return (
        files.filter(F.col("location").isNull()).drop("location")
        if "location" in files.columns
        else files
    )


def read_large_file_blocks(files: DataFrame) -> DataFrame | None:
    """Read the exact bytes of files with a `location` as `file_id`, `block_id` and `content`; None if there are none.

    Spark splits each file into lines, which are reassembled into blocks. The text reader drops the byte order mark
    (BOM) and the trailing line feed, so the file size is used to determine which of them to restore.
    """
    large_files = (
        files.select("file_id", "location").dropna()
        if "location" in files.columns
        else None
    )
    # There is at most one location per `WHOLE_FILE_BYTES` of input, and Spark needs them all to plan the scan.
    locations = (
        [] if large_files is None else [row.location for row in large_files.collect()]
    )
    if not locations:
        return None
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(location)) for location in locations
    ]
    lines = files.sparkSession.read.text(escaped_paths, lineSep="\n").select(
        _normalize_uri("_metadata.file_path").alias("location"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary"),
    )
    lines = lines.join(F.broadcast(large_files), "location").select(
        "file_id", "start", "value"
    )
    blocks = checkpoint(
        lines.mapInArrow(_join_lines, "file_id long, block_id long, content binary")
    )

    sizes = files.sparkSession.read.format("binaryFile").load(escaped_paths)
    sizes = sizes.select(
        _normalize_uri("_metadata.file_path").alias("location"), "length"
    ).join(large_files, "location")
    bytes_read = blocks.groupBy("file_id").agg(
        F.sum(F.octet_length("content")).alias("found")
    )
    size_diffs = checkpoint(
        sizes.join(bytes_read, "file_id").withColumn(
            "lost", F.col("length") - F.col("found")
        )
    )
    bom = BYTE_ORDER_MARK.encode()
    bom_blocks = size_diffs.filter(F.col("lost") >= len(bom)).select(
        "file_id", F.lit(-1), F.lit(bom)
    )
    newline_blocks = size_diffs.filter(F.col("lost") % len(bom) == 1).select(
        "file_id", 2 * F.col("length") + 2, F.lit(b"\n")
    )
    return blocks.union(bom_blocks).union(newline_blocks)


def _list_file_metadata(files: DataFrame) -> DataFrame:
    """List each file's `path`, `byte_count` and `modified` time without reading its content."""
    spark = files.sparkSession
    # Reuse Spark's existing file listing, which includes the zero-byte files that its scan skips.
    input_files = to_scala_seq(spark, files._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    )
    modified = F.unix_millis("modificationTime")
    metadata = files.select(
        _normalize_uri("_metadata.file_path"), "length", modified
    ).toDF(*_FILE_IDENTITY_COLUMNS)
    return (
        paths.select(_normalize_uri("value").alias("path"))
        .join(metadata, "path", "left")
        .fillna(0)
    )


def _assign_file_ids(listing: DataFrame, registry: AppendTable | None) -> DataFrame:
    if registry is None or not registry.exists():
        numbered = with_row_numbers(listing, ["path"], "file_id")
        return numbered if registry is None else registry.append(numbered)
    known_files = registry.read()
    new_files = with_row_numbers(
        listing.join(known_files, _FILE_IDENTITY_COLUMNS, "left_anti"),
        ["path"],
        "file_id",
    )
    max_file_id = known_files.select(F.max("file_id")).first()[0] or 0
    new_files = registry.append(
        new_files.withColumn("file_id", F.col("file_id") + max_file_id)
    )
    return new_files.unionByName(
        known_files.join(listing, _FILE_IDENTITY_COLUMNS, "left_semi")
    )


def _with_content(listing: DataFrame, files: DataFrame, lots: int) -> DataFrame:
    """Join small files to their ids, using `lots` hash buckets small enough to broadcast so no content is shuffled."""
    small_files = files.filter(F.col("length") <= WHOLE_FILE_BYTES)
    contents = small_files.select(
        _normalize_uri("_metadata.file_path").alias("path"), "content"
    )
    bucket_filters = [
        F.pmod(F.xxhash64("path"), F.lit(lots)) == bucket for bucket in range(lots)
    ]
    ids = listing.select("path", "file_id")
    return union_all(
        contents.filter(in_bucket).join(F.broadcast(ids.filter(in_bucket)), "path")
        for in_bucket in bucket_filters
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a split's lines into one block per batch. The block id is twice its offset, plus 1 at a split's start."""
    current_split, offset = None, 0
    for batch in batches:
        for split, rows in groupby(
            zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0, 1)
        ):
            file_id, start = split
            is_new_split = split != current_split
            current_split = split
            offset = start if is_new_split else offset
            content = (b"" if is_new_split and not start else b"\n") + b"\n".join(
                line for *_, line in rows
            )
            yield pa.record_batch(
                [[file_id], [2 * offset + is_new_split], [content]],
                schema=_BLOCK_SCHEMA,
            )
            offset += len(content) + (is_new_split and not start)


def _normalize_uri(uri_column: str) -> Column:
    """Normalize `file:///x` to `file:/x`, since Spark uses both forms for the same location."""
    return F.regexp_replace(uri_column, r"\A(\w+):///", "$1:/")
