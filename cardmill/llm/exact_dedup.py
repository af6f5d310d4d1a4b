"""Exact deduplication by most-significant-digit (MSD) radix partitioning, comparing bytes rather than hashes.

A digit is a run of bytes. Each level splits every unresolved group by its members' next digit, and a group is resolved
once it has one member or its texts are exhausted. Digits widen at each level, so even very long texts need few levels.
The first level shuffles only a prefix of each text, which resolves most texts. Later levels carry the remaining
suffix to avoid rescanning the corpus. Buckets are counted with partial aggregation and joined back so that adaptive
query execution can split skewed partitions, which keeps a huge group of duplicates from landing in a single task.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.expressions import ascii_lower, null_to_empty
from cardmill.llm.selection import split_by_id
from cardmill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from cardmill.workspace import checkpoint, temporary_table

DIGIT_GROWTH = 16
MAX_DIGIT_WIDTH = 1 << 20


def mark_exact_copies(docs: DataFrame, first_digit: int = 256) -> DataFrame:
    """Return each row as a `document` struct, with its duplicate group's `keep_id` and `group_size` and a `kept` flag.

    Texts are duplicates if they are identical after ASCII lowercasing. Null equals empty, and there is no length
    limit. Exactly one row per group is kept, one with the largest `doc_id`; null ids rank lowest. Repeated rows are
    ordinary duplicates, and rows with the same id but different text are treated independently.
    """
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    prefixes = docs.select(
        "doc_id",
        ascii_lower(F.substring(null_to_empty(), 1, first_digit))
        .cast("binary")
        .alias("digit"),
    )
    shared_prefixes = prefixes.groupBy("digit").count().filter(F.col("count") > 1)
    candidates, unique_rows = split_by_id(
        rows, lookup_join(prefixes, shared_prefixes, "digit", "left_semi")
    )

    candidates = checkpoint(
        candidates.withColumn("row", F.monotonically_increasing_id())
    )
    texts = candidates.select(
        "row",
        "doc_id",
        ascii_lower(null_to_empty("document.text")).cast("binary").alias("rest"),
    )
    dedup_results = _radix_partition(texts, first_digit * DIGIT_GROWTH)
    singletons = unique_rows.select(
        "document", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long"), F.lit(True)
    )
    return (
        candidates.join(dedup_results, "row")
        .select("document", "keep_id", "group_size", "kept")
        .union(singletons)
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Drop the duplicates identified by `mark_exact_copies`, preserving all columns."""
    return mark_exact_copies(docs).filter("kept").select("document.*")


def _radix_partition(texts: DataFrame, width: int) -> DataFrame:
    """Split groups by digits of `rest` until all are resolved; return `keep_id`, `group_size` and `kept` per `row`."""
    texts = texts.withColumn("group", F.lit(0).cast("long"))
    resolved = []
    with ExitStack() as stack:
        while not resolved or not texts.isEmpty():
            level = stack.enter_context(
                temporary_table(texts.sparkSession, _split_groups(texts, width))
            )
            resolved.append(level.filter("closed").select("row", "doc_id", "group"))
            texts, width = level.filter(~F.col("closed")), min(
                width * DIGIT_GROWTH, MAX_DIGIT_WIDTH
            )
        members = reduce(DataFrame.union, resolved)
        groups = members.groupBy("group").agg(
            F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("n")
        )
        dedup_results = lookup_join(members, groups, "group").select(
            "row",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("n").alias("group_size"),
            (F.col("row") == F.col("keeper.row")).alias("kept"),
        )
        return materialize_and_broadcast_if_small(dedup_results)


def _split_groups(texts: DataFrame, width: int) -> DataFrame:
    """Run one radix level: split each `group` by the next `width` bytes, using a subgroup's largest `row` as its id."""
    digits = texts.select(
        "row",
        "doc_id",
        "group",
        F.substring("rest", 1, width).alias("digit"),
        (F.length("rest") < width).alias("ended"),
        F.substr("rest", F.lit(width + 1)).alias("rest"),
    )
    buckets = digits.groupBy("group", "digit").agg(
        F.max("row").alias("bucket"), F.count("*").alias("members")
    )
    is_resolved = F.col("ended") | (F.col("members") == 1)
    return lookup_join(digits, buckets, ["group", "digit"]).select(
        "row",
        "doc_id",
        F.col("bucket").alias("group"),
        is_resolved.alias("closed"),
        F.when(~is_resolved, F.col("rest")).alias("rest"),
    )
