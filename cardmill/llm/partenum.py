"""PartEnum signatures for Jaccard joins (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are assigned to size bands whose upper bounds are powers of two. A similar pair is matched in the band of its
smaller set, where it differs in at most k features. Each band hashes the feature domain into more than k / 2 groups
of three parts, and a set gets one signature for its features in each pair of a group's parts. It takes two
differences to change all signatures of a group, so a similar pair is guaranteed to share at least one.

Slightly more groups are used than required, so a similar pair is guaranteed to share 1 + `spare` signatures. Each
set can therefore prune its first `spare` signatures under any global ordering. The least selective are pruned: empty
signatures first, then the most frequent, which prevents boilerplate from generating candidates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.arrays import (
    GOLDEN_GAMMA,
    first_occurrence_mask,
    duplicate_mask,
    mix64,
    positions_in_runs,
    run_starts,
)
from cardmill.llm.texts import map_batches, iter_text_slices, hash_words
from cardmill.operators.joins import lookup_join

PARTS = 3
# A task sorts the signatures of about this many shingles at a time.
SHINGLES_PER_TASK = 2_000_000

_ENTRY_FIELDS = {
    "signature": "long",
    "doc_id": "long",
    "size": "int",
    "spare": "int",
    "repeated": "boolean",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard index of `percent` or more."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `width` words produces a single shingle, or none if it has no words.
        """
        word_hashes, word_counts = hash_words(texts)
        # Zero-pad each text so shingles never cross a document boundary.
        starts = run_starts(word_counts + self.width)
        padded = np.zeros(len(word_hashes) + self.width * len(texts), np.uint64)
        padded[np.repeat(starts, word_counts) + positions_in_runs(word_counts)] = (
            word_hashes
        )
        shingles = padded[: len(padded) - self.width]
        for offset in range(1, self.width):
            shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + len(shingles)]
        shingles, ends = mix64(shingles), starts + np.maximum(
            word_counts - self.width + 1, word_counts > 0
        )
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return [values[first_occurrence_mask(values)] for values in sorted_shingles]

    def holds(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and sum of set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )


def compute_signatures(
    sets: Sequence[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of signature hash, set index, and how many more signatures that set may prune."""
    sizes = np.array([len(features) for features in sets])
    min_band = _size_band(-(-sizes * percent // 100))
    max_band = _size_band(sizes)
    set_idx = np.repeat(np.arange(len(sets)), max_band - min_band + 1)
    size = sizes[set_idx]
    upper_bound = 1 << min_band[set_idx] + positions_in_runs(max_band - min_band + 1)

    n_groups = upper_bound * (100 - percent) // percent * 9 // 16 + 4
    max_match_size = np.where(size <= upper_bound, size * 100 // percent, upper_bound)
    max_distance = (100 - percent) * (size + max_match_size) // (100 + percent)
    # The first difference in a group changes two of its signatures; a second can change the third.
    spare = (
        PARTS * n_groups
        - np.minimum(2 * max_distance, max_distance + n_groups)
        - (size > 0)
    )

    n_cells = PARTS * n_groups
    features = np.concatenate([sets[i] for i in set_idx])
    cell_offsets = run_starts(n_cells)
    cell_idx = np.repeat(cell_offsets, size) + (
        (features >> 33).view(np.int64) * np.repeat(n_cells, size) >> 31
    )
    cell_sums = np.zeros(n_cells.sum(), np.uint64)
    np.add.at(cell_sums, cell_idx, features)
    pair_sums = (
        np.repeat(sum(cell_sums[part::PARTS] for part in range(PARTS)), PARTS)
        - cell_sums
    )
    hashes = pair_sums + mix64(
        (positions_in_runs(n_cells) + np.repeat(upper_bound << 32, n_cells)).view(
            np.uint64
        )
    )

    entry_idx = np.repeat(np.arange(len(set_idx)), n_cells)
    empty_idx = np.flatnonzero(pair_sums == 0)
    n_empty = np.bincount(entry_idx[empty_idx], minlength=len(set_idx))
    pruned_idx = empty_idx[positions_in_runs(n_empty) < spare[entry_idx[empty_idx]]]
    entry_idx = np.delete(entry_idx, pruned_idx)
    return (
        np.delete(hashes, pruned_idx).view(np.int64),
        set_idx[entry_idx],
        np.maximum(spare - n_empty, 0)[entry_idx],
    )


def find_shared_signatures(
    texts: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return each `signature` shared by multiple texts, one row per `doc_id`, with the set's `size` and `spare`.

    Nearly all signatures are unique, so they are packed into arrays for the shuffle and filtered right after it.
    `n_shingles` is the total shingle count of `texts` and determines the number of partitions.
    """
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_shingles // SHINGLES_PER_TASK + 1,
    )
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _ENTRY_FIELDS.items()
    )
    # An entry's bucket depends on its slice, so a retried task must read its texts in the same order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    packed = map_batches(
        sorted_texts,
        partial(_bucket_signatures, similarity, n_buckets),
        f"bucket int, {array_fields}",
    )
    entry_schema = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_FIELDS.items())
    return (
        packed.repartitionById(n_buckets, "bucket")
        .mapInArrow(_filter_repeated_signatures, entry_schema)
        .drop("repeated")
    )


def build_candidate_groups(shared_signatures: DataFrame) -> DataFrame:
    """Return (`anchor`, `doc_id`, `size`) rows such that any two similar documents share an anchor.

    A signature's anchor is its minimum `doc_id`. Near duplicates share many signatures but few anchors, so each
    document is fetched for comparison only a few times rather than once per signature.
    """
    signature_stats = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("anchor")
    )
    frequency_window = Window.partitionBy("doc_id", "spare").orderBy(
        F.desc("holders"), "signature"
    )
    ranked = lookup_join(shared_signatures, signature_stats, "signature").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return (
        ranked.filter(F.col("rank") > F.col("spare"))
        .select("anchor", "doc_id", "size")
        .distinct()
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest b such that size <= 2 ** b."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


def _bucket_signatures(
    similarity: SimilarityConfig, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures of each slice of texts, packed into one row of arrays per bucket.

    Signatures that repeat within a slice are flagged. One entry is partitioned by signature so that entries from
    other slices can match it. The rest are already known duplicates and are partitioned by document to avoid skew
    from hot signatures.
    """
    for rows, texts in iter_text_slices(batches):
        sets = similarity.shingle_sets(texts)
        hashes, set_idx, spare = compute_signatures(sets, similarity.percent)
        order = np.argsort(hashes)
        is_repeated, is_first = np.empty((2, len(hashes)), bool)
        is_repeated[order], is_first[order] = duplicate_mask(
            hashes[order]
        ), first_occurrence_mask(hashes[order])
        doc_ids = rows["doc_id"].to_numpy()[set_idx]
        sizes = np.array([len(features) for features in sets], np.int32)[set_idx]

        bucket = (
            mix64(np.where(is_first, hashes, doc_ids).view(np.uint64)) % n_buckets
        ).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(first_occurrence_mask(bucket[order]))
        offsets = np.append(starts, len(order)).astype(np.int32)
        columns = (hashes, doc_ids, sizes, spare.astype(np.int32), is_repeated)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column[order]) for column in columns
        ]
        yield pa.record_batch(
            [bucket[order][starts].astype(np.int32), *list_arrays],
            names=["bucket", *_ENTRY_FIELDS],
        )


def _filter_repeated_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream the entries of a bucket whose signature repeats, keeping only distinct signatures in memory."""
    unmatched_batches = []
    repeated_hashes = np.empty(0, np.int64)
    for new_batches in _unpack_entries(batches):
        entries = pa.Table.from_batches(unmatched_batches + new_batches)
        hashes = np.concatenate([entries["signature"].to_numpy(), repeated_hashes])
        order = np.argsort(hashes)
        is_repeated = np.empty(len(hashes), bool)
        is_repeated[order] = duplicate_mask(hashes[order])
        is_repeated = is_repeated[: len(entries)] | entries["repeated"].to_numpy()
        yield from entries.filter(is_repeated).to_batches()
        unmatched_batches = entries.filter(~is_repeated).to_batches()
        repeated_hashes = np.sort(
            np.concatenate([repeated_hashes, hashes[: len(entries)][is_repeated]])
        )
        repeated_hashes = repeated_hashes[first_occurrence_mask(repeated_hashes)]


def _unpack_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Flatten packed rows and buffer the entries into chunks large enough to sort efficiently."""
    buffer = []
    for batch in batches:
        buffer.append(
            pa.record_batch({name: batch[name].flatten() for name in _ENTRY_FIELDS})
        )
        if sum(map(len, buffer)) >= SHINGLES_PER_TASK:
            yield buffer
            buffer = []
    if buffer:
        yield buffer
