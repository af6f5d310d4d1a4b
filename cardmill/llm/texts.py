"""Pass texts to Python tasks in size-bounded slices and split them into words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.llm.arrays import GOLDEN_GAMMA, mix64, positions_in_runs, run_starts

# Approximate amount of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 2 << 20
# Maximum number of words cached per task (about 80 MB).
CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 64

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as the bytes that `iter_text_slices` expects. Nulls become empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("text")
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of consecutive rows as (batch without `text`, untruncated `text` values) pairs."""
    for batch in filter(len, batches):
        slice_ids = (
            run_starts(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
            // SLICE_BYTES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            rows = batch.slice(start, end - start)
            yield rows.drop_columns("text"), rows["text"].to_pylist()


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow` with a batch size suited to text data.

    By default Spark sends batches of up to 64 MB, which both the JVM and Python buffer several times off-heap.
    This lowers the session's limit to `SLICE_BYTES` unless a limit is already configured.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return rows.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Iterable[Sequence]],
    schema: str,
    keep: Sequence[str | Column] = ("doc_id",),
    text: Column | None = None,
) -> DataFrame:
    """Map each row of `docs` to the `keep` columns followed by the columns `func` returns, without a shuffle.

    `func` receives the values of the binary column `text`, which defaults to the document's text. Each task has
    its own copy of `func`, so it can safely hold a cache.
    """
    source = docs.select(*keep, encode_utf8() if text is None else text.alias("text"))
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                rows.columns + columns, names=rows.column_names + added_schema.names
            )

    return map_batches(
        source,
        process_batches,
        StructType(source.schema.fields[:-1] + added_schema.fields),
    )


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    counts = np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )

    # Read each word as 8-byte blocks, shifting out any bytes past the end of the word.
    n_blocks = (lengths + 7) >> 3
    offsets = positions_in_runs(n_blocks) << 3
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        np.repeat(starts, n_blocks) + offsets
    ]
    excess_bytes = np.maximum(offsets + 8 - np.repeat(lengths, n_blocks), 0).view(
        np.uint64
    )
    block_hashes = mix64(
        (blocks << (excess_bytes << 3))
        + (offsets.view(np.uint64) + excess_bytes + 1) * GOLDEN_GAMMA
    )
    return (
        np.diff(np.cumsum(block_hashes)[np.cumsum(n_blocks) - 1], prepend=np.uint64(0)),
        counts,
    )


class WordCache(dict):
    """Memoization cache for a per-word function. All entries are evicted when it is full."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: bytes) -> bytes:
        result = self._compute(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result
