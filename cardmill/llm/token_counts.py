"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A chunk that starts mid-word is tokenised incorrectly at first and realigns later. A token boundary shared by two
chunks does not guarantee realignment. A boundary is safe only if no vocabulary piece contains the pair of characters
around it: no merge can cross that position, so the two sides are tokenised independently. Adjacent chunks are
spliced at the first safe boundary in their overlap. If an overlap has none, e.g. inside a long run of one letter,
the document is re-chunked with larger overlaps, if necessary until it is a single chunk.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.pieces import SentencePieceTokenizer
from cardmill.llm.texts import map_batches, map_texts, iter_text_slices, encode_utf8
from cardmill.workspace import checkpoint_with_metrics

CHUNK_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame, model_file: str, chunk_size: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` (SentencePiece) and `n_chunks` for each row.

    `n_tokens` matches encoding the whole text at once, excluding BOS and EOS tokens. `chunk_size` and `overlap` are
    in characters and affect only `n_chunks`. Null or empty text has zero bytes and tokens. Every input row produces
    one output row, including duplicates and rows with a null ID.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("The chunk size and the overlap must be positive.")
    tokenizer = SentencePieceTokenizer(model_file)
    texts = docs.select("doc_id", encode_utf8()).withColumn(
        "n_bytes", F.length("text").cast("long")
    )
    fits_one_chunk = F.col("n_bytes") <= chunk_size + overlap
    counts = map_texts(
        texts.filter(fits_one_chunk),
        lambda chunks: (
            [len(tokenizer.encode(chunk)) for chunk in chunks],
            [1] * len(chunks),
        ),
        "n_tokens long, n_chunks long",
        keep=("doc_id", "n_bytes"),
    )

    large_docs = texts.filter(~fits_one_chunk).withColumn(
        "row", F.monotonically_increasing_id()
    )
    pending, metrics = checkpoint_with_metrics(large_docs, open=F.count("*"))
    while metrics["open"]:
        totals = _count_chunked_tokens(
            pending, tokenizer, max(chunk_size, overlap), overlap
        )
        totals, metrics = checkpoint_with_metrics(
            totals, open=F.count_if(~F.col("aligned"))
        )
        counts = counts.unionByName(totals.filter("aligned").drop("row", "aligned"))
        pending = pending.join(totals.filter(~F.col("aligned")), "row", "left_semi")
        overlap = overlap * CHUNK_GROWTH_FACTOR
    return counts


def _count_chunked_tokens(
    docs: DataFrame, tokenizer: SentencePieceTokenizer, stride: int, overlap: int
) -> DataFrame:
    """Sum chunk token counts per document. `aligned` is true if adjacent chunks agree on every splice point."""
    split = partial(_split_into_chunks, stride, overlap)
    chunks = map_batches(
        docs.select("row", "text"),
        split,
        "row long, start long, last boolean, text binary",
    )
    encode = partial(_encode_chunks, tokenizer, stride, overlap)
    repartitioned = chunks.repartition("row", "start")
    chunk_counts = map_batches(
        repartitioned, encode, "row long, start long, head long, tail long, n long"
    )
    is_aligned = F.col("head") == F.lag("tail", default=0).over(
        Window.partitionBy("row").orderBy("start")
    )
    totals = (
        chunk_counts.withColumn("meets", F.coalesce(is_aligned, F.lit(False)))
        .groupBy("row")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.every("meets").alias("aligned"),
        )
    )
    return docs.drop("text").join(totals, "row")


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        for row_id, data in zip(rows["row"].to_pylist(), texts):
            text = data.decode(errors="replace")
            starts = np.arange(0, max(len(text) - overlap, 1), stride)
            chunks = [
                text[start : start + stride + overlap].encode() for start in starts
            ]
            is_last = starts == starts[-1]
            yield pa.record_batch(
                {
                    "row": [row_id] * len(starts),
                    "start": starts,
                    "last": is_last,
                    "text": chunks,
                }
            )


def _encode_chunks(
    tokenizer: SentencePieceTokenizer,
    stride: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's splice points as document offsets (`head`, `tail`) and the token count `n` between them."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("row", "start", "head", "tail", "n")]
    )
    for rows, texts in iter_text_slices(batches):
        chunks = rows.to_pylist()
        for chunk, text in zip(chunks, map(bytes.decode, texts)):
            offsets = tokenizer.offsets(text)
            head = (
                _find_token_boundary(tokenizer, text, offsets, range(1, overlap))
                if chunk["start"]
                else (0, 0)
            )
            tail = (len(text), len(offsets))
            if not chunk["last"]:
                tail = _find_token_boundary(
                    tokenizer, text, offsets, range(stride + 1, stride + overlap)
                )
            if head and tail:
                chunk.update(
                    head=chunk["start"] + head[0],
                    tail=chunk["start"] + tail[0],
                    n=tail[1] - head[1],
                )
        yield pa.RecordBatch.from_pylist(chunks, schema)


def _find_token_boundary(
    tokenizer: SentencePieceTokenizer, text: str, offsets: np.ndarray, positions: range
) -> tuple[int, int] | None:
    """Return the first safe token boundary in `positions` and the number of tokens before it, or None."""
    for position in positions:
        if tokenizer.never_joins(text[position - 1 : position + 1]):
            token_index = int(np.searchsorted(offsets, position, side="right")) - 1
            if offsets[token_index] == position:
                return position, token_index
    return None
