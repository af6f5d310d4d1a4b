"""A smoothed unigram model over a whole corpus, used as a baseline for language model scores.

The most frequent words are sent to each task as a size-bounded lookup table, which scores most of each text
map-side and keeps hot keys out of the shuffle. All other words are looked up with a join, so no counts are lost.
Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.texts import (
    map_batches,
    map_texts,
    iter_text_slices,
    encode_utf8,
    hash_words,
)
from cardmill.operators.joins import lookup_join
from cardmill.workspace import checkpoint, checkpoint_with_metrics

SMOOTHING = 0.5


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    keep: tuple[str, ...] = ("doc_id",),
    common_words: int = 500_000,
) -> DataFrame:
    """Return the `keep` columns, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each row.

    A text's tokens are its words (split on ASCII whitespace, A-Z lowercased) plus one end token. Given N tokens,
    V of them distinct, in the rows where `is_training` is true, a token with training count c scores
    log10((c + 0.5) / (N + 0.5 * (V + 1))), and is known if c > 0. Null or empty text has only the end token. Texts
    are not truncated, and every row is counted and scored, including duplicates and rows with a null ID.
    `common_words` limits the size of the lookup table and does not affect the result.
    """
    partial_counts = map_batches(
        docs.filter(is_training).select(encode_utf8()),
        _count_words,
        "word long, uses long",
    )
    counts, metrics = checkpoint_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
        tokens=F.sum("uses"),
        distinct=F.count("*"),
        ends=F.sum(F.when(F.col("word").isNull(), F.col("uses"))),
    )
    n_train = metrics["tokens"] or 0
    n_end_tokens = metrics["ends"] or 0
    common = _CommonWords(_most_frequent_words(counts.dropna(), common_words))
    partial_scores = map_texts(
        docs, common.settle, "n_words long, log_uses double, rare array<long>", keep
    )
    partial_scores = checkpoint(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_scores = (
        lookup_join(
            partial_scores.select("row", F.explode("rare").alias("word")),
            counts,
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("uses") + SMOOTHING)).alias("log_rare"),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_unseen = F.size("rare") - F.zeroifnull("n_rare")
    log_unseen_and_end = n_unseen * F.log10(F.lit(SMOOTHING)) + F.log10(
        F.lit(n_end_tokens + SMOOTHING)
    )
    log_counts = F.col("log_uses") + F.zeroifnull("log_rare") + log_unseen_and_end
    return partial_scores.join(rare_scores, "row", "left").select(
        *keep,
        n_tokens.alias("n_tokens"),
        (n_tokens - n_unseen - int(n_end_tokens == 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (
            log_counts
            - n_tokens * F.log10(F.lit(n_train + SMOOTHING * (metrics["distinct"] + 1)))
        ).alias("base_score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each slice. A null `word` represents the end token."""
    for _, texts in iter_text_slices(batches):
        words, counts = np.unique(
            hash_words(texts)[0].view(np.int64), return_counts=True
        )
        yield pa.record_batch({"word": words, "uses": counts})
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "uses": [len(texts)]})


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent words, using a histogram cutoff to avoid sorting the vocabulary."""
    bucket = F.floor(8 * F.log2("uses"))
    total_words, min_bucket = 0, float("inf")
    for bucket_id, n_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total_words := total_words + n_words) <= limit:
            min_bucket = bucket_id
    return counts.filter(bucket >= min_bucket).toArrow()


class _CommonWords:
    def __init__(self, counts: pa.Table):
        self._words = counts["word"].to_numpy()
        # Append 0 so that a lookup miss (index -1) adds nothing to a text's sum.
        self._log_uses = np.append(np.log10(counts["uses"].to_numpy() + SMOOTHING), 0)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._words)

    def settle(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's word count, sum of log10 smoothed counts for common words, and remaining word hashes."""
        words, counts = hash_words(texts)
        words = words.view(np.int64)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        vocab_indices = self._index.get_indexer(words)
        offsets = np.searchsorted(
            text_indices[vocab_indices < 0], np.arange(len(texts) + 1)
        ).astype(np.int32)
        log_counts = np.bincount(
            text_indices, self._log_uses[vocab_indices], len(texts)
        )
        return (
            counts,
            log_counts,
            pa.ListArray.from_arrays(offsets, words[vocab_indices < 0]),
        )
