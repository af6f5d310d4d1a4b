"""Score documents with a causal self-attention subword model trained on the corpus itself.

A full-vocabulary softmax would cost a thousand times as much as the rest of the model, so it is class-factored: a
subword's probability is the predicted probability of its class times its relative frequency within that class in the
training data. Frequent subwords share their class with few or no others.

Training runs for one epoch over all training tokens, partitioned into shards of bounded size. A warm-up run on one
shard gives all tasks the same initial weights; each task then trains on its own shard, and Spark averages the weights.
Shard assignment and ordering use row hashes, so the model is unaffected by input partitioning or task retries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm import attention
from cardmill.llm.arrays import positions_in_runs, run_starts
from cardmill.llm.attention import (
    CLASSES,
    EMBEDDINGS,
    OVERLAP,
    STRIDE,
    WINDOW_SIZE,
    Batch,
)
from cardmill.llm.subwords import SubwordTokenizer, pack_ids
from cardmill.llm.texts import map_texts, iter_text_slices
from cardmill.llm.unigram import unigram_scores
from cardmill.operators.joins import lookup_join
from cardmill.workspace import checkpoint, temporary_table

TOKENS_PER_SHARD = 2_000_000
WINDOWS_PER_BATCH = 192
SCORING_BATCH_SIZE = 64 * attention.WINDOWS_PER_TILE
PILOT_STEPS = 300
PILOT_RATE = 0.02
EPOCH_RATE = 0.005
# Additive smoothing for subword counts, so unseen subwords get a small nonzero probability.
SUBWORD_SMOOTHING = 0.01


@dataclass(frozen=True)
class SubwordModel:
    """Network weights plus each subword id's embedding row, class and log10 probability within that class."""

    begin: int
    end: int
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, tokenizer: SubwordTokenizer, counts: np.ndarray
    ) -> "SubwordModel":
        """Initialise a model to the smoothed unigram distribution of `counts`. The rarest ids share one embedding."""
        ranked_ids = np.argsort(-counts, kind="stable")
        ranked_ids = ranked_ids[
            (ranked_ids != tokenizer.begin) & (ranked_ids != tokenizer.end)
        ]
        embedding_rows, classes = np.zeros((2, len(tokenizer)), np.intp)
        embedding_rows[ranked_ids] = np.minimum(
            np.arange(len(ranked_ids)) + 1, EMBEDDINGS - 1
        )
        # Class 0 is EOS; the rest are split evenly between word-initial and continuation subwords.
        for half, starts_word in enumerate((True, False)):
            token_ids = ranked_ids[tokenizer.starts_word[ranked_ids] == starts_word]
            classes[token_ids] = (
                1
                + half * (CLASSES // 2)
                + _equal_frequency_classes(counts[token_ids], CLASSES // 2)
            )
        smoothed = counts + SUBWORD_SMOOTHING
        class_totals = np.bincount(
            np.delete(classes, tokenizer.begin),
            np.delete(smoothed, tokenizer.begin),
            CLASSES,
        )
        weights = attention.init_weights(class_totals / class_totals.sum())
        return cls(
            tokenizer.begin,
            tokenizer.end,
            embedding_rows,
            classes,
            np.log10(smoothed / class_totals[classes]),
            weights,
        )

    def score(self, sequences: Sequence[bytes]) -> np.ndarray:
        """Return the log10 probability of each sequence of packed token ids, including EOS."""
        windows, window_counts = self.windows(sequences)
        window_scores = np.empty(len(windows))
        for start in range(0, len(windows), SCORING_BATCH_SIZE):
            ids = windows[start : start + SCORING_BATCH_SIZE]
            batch = self.batch(ids)
            log_probs = attention.log10_probabilities(
                self.weights, batch
            ) + self.log_shares.take(ids[:, -STRIDE:])
            window_scores[start : start + len(ids)] = (log_probs * batch.counted).sum(
                axis=1
            )
        return np.add.reduceat(window_scores, run_starts(window_counts))

    def windows(self, sequences: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping token windows and the number of windows per sequence.

        Every subword and EOS is a prediction target exactly once. Sequences are padded on both sides with BOS.
        """
        prefix = pack_ids([self.begin] * (OVERLAP + 1))
        suffix = pack_ids([self.end] + [self.begin] * (STRIDE - 1))
        stream = np.frombuffer(
            b"".join(prefix + sequence + suffix for sequence in sequences), "<u2"
        )
        lengths = np.array([len(sequence) // 2 for sequence in sequences])
        window_counts = lengths // STRIDE + 1
        starts = np.repeat(
            run_starts(lengths + WINDOW_SIZE + 1), window_counts
        ) + STRIDE * positions_in_runs(window_counts)
        return sliding_window_view(stream, WINDOW_SIZE + 1)[starts], window_counts

    def batch(self, windows: np.ndarray) -> Batch:
        """Convert token windows to a batch of embedding indices, target classes and a loss mask."""
        targets = windows[:, -STRIDE:]
        return Batch(
            self.rows.take(windows[:, :-1]),
            self.classes.take(targets),
            targets != self.begin,
        )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    rank_file: str,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Score each row, returning `doc_id`, `held_out`, the `unigram_scores` columns, `score` and `n_subwords`.

    Both models are trained only on rows where `is_training` is true. `score` is the log10 probability of the full text
    plus EOS, after ASCII lowercasing and subword tokenization with a tiktoken rank file. A null or empty text is
    scored as EOS alone. Every row is scored, including duplicates and rows with a null id, but the network trains on
    deduplicated rows. With no training rows, all subwords are equally likely.
    """
    tokenizer = SubwordTokenizer(rank_file)
    held_out = ~F.coalesce(is_training, F.lit(False))
    keyed_docs = docs.select("doc_id", held_out.alias("held_out"), "text").withColumn(
        "key", F.xxhash64("*")
    )
    metadata_cols = ("doc_id", "held_out", "key")
    tokenized_docs = map_texts(
        keyed_docs,
        lambda texts: [tokenizer.encode_all(texts)],
        "ids binary",
        metadata_cols,
    )
    with temporary_table(docs.sparkSession, tokenized_docs) as encoded_docs:
        model = fit_subword_model(
            encoded_docs.filter(~F.col("held_out")), tokenizer, tokens_per_shard
        )
        passthrough_cols = (
            _document_key(),
            (F.length("ids") / 2 + 1).cast("long").alias("n_subwords"),
        )
        scores = checkpoint(
            map_texts(
                encoded_docs,
                lambda ids: [model.score(ids)],
                "score double",
                passthrough_cols,
                F.col("ids"),
            )
        )
    baseline = unigram_scores(keyed_docs, ~F.col("held_out"), metadata_cols)
    joined_scores = lookup_join(
        baseline.select("*", _document_key()),
        scores.dropDuplicates(["identity"]),
        "identity",
    )
    return joined_scores.select(*baseline.drop("key").columns, "score", "n_subwords")


def fit_subword_model(
    encoded_docs: DataFrame,
    tokenizer: SubwordTokenizer,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> SubwordModel:
    """Train a model on the `ids` column (packed 16-bit token ids), sharding rows by the `key` hash."""
    partial_counts = encoded_docs.select(F.col("ids").alias("text")).mapInArrow(
        partial(_count_subwords, len(tokenizer), tokenizer.end), "id long, uses long"
    )
    total_counts = (
        partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(len(tokenizer))
    counts[total_counts["id"].to_numpy()] = total_counts["uses"].to_numpy()
    model = SubwordModel.untrained(tokenizer, counts)
    if not counts.any():
        return model

    n_shards = int(counts.sum()) // tokens_per_shard + 1
    sharded_docs = encoded_docs.select(
        F.pmod("key", F.lit(n_shards)).cast("int").alias("shard"), "key", "ids"
    )
    warmup_shard = sharded_docs.filter(
        F.col("shard") == sharded_docs.agg(F.min("shard")).first()[0]
    )
    model = _train_and_average(
        warmup_shard.repartition(1), model, PILOT_RATE, PILOT_STEPS
    )
    return _train_and_average(
        sharded_docs.repartitionById(n_shards, "shard"), model, EPOCH_RATE
    )


def _document_key() -> Column:
    return F.struct("doc_id", "key").alias("identity")


def _equal_frequency_classes(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin descending counts into classes, giving each a roughly equal share of the remaining total."""
    classes, start = np.zeros(len(counts), np.intp), 0
    for remaining_classes in range(n_classes, 1, -1):
        cumulative_counts = np.cumsum(counts[start:])
        start += (
            np.searchsorted(
                cumulative_counts, cumulative_counts[-1] / remaining_classes
            )
            + 1
        )
        classes[start:] += 1
    return classes


def _count_subwords(
    vocab_size: int, end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocab_size, np.int64)
    for _, sequences in iter_text_slices(batches):
        counts += np.bincount(
            np.frombuffer(b"".join(sequences), "<u2"), minlength=vocab_size
        )
        counts[end] += len(sequences)
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _train_and_average(
    sharded_docs: DataFrame, model: SubwordModel, rate: float, steps: int | None = None
) -> SubwordModel:
    """Train a model replica on each partition and average the parameters, weighted by window count."""
    replicas = sharded_docs.mapInArrow(
        partial(_train_shard, model, rate, steps), "windows long, weights array<float>"
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("windows")) / F.sum(
        "windows"
    )
    weights = replicas.select(
        "windows", F.posexplode("weights").alias("place", "weight")
    )
    averaged = (
        weights.groupBy("place")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return replace(model, weights=averaged["weight"].to_numpy())


def _train_shard(
    model: SubwordModel,
    rate: float,
    steps: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train for one epoch over a shard's shuffled windows, or on `steps` randomly sampled batches if given."""
    unique_rows = {
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["ids"].to_pylist())
    }
    if not unique_rows:
        return
    windows, _ = model.windows([ids for _, ids in sorted(unique_rows)])
    rng = np.random.default_rng(0)
    if steps:
        batch_indices = rng.integers(
            len(windows), size=(steps, min(len(windows), WINDOWS_PER_BATCH))
        )
    else:
        batch_indices = np.array_split(
            rng.permutation(len(windows)), -(-len(windows) // WINDOWS_PER_BATCH)
        )
    weights = attention.train(
        model.weights,
        (model.batch(windows[indices]) for indices in batch_indices),
        len(batch_indices),
        rate,
    )
    yield pa.record_batch({"windows": [len(windows)], "weights": [weights]})
