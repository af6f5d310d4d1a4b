"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and store one bit per
language in each slot, so ANDing an n-gram's slots tests membership for all languages at once. A text is assigned the
language that matches the most n-grams, after correcting for each filter's false positive rate.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.arrays import GOLDEN_GAMMA
from cardmill.llm.texts import map_batches, map_texts, iter_text_slices, encode_utf8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# With two hash functions, a language fills at most about a sixth of the slots, giving a 3% false positive rate.
SLOT_BITS = 20
NGRAMS_PER_LANGUAGE = 100_000
# The filters take 1 MiB for every eight languages and are sent to every task.
MAX_LANGUAGES = 512
# An n-gram is typical of a language if its frequency is at least this fraction of its maximum across languages.
# Presence alone is not enough: quotations and label noise put every common n-gram into every language.
TYPICAL_RATE = 0.25
CHARACTERS_PER_STEP = 1 << 14
STEPS_PER_COUNT = 128

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit `i % 8` of `planes[i // 8]` stores the filter for `languages[i]`. `in_word` is a word-character mask indexed
    by code point.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    in_word: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """Per-language probability that both bits are set for an n-gram that is not in the filter."""
        return (self._popcounts(self.planes) / self.planes.shape[1]) ** 2

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its n-gram match rate, corrected for false positives."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits, total = 0, 0
        for keys in _hash_ngrams(text, self.in_word):
            first_slots, second_slots = _hash_slots(keys)
            hits += self._popcounts(
                [
                    plane.take(first_slots) & plane.take(second_slots)
                    for plane in self.planes
                ]
            )
            total += len(keys)
        scores = (hits / total - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        return self.languages[scores.argmax()], max(float(scores.max()), 0.0)

    def _popcounts(self, masks: Sequence[np.ndarray]) -> np.ndarray:
        """Count the masks that have each language's bit set."""
        counts = [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in masks]
        return np.concatenate(counts)[: len(self.languages)]


def fit_language_filters(
    labelled_docs: DataFrame, texts_per_language: int = 1000
) -> LanguageFilters:
    """Fit filters on the `text` and `lang` columns, ignoring rows with a null label or no text.

    Samples up to `texts_per_language` distinct, untruncated texts per language by lowest hash, so the result does not
    depend on ids, duplicates or row order.
    """
    docs = labelled_docs.select(F.col("lang").cast("string"), encode_utf8()).filter(
        F.col("lang").isNotNull()
    )
    docs = docs.filter(F.length("text") > 0).withColumn("draw", F.xxhash64("text"))
    # Spark applies the rank limit in each task before the shuffle, so a dominant language does not cause skew.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_hashes = (
        docs.select("lang", "draw")
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= texts_per_language)
    )
    cutoffs = (
        sampled_hashes.groupBy("lang")
        .agg(F.max("draw"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different labels."
        )

    languages = tuple(language for language, _ in cutoffs)
    filters = LanguageFilters(
        languages,
        np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8),
        _build_word_char_mask(),
    )
    if languages:
        language_id_col = (
            F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        ).cast("int")
        cutoff = F.get(
            F.array(*(F.lit(max_hash).cast("long") for _, max_hash in cutoffs)),
            language_id_col,
        )
        sample = (
            docs.filter(F.col("draw") <= cutoff)
            .select(language_id_col.alias("language"), "text")
            .distinct()
        )
        ngram_counts = map_batches(
            sample,
            partial(_count_ngrams, filters.in_word),
            "language long, key long, uses long",
        )
        profiles = _select_typical_ngrams(ngram_counts).toArrow()
        for language_id, keys in zip(
            profiles["language"].to_pylist(), profiles["keys"]
        ):
            slots = np.concatenate(_hash_slots(keys.values.to_numpy().view(np.uint64)))
            filters.planes[language_id // 8, slots] |= 1 << language_id % 8
    return filters


def identify_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Predict each row's language, returning the `keep` columns, `lang_pred` and a `score` from 0 to 1.

    The score is the fraction of the text's n-grams that are typical of that language; ties are broken alphabetically.
    The result is `und` with score 0 if the text is null or has no letters, or if no languages were fitted. Predictions
    depend only on the text, so duplicate rows and null ids need no special handling. Long texts are processed in
    chunks, without truncation.
    """

    def predict_batch(texts: list[bytes]) -> Iterator[tuple]:
        return zip(*(filters.predict(text.decode(errors="replace")) for text in texts))

    return map_texts(docs, predict_batch, "lang_pred string, score double", keep)


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Filter to rows that match a fitted language with a score of at least `min_score`, preserving all columns.

    If no languages were fitted, texts cannot be classified, so only rows without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(docs, filters, [F.struct("*").alias("document")])
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")


@cache
def _build_word_char_mask() -> np.ndarray:
    """Build a boolean mask of the code points that are letters or combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _hash_ngrams(text: str, word_char_mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of n-gram hashes for the case-folded text, collapsing runs of non-word characters to one space."""
    text = f" {text.casefold()} "
    char_buffer = np.full(MAX_NGRAM_LENGTH - 1, 0x20, np.uint64)
    for start in range(1, len(text), CHARACTERS_PER_STEP):
        code_points = np.frombuffer(
            text[start - 1 : start + CHARACTERS_PER_STEP].encode("utf-32-le"), np.uint32
        )
        is_word_char = word_char_mask.take(code_points)
        chunk = np.where(is_word_char, code_points, 0x20)[1:][
            is_word_char[1:] | is_word_char[:-1]
        ].astype(np.uint64)
        char_buffer = np.concatenate([char_buffer[1 - MAX_NGRAM_LENGTH :], chunk])
        keys = np.empty((MAX_NGRAM_LENGTH, len(chunk)), np.uint64)
        np.multiply(chunk, GOLDEN_GAMMA, out=keys[0])
        for lag in range(1, MAX_NGRAM_LENGTH):
            np.multiply(
                keys[lag - 1] + char_buffer[MAX_NGRAM_LENGTH - 1 - lag : -lag],
                GOLDEN_GAMMA,
                out=keys[lag],
            )
        yield keys.ravel()


def _hash_slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Derive two Bloom filter slots from the high bits of each n-gram hash."""
    return (keys >> 64 - SLOT_BITS).view(np.int64), (
        keys << SLOT_BITS >> 64 - SLOT_BITS
    ).view(np.int64)


def _count_ngrams(
    word_char_mask: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            language_texts = (
                texts[i].decode(errors="replace")
                for i in np.flatnonzero(language_ids == language_id)
            )
            hash_chunks = (
                keys
                for text in language_texts
                for keys in _hash_ngrams(text, word_char_mask)
            )
            while buffered_chunks := list(islice(hash_chunks, STEPS_PER_COUNT)):
                keys, counts = np.unique(
                    np.concatenate(buffered_chunks).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(keys), language_id, np.int64),
                        "key": keys,
                        "uses": counts,
                    }
                )


def _select_typical_ngrams(ngram_counts: DataFrame) -> DataFrame:
    """Return the `keys` of the most frequent typical n-grams for each `language`, up to `NGRAMS_PER_LANGUAGE`."""
    language_window = Window.partitionBy("language")
    ngram_window = Window.partitionBy("key")
    return (
        ngram_counts.groupBy("language", "key")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("rate", F.col("uses") / F.sum("uses").over(language_window))
        .withColumn(
            "typical", F.col("rate") >= TYPICAL_RATE * F.max("rate").over(ngram_window)
        )
        .filter("typical")
        .withColumn(
            "rank", F.row_number().over(language_window.orderBy(F.desc("uses"), "key"))
        )
        .filter(F.col("rank") <= NGRAMS_PER_LANGUAGE)
        .groupBy("language")
        .agg(F.collect_list("key").alias("keys"))
    )
