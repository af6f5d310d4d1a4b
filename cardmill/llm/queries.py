"""Named queries that run the corpus operators on a data directory, with production parameters and flat schemas."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.bpe import encode_documents
from cardmill.llm.decontamination import find_leaks
from cardmill.llm.exact_dedup import mark_exact_copies
from cardmill.llm.expressions import ascii_lower, null_to_empty
from cardmill.llm.html_text import extract_main_text
from cardmill.llm.language import fit_language_filters, identify_languages
from cardmill.llm.licenses import scan_licenses
from cardmill.llm.lm_scoring import score_documents
from cardmill.llm.near_dedup import near_duplicate_groups
from cardmill.llm.secret_scan import PATTERN_KINDS, find_secrets
from cardmill.llm.token_counts import count_tokens
from cardmill.sources.tables import read_as_stored

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_LIMIT = 4096


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license and the matching passages."""
    return scan_licenses(read_as_stored(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_as_stored(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    filters = fit_language_filters(docs.filter(~is_held_out))
    return identify_languages(docs, filters, ["doc_id", is_held_out.alias("held_out")])


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and near-duplicate count (five-word shingles, Jaccard similarity >= 0.8)."""
    return near_duplicate_groups(
        read_as_stored(spark, data_dir, "documents"), count_links=True
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_as_stored(spark, data_dir, "pages"))
    return articles.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its fixed-pattern spans, and a list of all spans."""
    findings = find_secrets(read_as_stored(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("random")).cast("long").alias("n_random"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The digest is informational and is not used to deduplicate."""
    marked = mark_exact_copies(
        read_as_stored(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(ascii_lower(null_to_empty("document.text")), 256)
    return marked.select(
        "document.doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    docs = read_as_stored(spark, data_dir, "documents")
    return encode_documents(
        docs, get_tokenizer_path(WORD_VOCABULARY), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under two models, holding a fifth of the documents out of training."""
    docs = read_as_stored(spark, data_dir, "documents")
    return score_documents(
        docs, ~_in_fold(1, of=5), get_tokenizer_path(MULTILINGUAL_VOCABULARY)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context limit."""
    counts = count_tokens(
        read_as_stored(spark, data_dir, "documents"),
        get_tokenizer_path(PIECE_VOCABULARY),
    )
    over_limit = F.col("n_tokens") > CONTEXT_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, and nearest item with its similarity."""
    docs = read_as_stored(spark, data_dir, "documents")
    leaks = (
        find_leaks(docs, read_as_stored(spark, data_dir, "benchmark"))
        .groupBy(F.col("doc_id").alias("leaking_id"))
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct("similarity", "item_id")).alias("nearest"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("nearest.similarity", F.lit(0.0)).alias("similarity"),
            F.col("nearest.item_id").alias("nearest_item"),
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, out of `of` equal folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
