"""Prepare training data: language filtering, exact and near deduplication, decontamination and tokenization.

Every stage except the last only filters rows and preserves all input columns, regardless of their names.
Text is never truncated, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.bpe import encode_documents
from cardmill.llm.decontamination import drop_contaminated
from cardmill.llm.exact_dedup import drop_exact_copies
from cardmill.llm.language import fit_language_filters, keep_known_languages
from cardmill.llm.near_dedup import drop_near_duplicates
from cardmill.llm.queries import WORD_VOCABULARY, get_tokenizer_path
from cardmill.sources.tables import read_as_stored
from cardmill.workspace import new_temp_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the `lang` labels.

    Rows are classified by text only, so null ids, null labels and duplicates do not cause a row to be dropped.
    """
    return keep_known_languages(docs, fit_language_filters(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id. Null ids rank lowest."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows with the lowest id in each near-duplicate cluster, plus all rows with no words or a null id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for any id, including null, whose text contains an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_as_stored(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and packed `ids`, with SHA-256 digests of the ids and decoded text."""
    encoded_df = encode_documents(
        docs, get_tokenizer_path(WORD_VOCABULARY), decode=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes Parquet to `destination/<stage name>`, which the next stage reads. `destination` defaults to a
    new directory on shared storage. An existing stage directory raises an error; nothing is overwritten.
    """
    destination = destination or new_temp_path(spark, "corpus")
    docs = read_as_stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{destination}/{name}")
        docs = spark.read.parquet(f"{destination}/{name}")
    return docs
