"""Template mining for free-text log messages using frequent words (Vaarandi and Pihelgas, CNSM 2015).

Words shared by many entries form a template's constant text. Numbers and rare words are its variables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import has_status, is_error_log
from cardmill.operators.joins import lookup_join
from cardmill.policy import FAILED
from cardmill.workspace import checkpoint_with_metrics

NUMBER, WILDCARD = "<n>", "<*>"


def log_message_templates(
    logs: DataFrame,
    transactions: DataFrame,
    min_fraction: float = 0.0005,
    min_entries: int = 3,
) -> DataFrame:
    """Return one row per template with counts of its log entries and related failed transactions.

    A word is constant text if it appears in at least `min_fraction` of all entries and in at least `min_entries`.
    `failure_rate` is the fraction of the template's transactions that failed; a value near 1 points to a cause.
    Every entry counts towards one template. Entries without a message are grouped under a null template.
    """
    outcomes = transactions.select(
        "TransactionID", has_status(FAILED).eqNullSafe(True).alias("failed")
    )
    entries, metrics = checkpoint_with_metrics(
        lookup_join(logs, outcomes, {"RelatedTransactionID": "TransactionID"}).select(
            _normalize_message(F.col("Message")).alias("shape"),
            F.when(F.col("failed").isNotNull(), F.col("RelatedTransactionID")).alias(
                "transaction_id"
            ),
            "failed",
            is_error_log().alias("is_error"),
            "LogEntryID",
        ),
        entries=F.count("*"),
    )
    min_support = max(min_entries, min_fraction * metrics["entries"])
    templates = _extract_templates(
        entries.dropna(subset="shape").groupBy("shape").count(), min_support
    )
    per_transaction = (
        lookup_join(entries, templates, "shape")
        .groupBy("template", "transaction_id", "failed")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_error").alias("errors"),
            F.min("LogEntryID").alias("example"),
        )
    )
    return per_transaction.groupBy("template").agg(
        F.sum("entries").alias("log_count"),
        F.sum("errors").alias("error_count"),
        F.count("transaction_id").alias("transaction_count"),
        F.count_if("failed").alias("failed_transactions"),
        F.try_divide(F.count_if("failed"), F.count("transaction_id")).alias(
            "failure_rate"
        ),
        F.min("example").alias("example_log_id"),
    )


def _normalize_message(message: Column) -> Column:
    """Mask numbers, deduplicate lines (e.g. in stack traces) and collapse the message to a single line."""
    masked = F.regexp_replace(message, r"\p{Nd}++(?:[.,]\p{Nd}++)*+", NUMBER)
    lines = F.array_distinct(F.split(masked, r"[\r\n]++"))
    return F.trim(
        F.regexp_replace(F.array_join(lines, " "), r"\p{IsWhite_Space}++", " ")
    )


def _extract_templates(message_counts: DataFrame, min_support: float) -> DataFrame:
    """Map each normalized message (`shape`) to its `template`, replacing each run of rare words with one wildcard.

    Exploded words are shuffled with a hash of their message instead of its full text. A hash collision only adds
    frequent words that the message does not contain to its lookup set, so the template is unaffected.
    """
    words = F.split("shape", " ")
    keyed = message_counts.withColumn("shape_key", F.xxhash64("shape"))
    exploded = keyed.select(
        "shape_key", "count", F.explode(F.array_distinct(words)).alias("word")
    )
    frequent = (
        exploded.groupBy("word")
        .agg(F.sum("count").alias("entries"))
        .filter(F.col("entries") >= min_support)
    )
    constant_words = (
        lookup_join(exploded, frequent, "word", "left_semi")
        .groupBy("shape_key")
        .agg(F.collect_set("word").alias("fixed"))
    )

    def mask_rare_word(word: Column) -> Column:
        return F.when(F.array_contains("fixed", word) | (word == ""), word).otherwise(
            WILDCARD
        )

    wildcard_run = rf"\Q{WILDCARD}\E(?: \Q{WILDCARD}\E)++"
    template = F.regexp_replace(
        F.array_join(F.transform(words, mask_rare_word), " "), wildcard_run, WILDCARD
    )
    return keyed.join(constant_words, "shape_key", "left").select(
        "shape", template.alias("template")
    )
