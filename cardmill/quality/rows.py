"""Row-level quality checks: rejected rows, conflicting duplicates and differences between cleaning profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.analytics.derived import select_charges, select_card_limits
from cardmill.cleaning import rules, warehouse
from cardmill.cleaning.warehouse import CARDS, TRANSACTIONS, USERS, FinalTable
from cardmill.functions.contacts import is_well_formed_email, is_well_formed_phone
from cardmill.functions.readings import strict_integer
from cardmill.functions.text import strip
from cardmill.operators.columns import (
    all_of,
    prevent_filter_pushdown,
    sort_key,
    union_all,
)
from cardmill.operators.joins import lookup_join
from cardmill.operators.partitions import repartition_for_memory
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.sources.tables import get_position_columns
from cardmill.workspace import checkpoint, checkpoint_with_metrics


def rejected_rows(table: FinalTable, staged_df: DataFrame) -> DataFrame:
    """Return the original staged rows excluded from a final table, each with its first rejection `reason`.

    The checks use only key columns; only rejected rows are joined back to the full staged data.
    """
    position_columns = get_position_columns(staged_df)
    dedup_rules = {"repeated_id": (table.key, position_columns)}
    if table is CARDS:
        dedup_rules["repeated_card_number"] = (
            "CardNumber",
            (table.key, *position_columns),
        )
    null_reason = F.coalesce(
        *(
            F.when(F.col(column).isNull(), code)
            for column, code in table.required.items()
        )
    )
    dedup_keys = [key for key, _ in dedup_rules.values()]
    checked_df = checkpoint(
        table.typed(staged_df).select(
            *position_columns, *dedup_keys, null_reason.alias("reason")
        )
    )
    candidates_df = checked_df.filter(F.col("reason").isNull())
    for reason_code, (key, order_by) in dedup_rules.items():
        key_stats_df = candidates_df.groupBy(key).agg(
            F.min(sort_key(order_by)).alias("leader"), F.count("*").alias("copies")
        )
        reason = F.coalesce(
            "reason", F.when(sort_key(order_by) != F.col("leader"), reason_code)
        )
        duplicate_keys_df = key_stats_df.filter(F.col("copies") > 1)
        checked_df = (
            lookup_join(checked_df, duplicate_keys_df, key)
            .withColumn("reason", reason)
            .drop("leader", "copies")
        )
    return staged_df.join(
        checked_df.dropna(subset="reason").drop(*dedup_keys), list(position_columns)
    )


def duplicate_conflicts(staged_df: DataFrame) -> DataFrame:
    """Return transactions whose duplicates differ after casting, where keeping the first row hides a change.

    Duplicate ids are rare, so they are identified from the id column alone before casting full rows.
    """
    row_position = sort_key(get_position_columns(staged_df))
    keyed_df = prevent_filter_pushdown(
        staged_df.withColumn("_id", strict_integer(F.col("id"))), ["_id"]
    )
    duplicate_ids_df = keyed_df.groupBy("_id").count().filter(F.col("count") > 1)
    versions_df = (
        TRANSACTIONS.candidates(
            lookup_join(keyed_df, duplicate_ids_df, "_id", "left_semi")
        )
        .groupBy(*TRANSACTIONS.columns())
        .agg(
            F.count("*").alias("copies"),
            F.min(row_position).alias("first"),
            F.max(row_position).alias("last"),
        )
    )
    summary_df = versions_df.groupBy(
        F.col("TransactionID").alias("transaction_id")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.min_by("TransactionStatus", "first").alias("first_status"),
        F.max_by("TransactionStatus", "last").alias("last_status"),
        F.min_by("TransactionAmount", "first").alias("first_amount"),
        F.max_by("TransactionAmount", "last").alias("last_amount"),
    )
    return summary_df.filter(F.col("versions") > 1)


def invalid_contacts(staged_df: DataFrame) -> DataFrame:
    """Return warehouse users whose email or phone number fails strict validation, lenient validation, or both."""
    checked_df = USERS.first_rows(
        staged_df,
        is_well_formed_email(strip(F.col("email"))).alias("rules_email"),
        is_well_formed_phone(strip(F.col("phone_number"))).alias("rules_phone"),
    ).select(
        F.col("UserID").alias("user_id"),
        "rules_email",
        F.col("IsEmailValid").alias("warehouse_email"),
        "rules_phone",
        F.col("IsPhoneValid").alias("warehouse_phone"),
    )
    return checked_df.filter(~all_of(map(F.col, checked_df.columns[1:])))


def compare_fraud_profiles(
    transactions_df: DataFrame, cards_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the staged transaction ids whose fraud verdict differs across the three profiles.

    Each profile is first reduced to one row per id, so the final aggregation has no hot keys and bounded task sizes.
    """
    rules_df = rules.clean_transactions(
        transactions_df, rules.clean_cards(cards_df), policy
    )
    warehouse_df = warehouse.final_transactions(
        transactions_df, warehouse.final_cards(cards_df), policy
    )
    # Exceeding any of a card's limits is equivalent to exceeding the minimum, which avoids joining every card row.
    min_limits_df = (
        select_card_limits(cards_df)
        .groupBy("from_card_id")
        .agg(F.min("limit").alias("limit"))
    )
    charges_df = prevent_filter_pushdown(
        select_charges(transactions_df), ["transaction_id"]
    )
    generic_df, metrics = checkpoint_with_metrics(
        lookup_join(
            charges_df.dropna(subset="transaction_id"), min_limits_df, "from_card_id"
        )
        .groupBy("transaction_id")
        .agg(
            F.bool_or((F.col("amount") > F.col("limit")).eqNullSafe(True)).alias(
                "flagged"
            )
        ),
        ids=F.count("*"),
    )
    flags_by_profile = {
        "rules_verdict": rules_df.select("id", rules.is_flagged()),
        "warehouse_verdict": warehouse_df.select(
            "TransactionID", warehouse.is_flagged()
        ),
        "generic_verdict": generic_df,
    }
    flags_df = union_all(
        df.toDF("transaction_id", "flagged").withColumn("profile", F.lit(index))
        for index, df in enumerate(flags_by_profile.values())
    )

    def aggregate_verdict(profile_index: int) -> Column:
        flagged = F.bool_or(F.when(F.col("profile") == profile_index, F.col("flagged")))
        return F.when(flagged, "flagged").when(~flagged, "clear").otherwise("absent")

    grouped_by_id = repartition_for_memory(
        flags_df, ["transaction_id"], metrics["ids"]
    ).groupBy("transaction_id")
    verdicts_df = grouped_by_id.agg(
        *(aggregate_verdict(i).alias(name) for i, name in enumerate(flags_by_profile))
    )
    return verdicts_df.filter(
        F.least(*flags_by_profile) != F.greatest(*flags_by_profile)
    )
