"""Detect additions, removals and updates on the fraud, VIP and blocked watchlists when a delivery is loaded."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.analytics import views
from cardmill.cleaning import warehouse
from cardmill.operators.columns import union_all
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.sinks.tables import replace_table
from cardmill.sources.tables import prepend_delivered_records
from cardmill.workspace import checkpoint, map_concurrently

CHANGES_TABLE = "watchlist_changes"
# Maps each source extract of the watchlists to the cleaner that builds its final table.
CLEANERS = {
    "users": warehouse.final_users,
    "cards": warehouse.final_cards,
    "transactions": warehouse.unique_transactions,
}


def watchlist_changes(
    staging_tables: Mapping[str, DataFrame],
    delivered_tables: Mapping[str, DataFrame],
    destination: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return one row per watchlist and entity whose membership or reason is changed by the delivery.

    Delivered records supersede staged ones and the watchlists are fully recomputed, so a new card limit also applies
    to historical transactions. The output table is overwritten, so reruns are idempotent.
    """
    extracts = {(False, name): staging_tables[name] for name in CLEANERS}
    extracts |= {
        (True, name): prepend_delivered_records(
            delivered_tables[name], staging_tables[name]
        )
        for name in CLEANERS
    }
    final_tables = map_concurrently(
        staging_tables["users"].sparkSession,
        extracts,
        lambda key: checkpoint(CLEANERS[key[1]](extracts[key])),
    )
    before_df, after_df = (
        watchlists(
            *(final_tables[includes_delivery, name] for name in CLEANERS), as_of, policy
        ).withColumnRenamed("reason", reason_column)
        for includes_delivery, reason_column in (
            (False, "old_reason"),
            (True, "new_reason"),
        )
    )
    old_reason = F.col("old_reason")
    new_reason = F.col("new_reason")
    change_kind = (
        F.when(old_reason.isNull(), "entered")
        .when(new_reason.isNull(), "left")
        .otherwise("changed")
        .alias("change_kind")
    )
    changes_df = before_df.join(after_df, ["list_name", "entity_id"], "full").filter(
        ~old_reason.eqNullSafe(new_reason)
    )
    return replace_table(
        changes_df.select(
            "list_name", "entity_id", change_kind, old_reason, new_reason
        ),
        destination,
        CHANGES_TABLE,
    )


def watchlists(
    users_df: DataFrame,
    cards_df: DataFrame,
    transactions_df: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the `list_name`, `entity_id` and `reason` of every entry on the three watchlists."""

    def select_entries(
        list_name: str, df: DataFrame, id_column: str, reason: Column
    ) -> DataFrame:
        return df.select(F.lit(list_name), id_column, reason).toDF(
            "list_name", "entity_id", "reason"
        )

    flagged_df = warehouse.with_fraud_flags(transactions_df, cards_df, policy).filter(
        warehouse.is_flagged()
    )
    vip_df = views.vip_segments(users_df, cards_df, transactions_df, as_of, policy)
    return union_all(
        [
            select_entries(
                "fraud", flagged_df, "TransactionID", warehouse.flag_reason()
            ),
            select_entries("vip", vip_df, "UserID", F.col("VipCategory")),
            select_entries(
                "blocked",
                views.blocked_entities(users_df, cards_df, policy),
                "UserID",
                F.col("Reason"),
            ),
        ]
    )
