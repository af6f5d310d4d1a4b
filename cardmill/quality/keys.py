"""Key and column constraints for the data model, and reports of their violations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cardmill.cleaning.rules import RULES
from cardmill.cleaning.warehouse import EMAIL_WIDTH, SHORT_TEXT_WIDTH
from cardmill.operators.constraints import (
    ForeignKey,
    MaxLength,
    NotNull,
    UniqueKey,
    key_violations,
    value_violation_counts,
)

# Key constraints on the six extracts, checked after the rules profile casts their columns.
UNIQUE_KEYS = (
    UniqueKey("PK_Users", "users", "id"),
    UniqueKey("PK_Cards", "cards", "id"),
    UniqueKey("PK_Transactions", "transactions", "id"),
    UniqueKey("PK_Logs", "logs", "id"),
    UniqueKey("PK_Reports", "reports", "id"),
    UniqueKey("PK_ScheduledPayments", "scheduled_payments", "id"),
    UniqueKey("UQ_Cards_CardNumber", "cards", "card_number"),
)
FOREIGN_KEYS = (
    ForeignKey("FK_Cards_Users", "cards", "user_id", "users", "id"),
    ForeignKey(
        "FK_Transactions_Cards_From", "transactions", "from_card_id", "cards", "id"
    ),
    ForeignKey("FK_Transactions_Cards_To", "transactions", "to_card_id", "cards", "id"),
    ForeignKey("FK_Logs_Transactions", "logs", "transaction_id", "transactions", "id"),
    ForeignKey(
        "FK_ScheduledPayments_Cards", "scheduled_payments", "card_id", "cards", "id"
    ),
)
LINKED_EXTRACTS = tuple(
    dict.fromkeys(table for fk in FOREIGN_KEYS for table in (fk.parent, fk.table))
)

# Constraints that the final warehouse tables must satisfy before they are published.
WAREHOUSE_KEYS = (
    UniqueKey("PK_Users", "Users", "UserID"),
    UniqueKey("PK_Cards", "Cards", "CardID"),
    UniqueKey("PK_Transactions", "Transactions", "TransactionID"),
    UniqueKey("PK_Logs", "Logs", "LogEntryID"),
    UniqueKey("UQ_Cards_CardNumber", "Cards", "CardNumber"),
)
WAREHOUSE_ROW_RULES = (
    MaxLength("WIDTH_Users_EmailAddress", "Users", "EmailAddress", EMAIL_WIDTH),
    ForeignKey("FK_Cards_Users", "Cards", "UserID", "Users", "UserID"),
    ForeignKey(
        "FK_Transactions_Cards_From", "Transactions", "FromCardID", "Cards", "CardID"
    ),
    ForeignKey(
        "FK_Transactions_Cards_To", "Transactions", "ToCardID", "Cards", "CardID"
    ),
    MaxLength("WIDTH_Logs_LogLevel", "Logs", "LogLevel", SHORT_TEXT_WIDTH),
    ForeignKey(
        "FK_Logs_Transactions",
        "Logs",
        "RelatedTransactionID",
        "Transactions",
        "TransactionID",
    ),
)
WAREHOUSE_CHECKS = (*WAREHOUSE_KEYS, *WAREHOUSE_ROW_RULES)

# The warehouse's not-null and max-length constraints, mapped to their staging source columns.
STAGED_COLUMN_RULES = (
    *(
        NotNull("not_null", "users", column)
        for column in ("id", "is_vip", "total_balance")
    ),
    *(
        NotNull("not_null", "cards", column)
        for column in ("id", "balance", "limit_amount")
    ),
    *(NotNull("not_null", "transactions", column) for column in ("id", "amount")),
    NotNull("not_null", "logs", "id"),
    MaxLength("max_length", "users", "email", EMAIL_WIDTH),
    MaxLength("max_length", "users", "phone_number", SHORT_TEXT_WIDTH),
    MaxLength("max_length", "cards", "card_number", SHORT_TEXT_WIDTH),
    MaxLength("max_length", "cards", "status", SHORT_TEXT_WIDTH),
    MaxLength("max_length", "transactions", "status", SHORT_TEXT_WIDTH),
    MaxLength("max_length", "logs", "log_level", SHORT_TEXT_WIDTH),
)


def cleaned_key_columns(extract_name: str, extract_df: DataFrame) -> DataFrame:
    """Clean an extract and select only the id and foreign key columns needed by the key checks."""
    cleaned_df = RULES[extract_name].apply(extract_df)
    key_columns = [
        "id",
        *(fk.column for fk in FOREIGN_KEYS if fk.table == extract_name),
    ]
    return cleaned_df.select(
        *(column for column in key_columns if column in cleaned_df.columns)
    )


def foreign_key_violations(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned child rows per `missing_key`, skipping constraints whose tables are absent."""
    return key_violations(cleaned_tables, FOREIGN_KEYS, "bigint").withColumnRenamed(
        "value", "missing_key"
    )


def unique_key_violations(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Report each null or duplicate `key_value` in the extracts, after casting but before deduplication."""
    typed_tables = {
        name: RULES[name].typed(extract_df) for name, extract_df in extracts.items()
    }
    return key_violations(typed_tables, UNIQUE_KEYS, "string").withColumnRenamed(
        "value", "key_value"
    )


def all_key_violations(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each `key_value` that still violates a primary, unique or foreign key after cleaning."""
    violations_df = key_violations(
        cleaned_tables, (*UNIQUE_KEYS, *FOREIGN_KEYS), "string"
    )
    return violations_df.withColumnRenamed("value", "key_value")


def column_violations(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the staged values that the warehouse would reject without defaults or truncation."""
    return value_violation_counts(extracts, STAGED_COLUMN_RULES)
