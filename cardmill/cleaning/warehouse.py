"""Warehouse cleaning profile: four final tables with fixed schemas, built from staged extracts.

Ids are parsed strictly, strings are truncated to the column width and trimmed of spaces only, and rows
missing a required value are dropped rather than filled with defaults.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.flags import over_limit, over_threshold
from cardmill.functions.contacts import looks_like_email, looks_like_phone
from cardmill.functions.readings import flag, instant, money, number, strict_integer
from cardmill.functions.text import fit, normalize
from cardmill.operators.columns import drop_missing_required, add_missing_string_columns
from cardmill.operators.dedup import deduplicate_by_both_keys, first_per_key
from cardmill.operators.joins import lookup_join, flag_candidate_matches
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.sources.tables import EXTRACT_COLUMNS, get_position_columns

# Column widths in characters for short text (statuses, levels, card and phone numbers), emails and boolean strings.
SHORT_TEXT_WIDTH = 50
EMAIL_WIDTH = 255
FLAG_WIDTH = 10


@dataclass(frozen=True)
class FinalTable:
    """Source extract, column expressions and required columns of a final table.

    `required` maps each required column to the rejection reason for rows missing it. The primary key comes first.
    """

    extract: str
    columns: Callable[[], dict[str, Column]]
    required: Mapping[str, str]

    @property
    def key(self) -> str:
        """The primary key."""
        return next(iter(self.required))

    def typed(self, staged_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Project all staged rows onto the final schema, keeping position columns and any `extra_cols`."""
        df = add_missing_string_columns(staged_df, EXTRACT_COLUMNS[self.extract])
        columns = (expr.alias(name) for name, expr in self.columns().items())
        return df.select(*get_position_columns(staged_df), *columns, *extra_cols)

    def candidates(self, staged_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Return the typed rows that have all required values, including duplicates."""
        return drop_missing_required(self.typed(staged_df, *extra_cols), self.required)

    def first_rows(self, staged_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Return the first valid row per primary key."""
        position_cols = get_position_columns(staged_df)
        return first_per_key(
            self.candidates(staged_df, *extra_cols), [self.key], position_cols
        ).drop(*position_cols)

    def unique_rows(self, staged_df: DataFrame, keys_first: bool = False) -> DataFrame:
        """Deduplicate by primary key, keeping the first valid row.

        With `keys_first`, duplicates are detected from the keys alone and only potential duplicates are shuffled.
        This scans the extract three times, so it is best used when all columns are needed.
        """
        if not keys_first:
            return self.first_rows(staged_df)
        df = add_missing_string_columns(staged_df, EXTRACT_COLUMNS[self.extract])
        key_col = self.columns()[self.key]
        duplicate_keys_df = (
            df.groupBy(key_col.alias("key"))
            .count()
            .filter(F.col("count") > 1)
            .select("key")
        )
        df = flag_candidate_matches(df, key_col, duplicate_keys_df, "_contested")
        unique_df = self.candidates(df.filter(~F.col("_contested"))).drop(
            *get_position_columns(staged_df)
        )
        return unique_df.unionByName(self.first_rows(df.filter("_contested")))


def _normalised_status() -> Column:
    return F.lower(fit(F.col("status"), SHORT_TEXT_WIDTH))


def _user_columns() -> dict[str, Column]:
    phone = fit(F.col("phone_number"), SHORT_TEXT_WIDTH)
    return {
        "UserID": strict_integer(F.col("id")),
        "FullName": F.trim("name"),
        "PhoneNumber": phone,
        "EmailAddress": F.lower(F.trim("email")),
        "RegistrationDate": instant(F.col("created_at")),
        "LastActivityDate": instant(F.col("last_active_at")),
        "IsVIP": flag(fit(F.col("is_vip"), FLAG_WIDTH)),
        "TotalBalance": money(F.col("total_balance")),
        "IsEmailValid": looks_like_email(F.col("email")),
        "IsPhoneValid": looks_like_phone(phone),
    }


def _card_columns() -> dict[str, Column]:
    return {
        "CardID": strict_integer(F.col("id")),
        "UserID": strict_integer(F.col("user_id")),
        "CardNumber": fit(F.col("card_number"), SHORT_TEXT_WIDTH),
        "CurrentBalance": money(F.col("balance")),
        "IssueDate": instant(F.col("created_at")),
        "CardType": F.trim("card_type"),
        "CreditLimit": money(F.col("limit_amount")),
        "CardStatus": _normalised_status(),
    }


def _transaction_columns() -> dict[str, Column]:
    return {
        "TransactionID": strict_integer(F.col("id")),
        "FromCardID": strict_integer(F.col("from_card_id")),
        "ToCardID": strict_integer(F.col("to_card_id")),
        "TransactionAmount": number(F.col("amount")),
        "TransactionStatus": _normalised_status(),
        "TransactionTimestamp": instant(F.col("created_at")),
        "TransactionType": F.trim("transaction_type"),
    }


def _log_columns() -> dict[str, Column]:
    return {
        "LogEntryID": strict_integer(F.col("id")),
        "RelatedTransactionID": strict_integer(F.col("transaction_id")),
        "Message": F.col("log_message"),
        "LogTimestamp": instant(F.col("created_at")),
        "LogLevel": F.col("log_level"),
    }


USERS = FinalTable("users", _user_columns, {"UserID": "bad_id"})
CARDS = FinalTable(
    "cards",
    _card_columns,
    {"CardID": "bad_id", "UserID": "bad_user_id", "CardNumber": "no_card_number"},
)
TRANSACTIONS = FinalTable(
    "transactions",
    _transaction_columns,
    {
        "TransactionID": "bad_id",
        "TransactionAmount": "bad_amount",
        "TransactionTimestamp": "bad_created_at",
    },
)
LOGS = FinalTable("logs", _log_columns, {"LogEntryID": "bad_id"})

# Listed in dependency order, with parent tables first.
FINAL_TABLES = {
    "Users": USERS,
    "Cards": CARDS,
    "Transactions": TRANSACTIONS,
    "Logs": LOGS,
}


def is_flagged() -> Column:
    """Check whether a warehouse transaction has either fraud flag set."""
    return F.col("ExceedsTransactionThreshold") | F.col("ExceedsCardLimit")


def flag_reason() -> Column:
    """Return the reason for a flagged warehouse transaction: `threshold`, `card_limit` or `both`."""
    return (
        F.when(~F.col("ExceedsCardLimit"), "threshold")
        .when(~F.col("ExceedsTransactionThreshold"), "card_limit")
        .otherwise("both")
    )


def has_status(status: str) -> Column:
    """Check whether a warehouse transaction has the given status."""
    return F.col("TransactionStatus") == status


def is_transfer() -> Column:
    """Check whether a warehouse transaction's type is `transfer`, ignoring case."""
    return F.lower("TransactionType") == "transfer"


def transaction_day() -> Column:
    """Return a warehouse transaction's calendar date."""
    return F.col("TransactionTimestamp").cast("date")


def is_error_log() -> Column:
    """Check whether a warehouse log entry's level is `error`, ignoring case and surrounding whitespace."""
    return normalize(F.col("LogLevel")) == "error"


def final_users(staged_df: DataFrame) -> DataFrame:
    """Build the Users table from the first row per valid id, with lenient contact validation."""
    return USERS.first_rows(staged_df)


def final_cards(staged_df: DataFrame) -> DataFrame:
    """Build the Cards table from rows that are first for their id and have the lowest id for their card number."""
    position_cols = get_position_columns(staged_df)
    return deduplicate_by_both_keys(
        CARDS.candidates(staged_df), "CardID", "CardNumber", position_cols
    ).drop(*position_cols)


def unique_transactions(staged_df: DataFrame, keys_first: bool = False) -> DataFrame:
    """Build the Transactions table without fraud flags, for callers that do not need the join to cards."""
    return TRANSACTIONS.unique_rows(staged_df, keys_first)


def with_sending_card(
    transactions_df: DataFrame, cards_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join the sending card's columns from the Cards table, with nulls for unmatched rows.

    Fraud flags are derived from the same join if they are not already present.
    """
    joined_df = lookup_join(transactions_df, cards_df, {"FromCardID": "CardID"})
    amount = F.col("TransactionAmount")
    limit = F.col("CreditLimit")
    fraud_cols = {
        "ExceedsTransactionThreshold": over_threshold(amount, policy.amount_threshold),
        "ExceedsCardLimit": over_limit(amount, limit),
        "CardLimitCompared": F.zeroifnull(limit),
    }
    return (
        joined_df
        if set(fraud_cols) <= set(transactions_df.columns)
        else joined_df.withColumns(fraud_cols)
    )


def with_fraud_flags(
    transactions_df: DataFrame, cards_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add both fraud flags and the card limit used in the comparison."""
    return with_sending_card(
        transactions_df, cards_df.select("CardID", "CreditLimit"), policy
    ).drop("CreditLimit")


def final_transactions(
    staged_df: DataFrame,
    cards_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys_first: bool = False,
) -> DataFrame:
    """Build the Transactions table from the first row per id with a valid amount and timestamp, adding fraud flags."""
    return with_fraud_flags(
        unique_transactions(staged_df, keys_first), cards_df, policy
    )


def final_logs(staged_df: DataFrame, keys_first: bool = False) -> DataFrame:
    """Build the Logs table from the first row per valid id, leaving message and level unchanged."""
    return LOGS.unique_rows(staged_df, keys_first)
