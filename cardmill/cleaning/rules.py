"""Rules cleaning profile: one lenient cleaner per extract.

Strings are stripped, ids are parsed leniently, and deduplication keeps the first row per key. To tolerate
schema drift, rules for missing columns are skipped and unknown columns pass through.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.flags import over_limit, over_threshold
from cardmill.functions.contacts import is_well_formed_email, is_well_formed_phone
from cardmill.functions.readings import flag, instant, lenient_integer, money, number
from cardmill.functions.text import normalize, strip
from cardmill.operators.columns import (
    ColumnParser,
    cast_existing_columns,
    drop_missing_required,
)
from cardmill.operators.dedup import first_per_key, deduplicate_by_optional_key
from cardmill.operators.joins import lookup_join
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.sources.tables import get_position_columns


@dataclass(frozen=True)
class TableRules:
    """Column parsers, required columns and ordered deduplication keys for one extract."""

    readings: Mapping[str, ColumnParser]
    required: tuple[str, ...] = ()
    keys: tuple[str, ...] = ("id",)

    def typed(self, extract_df: DataFrame) -> DataFrame:
        """Parse the declared columns and strip all other string columns, keeping every row."""
        default_parsers = {
            name: strip for name, dtype in extract_df.dtypes if dtype == "string"
        }
        return cast_existing_columns(extract_df, {**default_parsers, **self.readings})

    def complete(self, extract_df: DataFrame) -> DataFrame:
        """Return the typed rows that have all required values."""
        return drop_missing_required(self.typed(extract_df), self.required)

    def unique_by(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate by `key`, keeping the first row. Expects rows that have all required values."""
        if key not in df.columns:
            return df
        if key in self.required:
            return first_per_key(df, [key], get_position_columns(df))
        return deduplicate_by_optional_key(df, key, get_position_columns(df))

    def apply(self, extract_df: DataFrame) -> DataFrame:
        """Parse the extract, drop rows missing required values, and deduplicate by each key in sequence."""
        df = self.complete(extract_df)
        for key in self.keys:
            df = self.unique_by(df, key)
        return df.drop(*get_position_columns(df))


def _parse_stripped_flag(text: Column) -> Column:
    return flag(strip(text))


RULES = {
    "users": TableRules(
        {
            "id": lenient_integer,
            "created_at": instant,
            "last_active_at": instant,
            "is_vip": _parse_stripped_flag,
            "total_balance": money,
        }
    ),
    "cards": TableRules(
        {
            "id": lenient_integer,
            "user_id": lenient_integer,
            "balance": money,
            "created_at": instant,
            "limit_amount": money,
            "status": normalize,
        },
        required=("id", "user_id", "card_number"),
        keys=("id", "card_number"),
    ),
    "transactions": TableRules(
        {
            "id": lenient_integer,
            "from_card_id": lenient_integer,
            "to_card_id": lenient_integer,
            "amount": money,
            "status": normalize,
            "created_at": instant,
        },
        required=("id", "from_card_id", "created_at"),
    ),
    "logs": TableRules(
        {
            "id": lenient_integer,
            "transaction_id": lenient_integer,
            "created_at": instant,
        }
    ),
    "reports": TableRules(
        {
            "id": lenient_integer,
            "created_at": instant,
            "total_transactions": lenient_integer,
            "flagged_transactions": lenient_integer,
            "total_amount": number,
            "report_date": instant,
            "metric_value": money,
        }
    ),
    "scheduled_payments": TableRules(
        {
            "id": lenient_integer,
            "card_id": lenient_integer,
            "from_card_id": lenient_integer,
            "amount": money,
            "scheduled_date": instant,
            "status": normalize,
        },
        required=("id", "from_card_id", "scheduled_date"),
    ),
}

# Maps each contact flag to its source column and validator.
CONTACT_FLAGS = {
    "is_email_valid": ("email", is_well_formed_email),
    "is_phone_valid": ("phone_number", is_well_formed_phone),
}
FRAUD_FLAGS = ("exceeds_transaction_threshold", "exceeds_card_limit")


def is_flagged() -> Column:
    """Check whether a cleaned transaction has either fraud flag set."""
    return F.col("exceeds_transaction_threshold") | F.col("exceeds_card_limit")


def added_columns(table_name: str, columns: Collection[str]) -> list[str]:
    """Return the columns that cleaning adds to an extract with the given input columns."""
    if table_name == "users":
        return [
            flag_name
            for flag_name, (column, _) in CONTACT_FLAGS.items()
            if column in columns
        ]
    return [*FRAUD_FLAGS, "card_limit"] if table_name == "transactions" else []


def with_contact_flags(users_df: DataFrame) -> DataFrame:
    """Add email and phone validity flags to typed users. Invalid contacts are kept."""
    return users_df.withColumns(
        {
            name: check(F.col(column))
            for name, (column, check) in CONTACT_FLAGS.items()
            if column in users_df.columns
        }
    )


def with_fraud_flags(
    transactions_df: DataFrame,
    cards_df: DataFrame | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag typed transactions that exceed the threshold or, if cleaned cards are provided, the card limit."""
    has_limits = cards_df is not None and {"id", "limit_amount"} <= set(
        cards_df.columns
    )
    if has_limits and "from_card_id" in transactions_df.columns:
        limits_df = cards_df.select("id", F.col("limit_amount").alias("_limit"))
        df = lookup_join(transactions_df, limits_df, {"from_card_id": "id"})
    else:
        df = transactions_df.withColumn("_limit", F.lit(0.0))
    amount = F.col("amount") if "amount" in df.columns else F.lit(None).cast("double")
    fraud_cols = {
        "exceeds_transaction_threshold": over_threshold(
            amount, policy.amount_threshold
        ),
        "exceeds_card_limit": over_limit(amount, F.col("_limit")),
        "card_limit": F.zeroifnull("_limit"),
    }
    return df.withColumns(fraud_cols).drop("_limit")


def clean_users(users_df: DataFrame) -> DataFrame:
    """Deduplicate users by id and add contact flags. Null ids are treated as a single key."""
    return with_contact_flags(RULES["users"].apply(users_df))


def clean_cards(cards_df: DataFrame) -> DataFrame:
    """Keep cards with an id, user id and card number, deduplicated by id and then by card number."""
    return RULES["cards"].apply(cards_df)


def clean_transactions(
    transactions_df: DataFrame,
    cards_df: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate and flag transactions with an id, sender and timestamp. `cards_df` must already be cleaned."""
    return with_fraud_flags(
        RULES["transactions"].apply(transactions_df), cards_df, policy
    )


def clean_logs(logs_df: DataFrame) -> DataFrame:
    """Deduplicate log entries by id. Rows with unparseable values are kept."""
    return RULES["logs"].apply(logs_df)


def clean_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate upstream reports by id. Unparseable counts and totals become null rather than 0."""
    return RULES["reports"].apply(reports_df)


def clean_scheduled_payments(payments_df: DataFrame) -> DataFrame:
    """Keep scheduled payments with an id, paying card and due date, deduplicated by id."""
    return RULES["scheduled_payments"].apply(payments_df)


def clean_table(
    table_name: str,
    extract_df: DataFrame,
    cards_df: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Clean an extract with the rules for `table_name`. Only transactions use the cleaned `cards_df`."""
    if table_name == "transactions":
        return clean_transactions(extract_df, cards_df, policy)
    return (
        clean_users(extract_df)
        if table_name == "users"
        else RULES[table_name].apply(extract_df)
    )
