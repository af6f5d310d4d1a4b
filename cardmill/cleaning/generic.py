"""Generic cleaning profile: infer column types from column names alone, without dropping any rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.readings import instant, money, truthy
from cardmill.functions.text import named
from cardmill.operators.columns import ColumnParser, cast_existing_columns
from cardmill.operators.joins import lookup_join
from cardmill.operators.ordered import with_row_numbers, with_running_totals
from cardmill.sources.tables import get_position_columns

# Columns parsed as booleans and as numbers, respectively.
FLAG_COLUMNS = ("is_vip", "is_blocked")
NUMBER_COLUMNS = (
    "amount",
    "total_balance",
    "balance",
    "limit_amount",
    "total_transactions",
    "flagged_transactions",
    "total_amount",
)


def get_parser_for_column(column_name: str) -> ColumnParser | None:
    """Infer a parser from the column name. `date` matches as a substring, even in `updated_by`."""
    if column_name in FLAG_COLUMNS:
        return truthy
    if column_name in NUMBER_COLUMNS:
        return money
    return instant if column_name.endswith("_at") or "date" in column_name else None


def cast_by_name(df: DataFrame) -> DataFrame:
    """Cast columns whose names imply a type. All others, including ids, remain strings."""
    return cast_existing_columns(
        df,
        {
            name: parser
            for name in df.columns
            if (parser := get_parser_for_column(name))
        },
    )


def ensure_id(df: DataFrame, file_counts_df: DataFrame | None = None) -> DataFrame:
    """Add a consecutive `id` column in row order, starting at 1, if the column is missing.

    If `df` contains every record of its source files, pass each file's `file_id` and `record_count` as
    `file_counts_df` to sort only the files instead of the records.
    """
    if "id" in df.columns:
        return df
    if file_counts_df is None:
        numbered_df = with_row_numbers(df, get_position_columns(df), "id")
    else:
        counts_df = file_counts_df.filter(F.col("record_count") > 0).select(
            "file_id", "record_count"
        )
        cumulative_df = with_running_totals(
            counts_df, [], ["file_id"], {"end": F.col("record_count")}
        )
        offsets_df = cumulative_df.select(
            "file_id", (F.col("end") - F.col("record_count")).alias("id")
        )
        numbered_df = lookup_join(df, offsets_df, "file_id").withColumn(
            "id", F.col("id") + F.col("record_no")
        )
    return numbered_df.select("id", *map(named, df.columns))


def clean_generic(df: DataFrame, file_counts_df: DataFrame | None = None) -> DataFrame:
    """Cast a decoded table's columns by name and ensure it has an `id` column."""
    return ensure_id(cast_by_name(df), file_counts_df)
