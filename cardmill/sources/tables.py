"""Schemas and readers for the input tables of a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.text import named
from cardmill.workspace import resolve_hadoop_path

# An extract is ordered by one of these: the row's position in a staged table, or its position in a file.
ROW_POSITION = ("row_pos",)
FILE_POSITION = ("file_id", "record_no")

# The decoded columns of each extract; all arrive as strings.
EXTRACT_COLUMNS = {
    "users": (
        "id",
        "name",
        "phone_number",
        "email",
        "created_at",
        "last_active_at",
        "is_vip",
        "total_balance",
    ),
    "cards": (
        "id",
        "user_id",
        "card_number",
        "balance",
        "created_at",
        "card_type",
        "limit_amount",
        "status",
        "is_blocked",
    ),
    "transactions": (
        "id",
        "from_card_id",
        "to_card_id",
        "amount",
        "status",
        "created_at",
        "transaction_type",
    ),
    "logs": ("id", "transaction_id", "log_message", "created_at", "log_level"),
    "reports": (
        "id",
        "report_type",
        "created_at",
        "total_transactions",
        "flagged_transactions",
        "total_amount",
    ),
    "scheduled_payments": (
        "id",
        "card_id",
        "from_card_id",
        "amount",
        "scheduled_date",
        "status",
    ),
}
# Limit changes are only delivered as files; they are never staged.
DELIVERED_COLUMNS = EXTRACT_COLUMNS | {
    "limit_changes": (
        "card_id",
        "limit_amount",
        "changed_at",
        "effective_date",
        "updated_by",
    )
}

SCHEMAS = {
    **{
        f"stg_{table}": ", ".join(
            ["row_pos bigint", *(f"{name} string" for name in columns)]
        )
        for table, columns in EXTRACT_COLUMNS.items()
    },
    "landing_files": "file_id bigint, file_name string, content binary",
    "log_file_blocks": "block_id bigint, file_name string, content binary",
    "column_map": "map_name string, body string",
    "retrieveinfo": (
        "retrieve_id bigint, source_file string, retrieved_at timestamp_ntz, total_rows bigint, "
        "processed_rows bigint, errors bigint, notes string"
    ),
    "fraud_reviews": "review_id bigint, transaction_id string, reviewed_at timestamp_ntz, is_fraud boolean",
}


def get_position_columns(extract: DataFrame) -> tuple[str, ...]:
    """Return the columns that order an extract's rows and so determine which row counts as first."""
    for position_columns in (ROW_POSITION, FILE_POSITION):
        if set(position_columns) <= set(extract.columns):
            return position_columns
    raise ValueError(
        f"An extract needs the columns {ROW_POSITION} or {FILE_POSITION} to order its rows."
    )


def with_arbitrary_order(df: DataFrame) -> DataFrame:
    """Stage an unordered table, such as a database table, as string columns with a hash-based `row_pos`.

    Which row comes first for a key is arbitrary, but deterministic across runs and retries.
    """
    string_df = df.select(
        *(named(name).cast("string").alias(name) for name in df.columns)
    )
    return string_df.select(F.xxhash64(F.to_json(F.struct("*"))).alias("row_pos"), "*")


def as_staging(df: DataFrame) -> DataFrame:
    """Convert a catalog or database table to staging format: string columns plus `row_pos`, generated if missing."""
    if "row_pos" not in df.columns:
        return with_arbitrary_order(df)
    return df.withColumns(
        {name: named(name).cast("string") for name in df.columns if name != "row_pos"}
    )


def prepend_delivered_records(delivered: DataFrame, staged: DataFrame) -> DataFrame:
    """Union both inputs so that delivered records, in file order, sort before staged rows and take precedence."""

    def with_row_position(df: DataFrame, *position: Column) -> DataFrame:
        value_columns = (
            named(name) for name in df.columns if name not in get_position_columns(df)
        )
        row_pos = F.struct(*position).cast(
            "struct<staged:boolean,major:bigint,minor:bigint>"
        )
        return df.select(row_pos.alias("row_pos"), *value_columns)

    delivered_rows = with_row_position(
        delivered, F.lit(False), *map(F.col, FILE_POSITION)
    )
    return delivered_rows.unionByName(
        with_row_position(staged, F.lit(True), F.col("row_pos"), F.lit(0)),
        allowMissingColumns=True,
    )


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the data folder contains a table with this name."""
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    return file_system.exists(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema: missing columns are null and undeclared ones are dropped."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema.

    By default a micro-batch reads all available files. With `files_per_batch`, files are read oldest
    first, so they must have been written in row order.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory unless its path is a glob; this glob matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
