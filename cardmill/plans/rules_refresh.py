"""Rule-based refresh: decode coded CSV files into tables, clean them and validate their keys.

Writes `archive`, `archive_manifest`, `retrieveinfo`, `key_violations` and `refresh_summary` to the
destination, plus the six tables and their CSV exports under `decoded` and `cleaned`.
"""

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning import rules
from cardmill.operators.columns import any_of, union_all
from cardmill.operators.joins import lookup_join
from cardmill.plans.ingest import OUTCOMES, ingest_tables
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.quality.keys import FOREIGN_KEYS, all_key_violations
from cardmill.sinks.archive import archive_raw
from cardmill.sinks.audit import get_audit_sink
from cardmill.sinks.csv import write_csv
from cardmill.sinks.jdbc import Database
from cardmill.sinks.tables import TableWriter, replace_table
from cardmill.sources.column_map import ColumnMap
from cardmill.sources.landing import READABLE
from cardmill.workspace import map_concurrently, run_concurrently

# Candidate monetary columns in priority order; run summaries sum the first one present in a table.
MONEY_COLUMNS = ("amount", "total_balance", "balance", "total_amount")


def refresh_rules(
    files_df: DataFrame,
    column_map: ColumnMap,
    destination: str,
    as_of: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
    database: Database | None = None,
) -> DataFrame:
    """Run the full refresh and return one row of counts per table. Bad files and key violations do not fail the run.

    If `database` is provided, the audit table is stored there.
    """
    spark = files_df.sparkSession
    decoded_dir = f"{destination}/decoded"
    cleaned_dir = f"{destination}/cleaned"
    audit_sink = get_audit_sink(spark, destination, database)
    ingest_result, _ = run_concurrently(
        spark,
        lambda: ingest_tables(
            files_df, column_map, decoded_dir, as_of or datetime.now(), audit_sink
        ),
        lambda: archive_raw(files_df, destination),
    )

    def build_export_tasks(
        tables: Mapping[str, DataFrame], output_dir: str, skip_empty: bool
    ) -> Iterator[Callable[[], None]]:
        return (
            partial(write_csv, df, output_dir, name, skip_empty)
            for name, df in tables.items()
        )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, cleaned_dir, name)

    def validate_and_summarize() -> DataFrame:
        violations_df = replace_table(
            all_key_violations(cleaned_tables), destination, "key_violations"
        )
        return replace_table(
            _summarize(ingest_result.outcomes, cleaned_tables, violations_df),
            destination,
            "refresh_summary",
        )

    clean_task = partial(clean_tables, ingest_result.tables, write_table, policy)
    cleaned_tables, *_ = run_concurrently(
        spark,
        clean_task,
        *build_export_tasks(ingest_result.tables, decoded_dir, skip_empty=False),
    )
    summary_df, *_ = run_concurrently(
        spark,
        validate_and_summarize,
        *build_export_tasks(cleaned_tables, cleaned_dir, skip_empty=True),
    )
    return summary_df


def clean_tables(
    decoded: Mapping[str, DataFrame],
    write_table: TableWriter,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Clean and write the six tables concurrently. Transactions run after cards because they need the card limits."""
    cleaned_tables = {}

    def clean_sequentially(names: tuple[str, ...]) -> None:
        for name in names:
            cleaned_tables[name] = write_table(
                name,
                rules.clean_table(
                    name, decoded[name], cleaned_tables.get("cards"), policy
                ),
            )

    dependency_chain = ("cards", "transactions")
    chains = [
        dependency_chain,
        *((name,) for name in decoded if name not in dependency_chain),
    ]
    map_concurrently(decoded["cards"].sparkSession, chains, clean_sequentially)
    return {name: cleaned_tables[name] for name in decoded}


def get_money_column(df: DataFrame) -> Column:
    """Return the first of `MONEY_COLUMNS` present as a double, or a null literal if there is none."""
    candidates = (name for name in MONEY_COLUMNS if (name, "double") in df.dtypes)
    return next(map(F.col, candidates), F.lit(None).cast("double"))


def _summarize(
    outcomes_df: DataFrame,
    cleaned_tables: Mapping[str, DataFrame],
    violations_df: DataFrame,
) -> DataFrame:
    ingest_counts_df = outcomes_df.groupBy("table_name").agg(
        F.count_if(F.col("outcome") == OUTCOMES[READABLE]).alias("files_read"),
        F.sum("total_rows").alias("decoded_rows"),
    )
    cleaned_counts_df = union_all(
        _count_cleaned_rows(name, cleaned_tables, violations_df)
        for name in cleaned_tables
    )
    return ingest_counts_df.join(cleaned_counts_df, "table_name", "right").fillna(0)


def _count_cleaned_rows(
    table_name: str, cleaned_tables: Mapping[str, DataFrame], violations_df: DataFrame
) -> DataFrame:
    """Summarize a cleaned table. Orphans are found from the small set of known missing keys to avoid rescanning parents."""
    df = cleaned_tables[table_name]
    foreign_keys = [
        key
        for key in FOREIGN_KEYS
        if key.table == table_name and key.applies_to(cleaned_tables)
    ]
    for key in foreign_keys:
        missing_keys_df = violations_df.filter(F.col("constraint_name") == key.name)
        orphan_flags_df = missing_keys_df.select(
            F.col("key_value").try_cast("bigint").alias(key.column),
            F.lit(True).alias(key.name),
        )
        df = lookup_join(df, orphan_flags_df, key.column)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("cleaned_rows"),
        F.count_if(F.col("id").isNull() if "id" in df.columns else F.lit(False)).alias(
            "null_keys"
        ),
        F.count_if(any_of(F.col(key.name) for key in foreign_keys)).alias(
            "orphan_rows"
        ),
        F.count_if(
            rules.is_flagged() if table_name == "transactions" else F.lit(False)
        ).alias("flagged_rows"),
        F.sum(get_money_column(df)).alias("money_total"),
    )
