"""Refresh the warehouse using the write-audit-publish pattern.

Each run writes its tables to its own release directory, which a single marker file then publishes atomically.
Readers see either the four old tables or the four new ones, and are unaffected by a run that fails validation
or is interrupted.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.analytics.views import publish_view, register_views
from cardmill.cleaning.warehouse import (
    FINAL_TABLES,
    final_cards,
    final_logs,
    final_transactions,
    final_users,
)
from cardmill.operators.columns import union_all
from cardmill.operators.constraints import split_by_rules, verdicts
from cardmill.plans.serving import ServingBackend, CatalogBackend
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.quality.keys import WAREHOUSE_CHECKS, WAREHOUSE_ROW_RULES
from cardmill.sinks.commits import CommitLog
from cardmill.sinks.tables import (
    COMPACT_CODEC,
    TableWriter,
    make_table_writer,
    write_parquet,
)
from cardmill.workspace import checkpoint, run_concurrently


class Warehouse:
    """Manages the warehouse releases under one destination."""

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.destination = destination
        self.releases = CommitLog(spark, f"{destination}/releases")
        self.shares = CommitLog(spark, f"{destination}/shares")

    def begin(self) -> str:
        """Return a directory for the next release, invisible to readers until committed."""
        return self.releases.begin(self.releases.next_number())

    def commit(self, release_dir: str, policy: Policy = DEFAULT_POLICY) -> None:
        """Commit a release and publish it to every namespace the warehouse is shared in."""
        self.releases.commit(release_dir)
        for namespace in self.shares.finished():
            CatalogBackend(self.spark, namespace, self.destination).publish(
                release_dir, policy
            )

    def publish(
        self,
        release_dir: str,
        tables: Mapping[str, DataFrame],
        as_of: datetime,
        policy: Policy = DEFAULT_POLICY,
    ) -> dict[str, DataFrame]:
        """Commit the release containing `tables`, then recreate and return the session's views."""
        self.commit(release_dir, policy)
        return self._register(tables, as_of, policy)

    def current_release(self) -> str:
        """Return the directory of the currently published release."""
        release_dir = self.releases.latest()
        if release_dir is None:
            raise FileNotFoundError(
                f"Nothing has been published at {self.releases.root}."
            )
        return release_dir

    def table(self, name: str) -> DataFrame:
        """Read a final table, `checks` or `quarantine/<table>` from the current release."""
        return self.spark.read.parquet(f"{self.current_release()}/{name}")

    def open(
        self, as_of: datetime, policy: Policy = DEFAULT_POLICY
    ) -> dict[str, DataFrame]:
        """Register the published tables and their four views for SQL queries in this session; return the views."""
        return self._register(
            {name: self.table(name) for name in FINAL_TABLES}, as_of, policy
        )

    def share(self, namespace: str, policy: Policy = DEFAULT_POLICY) -> None:
        """Expose the tables and views to other sessions in a catalog namespace, updated on every later publish."""
        CatalogBackend(self.spark, namespace, self.destination).publish(
            self.current_release(), policy
        )
        if not self.shares.find(namespace):
            self.shares.commit(self.shares.begin(namespace))

    def unused_folders(self) -> list[str]:
        """List superseded, rejected and abandoned release directories, which are safe to delete when no job uses them."""
        return self.releases.folders_other_than([self.releases.latest()])

    @staticmethod
    def _register(
        tables: Mapping[str, DataFrame], as_of: datetime, policy: Policy
    ) -> dict[str, DataFrame]:
        return register_views(
            {name: publish_view(df, name) for name, df in tables.items()}, as_of, policy
        )


def build_final_tables(
    staging_tables: Mapping[str, DataFrame],
    write_table: TableWriter,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Build and write the four final tables concurrently. Transactions run after cards are written.

    Logs need no shuffle and transactions need one, unless their IDs may have duplicates. That shuffle is a sort-merge
    join regardless of size, which co-locates each card's transactions for the checks and views that group by card.
    """

    def build_cards_and_transactions() -> tuple[DataFrame, DataFrame]:
        stored_cards_df = write_table("Cards", final_cards(staging_tables["cards"]))
        with_flags_df = final_transactions(
            staging_tables["transactions"],
            stored_cards_df.hint("merge"),
            policy,
            keys_first=True,
        )
        return stored_cards_df, write_table("Transactions", with_flags_df)

    (cards_df, transactions_df), users_df, logs_df = run_concurrently(
        staging_tables["cards"].sparkSession,
        build_cards_and_transactions,
        lambda: write_table("Users", final_users(staging_tables["users"])),
        lambda: write_table(
            "Logs", final_logs(staging_tables["logs"], keys_first=True)
        ),
    )
    return {
        "Users": users_df,
        "Cards": cards_df,
        "Transactions": transactions_df,
        "Logs": logs_df,
    }


def refresh_warehouse(
    staging_tables: Mapping[str, DataFrame],
    destination: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish new tables and views only if every check passes. Failed checks are reported, not raised.

    Returns one row per check with `checked_rows`, `violations` and the run's `published` flag.
    """
    warehouse = Warehouse(staging_tables["users"].sparkSession, destination)
    release_dir = warehouse.begin()
    tables = build_final_tables(
        staging_tables, make_table_writer(release_dir, COMPACT_CODEC), policy
    )
    checks_df, all_passed = _validate_release(tables, release_dir)
    if all_passed:
        warehouse.publish(release_dir, tables, as_of, policy)
    return checks_df.withColumn("published", F.lit(all_passed))


def refresh_warehouse_quarantine(
    staging_tables: Mapping[str, DataFrame],
    destination: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Quarantine rows that violate a constraint, along with their dependent rows, and publish the valid rows.

    Returns one row per table and view with `published_rows` and `quarantined_rows`.
    """
    warehouse = Warehouse(staging_tables["users"].sparkSession, destination)
    release_dir = warehouse.begin()
    valid_tables, quarantine_counts = _build_with_quarantine(
        staging_tables, release_dir, policy
    )
    views = warehouse.publish(release_dir, valid_tables, as_of, policy)
    return _count_object_rows(valid_tables | views, quarantine_counts)


def serve_warehouse(
    backend: ServingBackend, destination: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Refresh the warehouse in a catalog or database from its staging tables, quarantining invalid rows.

    The release is built and validated in `destination`, which also stores the quarantined rows. Returns one row per
    table with `published_rows` and `quarantined_rows`.
    """
    staging_tables = backend.staging()
    warehouse = Warehouse(staging_tables["users"].sparkSession, destination)
    release_dir = warehouse.begin()
    valid_tables, quarantine_counts = _build_with_quarantine(
        staging_tables, release_dir, policy
    )
    warehouse.commit(release_dir, policy)
    backend.publish(release_dir, policy)
    return _count_object_rows(valid_tables, quarantine_counts)


def _build_with_quarantine(
    staging_tables: Mapping[str, DataFrame], release_dir: str, policy: Policy
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write and validate a release; return the valid tables and the quarantined row count for each."""
    spark = staging_tables["users"].sparkSession
    write_table = make_table_writer(release_dir, COMPACT_CODEC)
    valid_tables, quarantine_counts = {}, {}
    # Checkpoint only cards, which are read twice: for their own table and for the transactions' limit lookup.
    candidate_tables = build_final_tables(
        staging_tables,
        lambda name, df: checkpoint(df) if name == "Cards" else df,
        policy,
    )
    for name, df in candidate_tables.items():
        table_rules = [rule for rule in WAREHOUSE_ROW_RULES if rule.table == name]
        valid_df, invalid_df, quarantine_counts[name] = split_by_rules(
            df, table_rules, valid_tables
        )
        valid_tables[name], _ = run_concurrently(
            spark,
            partial(write_table, name, valid_df),
            partial(write_table, f"quarantine/{name}", invalid_df),
        )
    if not _validate_release(valid_tables, release_dir)[1]:
        raise RuntimeError(
            f"Quarantine left rules broken; see {release_dir}/checks. Nothing was published."
        )
    return valid_tables, quarantine_counts


def _count_object_rows(
    objects: Mapping[str, DataFrame], quarantine_counts: Mapping[str, int]
) -> DataFrame:
    return union_all(
        df.select(
            F.lit(name).alias("object_name"),
            F.count("*").alias("published_rows"),
            F.lit(quarantine_counts.get(name, 0))
            .cast("bigint")
            .alias("quarantined_rows"),
        )
        for name, df in objects.items()
    )


def _validate_release(
    tables: Mapping[str, DataFrame], release_dir: str
) -> tuple[DataFrame, bool]:
    """Run every check and write the results to the release; return the results and whether all checks passed."""
    checks_df = write_parquet(
        verdicts(tables, WAREHOUSE_CHECKS), f"{release_dir}/checks"
    )
    return checks_df, checks_df.filter(F.col("violations") > 0).isEmpty()
