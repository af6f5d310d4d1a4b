"""Daily ETL pipeline: ingest, clean, load and create views, stopping at the first failed step.

A run is identified by its `as_of`. Each step writes its outputs under `runs/<as_of>` and is then committed,
so rerunning resumes from the first uncommitted step. Use `read_loaded_tables` for the current cleaned tables
and `Warehouse` for the current final tables and views.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.analytics.views import VIEW_NAMES
from cardmill.functions.times import timestamp_ntz_literal
from cardmill.operators.columns import union_all
from cardmill.plans.ingest import ingest_tables
from cardmill.plans.load_database import declare_foreign_keys, load_database_tables
from cardmill.plans.rules_refresh import clean_tables
from cardmill.plans.warehouse_refresh import Warehouse, build_final_tables
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.quality.keys import all_key_violations
from cardmill.sinks.audit import AUDIT_TABLE, get_audit_sink
from cardmill.sinks.commits import CommitLog
from cardmill.sinks.jdbc import Database
from cardmill.sinks.tables import AppendTable, OverwriteTable, make_table_writer
from cardmill.sources.column_map import KNOWN_TABLES, ColumnMap
from cardmill.workspace import map_concurrently

logger = logging.getLogger(__name__)

Outputs = dict[str, DataFrame]


@dataclass(frozen=True)
class RunReport:
    """The status and timing of a run, with the stored outputs of each completed step."""

    started_at: datetime
    ended_at: datetime
    outputs: dict[str, Outputs]
    failed_step: str | None = None
    error: Exception | None = None

    @property
    def duration(self) -> timedelta:
        """The elapsed time of the run."""
        return self.ended_at - self.started_at

    @property
    def status(self) -> str:
        """The run status: `SUCCESS` or `FAILED at <step>`."""
        return f"FAILED at {self.failed_step}" if self.failed_step else "SUCCESS"

    def row_counts(self) -> DataFrame:
        """Return the row count of each step output, or raise the run's error if it failed."""
        if self.error is not None:
            raise self.error
        return union_all(
            df.select(
                F.lit(step).alias("step_name"),
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
            )
            for step, outputs in self.outputs.items()
            for name, df in outputs.items()
        )


class DailyRun:
    """A resumable daily ETL run. If `database` is given, the load step also replaces its tables."""

    def __init__(
        self,
        files: DataFrame,
        column_map: ColumnMap,
        destination: str,
        as_of: datetime,
        policy: Policy = DEFAULT_POLICY,
        database: Database | None = None,
    ):
        self.spark = files.sparkSession
        self.files = files
        self.column_map = column_map
        self.destination = destination
        self.as_of = as_of
        self.policy = policy
        self.database = database
        self.name = as_of.strftime("%Y%m%dT%H%M%S")
        self.steps = CommitLog(self.spark, f"{destination}/runs/{self.name}")
        self.audit = get_audit_sink(self.spark, destination, database)
        self.warehouse = Warehouse(self.spark, destination)
        self.outputs: dict[str, Outputs] = {}

    def run(self) -> RunReport:
        """Run all pending steps. A step failure is returned in the report rather than raised."""
        started_at = datetime.now()
        failed_step = None
        error = None
        steps = {
            "ingest": (self.ingest, self._ingested),
            "clean": (
                self.clean,
                lambda output_dir: self._read(output_dir, KNOWN_TABLES.values()),
            ),
            "load": (self.load, lambda _: self.outputs["clean"]),
            "views": (self.create_views, self._reopened_views),
        }
        for step, (execute, restore) in steps.items():
            try:
                self.outputs[step] = self._once(step, execute, restore)
            except Exception as exc:
                logger.exception("Run %s failed at step %s.", self.name, step)
                failed_step, error = step, exc
                break
        report = RunReport(started_at, datetime.now(), self.outputs, failed_step, error)
        self._record(report)
        return report

    def ingest(self, output_dir: str) -> Outputs:
        """Decode the files and idempotently record their outcomes in the audit trail."""
        ingested = ingest_tables(
            self.files, self.column_map, output_dir, self.as_of, self.audit, self.name
        )
        return ingested.tables | {
            AUDIT_TABLE: make_table_writer(output_dir)(AUDIT_TABLE, ingested.outcomes)
        }

    def clean(self, output_dir: str) -> Outputs:
        """Clean the decoded tables using the rules profile."""
        decoded = {name: self.outputs["ingest"][name] for name in KNOWN_TABLES.values()}
        return clean_tables(decoded, make_table_writer(output_dir), self.policy)

    def load(self, output_dir: str) -> Outputs:
        """Publish the cleaned tables with a single commit marker for this run. Key violations are only reported."""
        cleaned = self.outputs["clean"]
        commit_log = CommitLog(self.spark, f"{self.destination}/tables")
        make_table_writer(output_dir)("key_violations", all_key_violations(cleaned))
        commit_log.commit(f"{commit_log.next_number()}-{self.name}")
        if self.database is not None:
            load_database_tables(cleaned, self.database, self.destination)
            if not declare_foreign_keys(cleaned, self.database):
                logger.warning(
                    "Orphans keep the foreign keys from being declared; see %s.",
                    output_dir,
                )
        return cleaned

    def create_views(self, output_dir: str) -> Outputs:
        """Publish the final tables and views, using the decoded tables as staging, and snapshot each view."""
        release = self.warehouse.begin()
        tables = build_final_tables(
            self.outputs["ingest"], make_table_writer(release), self.policy
        )
        views = self.warehouse.publish(release, tables, self.as_of, self.policy)
        return map_concurrently(
            self.spark,
            views,
            lambda name: make_table_writer(output_dir)(name, views[name]),
        )

    def _once(
        self,
        step: str,
        execute: Callable[[str], Outputs],
        restore: Callable[[str], Outputs],
    ) -> Outputs:
        committed_dir = self.steps.finished().get(step)
        if committed_dir:
            return restore(committed_dir)
        output_dir = self.steps.begin(step)
        outputs = execute(output_dir)
        self.steps.commit(output_dir)
        return outputs

    def _ingested(self, output_dir: str) -> Outputs:
        """Read the stored ingest outputs and retry the audit write in case the audit table was unreachable."""
        tables = {
            name: OverwriteTable(self.spark, output_dir, name).read()
            for name in KNOWN_TABLES.values()
        }
        outcomes = self.spark.read.parquet(f"{output_dir}/{AUDIT_TABLE}")
        self.audit.try_to_record(outcomes, self.name)
        return tables | {AUDIT_TABLE: outcomes}

    def _reopened_views(self, output_dir: str) -> Outputs:
        self.warehouse.open(self.as_of, self.policy)
        return self._read(output_dir, VIEW_NAMES)

    def _read(self, output_dir: str, names: Iterable[str]) -> Outputs:
        return {name: self.spark.read.parquet(f"{output_dir}/{name}") for name in names}

    def _record(self, report: RunReport) -> None:
        timings = (report.started_at, report.ended_at, report.duration)
        logger.info(
            "Run %s: %s. Started %s, ended %s, took %s.",
            self.name,
            report.status,
            *timings,
        )
        report_df = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(self.as_of).alias("as_of"),
            timestamp_ntz_literal(report.started_at).alias("started_at"),
            timestamp_ntz_literal(report.ended_at).alias("ended_at"),
            F.lit(report.duration.total_seconds()).alias("duration_seconds"),
            F.lit(report.status).alias("status"),
        )
        AppendTable(self.spark, self.destination, "run_reports").append(report_df)


def read_loaded_tables(spark: SparkSession, destination: str) -> Outputs:
    """Read a consistent snapshot of the six cleaned tables from the latest run that reached its load step."""
    marker = CommitLog(spark, f"{destination}/tables").latest()
    if marker is None:
        raise FileNotFoundError(f"No daily run has loaded tables at {destination}.")
    clean_dir = CommitLog(
        spark, f"{destination}/runs/{marker.rpartition('-')[2]}"
    ).find("clean")
    return {
        name: spark.read.parquet(f"{clean_dir}/{name}")
        for name in KNOWN_TABLES.values()
    }


def daily_etl_run(
    files: DataFrame,
    column_map: ColumnMap,
    destination: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    database: Database | None = None,
) -> RunReport:
    """Run or resume the daily pipeline for `as_of`. This is the entry point for schedulers."""
    return DailyRun(files, column_map, destination, as_of, policy, database).run()
