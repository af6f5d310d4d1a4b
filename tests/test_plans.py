"""End-to-end job tests, checked against the SQL definitions run on files decoded in plain Python."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from cardmill.analytics.views import VIEW_NAMES
from cardmill.catalog import discover_queries
from cardmill.cleaning.warehouse import FINAL_TABLES, unique_transactions
from cardmill.definitions import expand_parser_macros
from cardmill.plans import queries
from cardmill.plans.daily_run import DailyRun, daily_etl_run, read_loaded_tables
from cardmill.plans.generic_refresh import refresh_generic
from cardmill.plans.incremental import TransactionLedger
from cardmill.plans.ingest import IngestFailed, ingest_tables
from cardmill.plans.rules_refresh import refresh_rules
from cardmill.plans.warehouse_refresh import (
    Warehouse,
    refresh_warehouse,
    refresh_warehouse_quarantine,
)
from cardmill.quality.keys import FOREIGN_KEYS
from cardmill.sinks.archive import read_archived_files
from cardmill.sinks.audit import FileAuditSink, DatabaseAuditSink
from cardmill.sinks.commits import CommitLog
from cardmill.sinks.jdbc import Database
from cardmill.sinks.tables import AppendTable, OverwriteTable
from cardmill.snapshot import AS_OF_SETTING, DESTINATION_SETTING, Snapshot
from cardmill.sources.column_map import KNOWN_TABLES, ColumnMap, InvalidColumnMap
from cardmill.workspace import map_concurrently, create_marker_file
from tests import brute_force
from tests.brute_force import Landing
from tests.made_up import COLUMN_MAP, write_table
from tests.support import (
    AS_OF,
    assert_same_rows,
    run_sql_definition,
    make_landed_files,
    collect_sorted_rows,
    run_sql,
    settings,
    staged,
)

VIEW_DEFINITIONS = (
    "fraudulent_transactions",
    "vip_segments",
    "blocked_entities",
    "daily_transaction_summary",
)
MONEY_COLUMN_BY_TABLE = {
    "users": "total_balance",
    "cards": "balance",
    "reports": "total_amount",
    "logs": "NULL",
}


@pytest.fixture(scope="module")
def landing(data_dir):
    return Landing(data_dir)


@pytest.fixture(scope="module")
def decoded_dir(landing, tmp_path_factory):
    return landing.as_staging(tmp_path_factory.mktemp("decoded"))


@pytest.fixture(scope="module")
def column_map(spark):
    return ColumnMap.from_text(spark, COLUMN_MAP)


def fail_before_commit(monkeypatch, path_substring):
    """Raise InterruptedError just before committing any folder whose path contains `path_substring`."""
    original_commit = CommitLog.commit

    def fail_or_commit(self, folder):
        if path_substring in folder:
            raise InterruptedError("made-up stop")
        original_commit(self, folder)

    monkeypatch.setattr(CommitLog, "commit", fail_or_commit)


def expected_outcomes(landing):
    failures = {
        "missing": (None, None, 1, "Download Error"),
        "malformed": (None, None, 1, "CSV Parsing Error"),
        "empty": (0, 0, 0, "File is empty"),
    }
    return sorted(
        (
            file_id,
            name,
            f"t{key}.csv",
            AS_OF,
            *failures.get(file.state, (*[len(file.records)] * 2, 0, "Success")),
        )
        for key, name in KNOWN_TABLES.items()
        for file_id, file in landing.files_of(key)
    )


def test_ingest_outcomes(spark, data_dir, landing):
    outcomes_df = queries.ingest_tables(spark, data_dir)
    assert_same_rows(outcomes_df.drop("notes"), expected_outcomes(landing))
    assert all(row.notes.startswith(row.outcome) for row in outcomes_df.collect())


def test_generic_ingest_outcomes(spark, data_dir, landing):
    outcomes_df = queries.ingest_tables_generic(spark, data_dir)
    expected = [
        (
            file_id,
            key,
            entry["table"],
            entry["file"],
            AS_OF,
            *[len(file.records)] * 2,
            int(file.state != "readable"),
        )
        for key, entry in landing.catalog.items()
        for file_id, file in landing.files_of(key)
    ]
    assert_same_rows(outcomes_df.drop("notes"), expected)
    assert all(
        row.notes and (row.notes == "loaded") == (row.errors == 0)
        for row in outcomes_df.collect()
    )


def test_audit_rows_are_appended_after_existing_rows(spark, data_dir, landing):
    _, existing_rows = run_sql(
        data_dir, "SELECT * FROM retrieveinfo ORDER BY retrieve_id"
    )
    audit_rows = collect_sorted_rows(queries.append_audit(spark, data_dir))
    outcomes = expected_outcomes(landing)
    assert audit_rows[: len(existing_rows)] == existing_rows
    appended_rows = [
        (*row[:-1], row[-1].split(":")[0]) for row in audit_rows[len(existing_rows) :]
    ]
    assert appended_rows == [
        (audit_id, *outcome[2:])
        for audit_id, outcome in enumerate(outcomes, existing_rows[-1][0] + 1)
    ]


def test_rules_refresh_summary(spark, data_dir, landing, decoded_dir):
    cleaned_tables = {
        name: run_sql_definition(decoded_dir, f"clean_{name}")
        for name in KNOWN_TABLES.values()
    }
    valid_keys = {
        name: {None, *(row["id"] for row in rows)}
        for name, rows in cleaned_tables.items()
    }
    expected = []
    for key, name in KNOWN_TABLES.items():
        files = [file for _, file in landing.files_of(key) if file.state == "readable"]
        rows, foreign_keys = cleaned_tables[name], [
            fk for fk in FOREIGN_KEYS if fk.table == name
        ]
        counts = (
            sum(row["id"] is None for row in rows),
            sum(
                any(row[fk.column] not in valid_keys[fk.parent] for fk in foreign_keys)
                for row in rows
            ),
            sum(
                bool(
                    row.get("exceeds_transaction_threshold")
                    or row.get("exceeds_card_limit")
                )
                for row in rows
            ),
        )
        total_amount = float(
            sum(row.get(MONEY_COLUMN_BY_TABLE.get(name, "amount")) or 0 for row in rows)
        )
        expected.append(
            (
                name,
                len(files),
                sum(len(file.records) for file in files),
                len(rows),
                *counts,
                total_amount,
            )
        )
    assert_same_rows(queries.refresh_rules(spark, data_dir), expected)


def test_rules_refresh_writes_every_layer_and_can_be_rerun(
    spark, column_map, destination
):
    files_df = make_landed_files(
        spark,
        ("t02.csv", b"02-00,02-01,extra\n1,7, x\n1,8,y"),
        ("t01.csv", b'01-00\n"1'),
    )
    for _ in range(2):
        summary_df = refresh_rules(files_df, column_map, destination, AS_OF)
    assert summary_df.count() == 6
    assert collect_sorted_rows(
        OverwriteTable(spark, f"{destination}/cleaned", "cards").read()
    ) == [(1, 7, "x")]
    assert collect_sorted_rows(
        OverwriteTable(spark, destination, "key_violations").read()
    ) == [("FK_Cards_Users", "7", 1)]
    assert [path.name for path in Path(destination, "cleaned").glob("*.csv")] == [
        "cards.csv"
    ]
    assert len(list(Path(destination, "decoded").glob("*.csv"))) == 6
    assert collect_sorted_rows(
        read_archived_files(spark, destination)
    ) == collect_sorted_rows(files_df)
    assert collect_sorted_rows(
        FileAuditSink(spark, destination).read(), "retrieve_id", "errors"
    ) == [(1, 0), (2, 1), (3, 0), (4, 1)]


def test_generic_refresh_summary(spark, data_dir, landing, tmp_path):
    staging_dir = landing.as_staging(tmp_path, brute_force.by_key)
    expected = [
        ("limit_changes", len(landing.rows("08", brute_force.by_key, [])), 0, 0.0)
    ]
    expected += [
        (entry["table"], 0, 0, 0.0)
        for key, entry in landing.catalog.items()
        if not landing.files_of(key)
    ]
    for name in KNOWN_TABLES.values():
        time_col = "NULL" if name == "scheduled_payments" else "created_at"
        totals_sql = f"SELECT '{name}', count(*), count($time({time_col})), sum($money({MONEY_COLUMN_BY_TABLE.get(name, 'amount')}))"
        expected += run_sql(
            staging_dir, expand_parser_macros(f"{totals_sql} FROM stg_{name}")
        )[1]
    for name in ("fraud_detection", "vip_users", "blocked_users"):
        rows = run_sql_definition(staging_dir, name)
        expected.append(
            (
                name,
                len(rows),
                sum(row.get("created_at") is not None for row in rows),
                0.0,
            )
        )
    assert_same_rows(queries.refresh_generic(spark, data_dir), expected)


def test_generic_refresh_resolves_tables_only_from_column_map(spark, destination):
    def make_entry(table, file):
        return {"table": table, "file": file, "columns": {"a": "amount"}}

    tables = {
        "9": ("fees", "old.csv"),
        "1": ("fees", "f.csv"),
        "2": ("fees", "bad.csv"),
        "3": ("vip_users", "old.csv"),
    }
    map_entries = {key: make_entry(*names) for key, names in tables.items()}
    fee_files = [("f.csv", b"1-a\n5\n6"), ("f.csv", b""), ("f.csv", b"1-a\n7")]
    files_df = make_landed_files(
        spark, *fee_files, ("old.csv", b"9-a\n1"), ("bad.csv", b'"')
    )
    invalid_map = ColumnMap.from_text(
        spark, json.dumps(map_entries | {"4": make_entry(None, "f.csv")})
    )
    with pytest.raises(InvalidColumnMap, match="name no table"):
        refresh_generic(files_df, invalid_map, destination, AS_OF)
    assert not Path(destination).exists()

    summary_df = refresh_generic(
        files_df,
        ColumnMap.from_text(spark, json.dumps(map_entries)),
        destination,
        AS_OF,
    )
    assert collect_sorted_rows(
        summary_df, "table_name", "row_count", "money_total"
    ) == [
        ("blocked_users", 0, 0.0),
        ("fees", 3, 18.0),
        ("fraud_detection", 0, 0.0),
        ("vip_users", 0, 0.0),
    ]
    assert collect_sorted_rows(
        OverwriteTable(spark, f"{destination}/tables", "fees").read()
    ) == [(1, 5.0), (2, 6.0), (3, 7.0)]
    audit_df = spark.read.csv(f"{destination}/retrieveinfo_log.csv", header=True)
    assert collect_sorted_rows(audit_df.groupBy("notes").count()) == [
        ("error download", 2),
        ("loaded", 4),
    ]


def test_file_jobs_preserve_unmapped_columns_in_wide_tables(
    spark, tmp_path, destination
):
    output_paths = {
        "ingest_tables": "transactions/0-*",
        "ingest_tables_generic": "transactions/0-*",
        "refresh_rules": "cleaned/transactions.csv",
        "refresh_generic": "tables/transactions.csv",
        "daily_etl_run": "runs/*/clean-*/transactions",
        "stream_file_ingest": "decoded/transactions/0-*",
    }
    unmapped_cols = ["${a}", "${b}", "${env:HOME}", *(f"c{i}" for i in range(1000))]
    csv_text = f"{','.join(unmapped_cols)},id,from_card_id,amount,created_at\n{'x,' * len(unmapped_cols)}77,1,12.5,2024-01-01"
    write_table(
        tmp_path / "landing_files.parquet",
        "landing_files",
        [(1, "t03.csv", csv_text.encode())],
    )
    write_table(
        tmp_path / "column_map.parquet", "column_map", [("current", COLUMN_MAP)]
    )
    with settings(spark, {DESTINATION_SETTING: destination}):
        map_concurrently(
            spark,
            output_paths,
            lambda job: discover_queries()[job](spark, str(tmp_path)),
        )
    for job, path in output_paths.items():
        row = spark.read.load(
            f"{destination}/{job}/{path}",
            "csv" if "." in path else "parquet",
            header=True,
        ).first()
        assert [row[name] for name in unmapped_cols] == ["x"] * len(unmapped_cols), job
        assert (int(row["id"]), float(row["amount"])) == (77, 12.5), job


def test_table_write_failure_is_audited_and_does_not_block_other_tables(
    spark, column_map, destination
):
    files_df = make_landed_files(
        spark,
        ("t04.csv", b"id\n1\n2"),
        ("t01.csv", b"id\n1"),
        ("t04.csv", b""),
        ("t04.csv", b"id"),
    )
    audit_sink = FileAuditSink(spark, destination)
    create_marker_file(spark, f"{destination}/logs")
    with pytest.raises(IngestFailed, match="logs"):
        ingest_tables(files_df, column_map, destination, AS_OF, audit_sink)
    rows = audit_sink.read().orderBy("retrieve_id").collect()
    assert [
        (row.total_rows, row.processed_rows, row.errors, row.notes.split(":")[0])
        for row in rows
    ] == [
        (2, 2, 1, "Unexpected Error"),
        (1, 1, 0, "Success"),
        (0, 0, 0, "File is empty"),
        (0, 0, 1, "Unexpected Error"),
    ]
    assert (
        "Exception" in rows[0].notes
        and OverwriteTable(spark, destination, "users").read().count() == 1
    )


def test_unreachable_audit_table_is_logged_and_does_not_fail_ingest(
    spark, column_map, destination, caplog
):
    unreachable_sink = DatabaseAuditSink(Database(spark, "jdbc:nothing:here"))
    result = ingest_tables(
        make_landed_files(spark, ("t01.csv", b"id\n1")),
        column_map,
        destination,
        AS_OF,
        unreachable_sink,
    )
    assert (
        result.tables["users"].count() == 1
        and "audit table could not be written" in caplog.text
    )


def test_daily_run_counts(spark, data_dir, landing, decoded_dir):
    expected = [("ingest", "retrieveinfo", len(expected_outcomes(landing)))]
    for key, name in KNOWN_TABLES.items():
        cleaned_count = len(run_sql_definition(decoded_dir, f"clean_{name}"))
        decoded_count = len(landing.rows(key, brute_force.by_suffix, []))
        expected += [
            ("ingest", name, decoded_count),
            ("clean", name, cleaned_count),
            ("load", name, cleaned_count),
        ]
    for view, name in zip(VIEW_NAMES, VIEW_DEFINITIONS):
        expected.append(("views", view, len(run_sql_definition(decoded_dir, name))))
    assert_same_rows(queries.daily_etl_run(spark, data_dir), expected)


def test_daily_run_stops_at_failed_step_and_resumes_without_duplicates(
    spark, column_map, destination, monkeypatch
):
    files_df = make_landed_files(
        spark,
        ("t03.csv", b"03-00,03-01,03-03,03-05\n1,1,20000,2024-04-01"),
        ("t01.csv", None),
    )
    steps = ["ingest", "clean", "load", "views"]
    for num_completed, step in enumerate(steps):
        with monkeypatch.context() as patch:
            fail_before_commit(patch, f"T120000/{step}-")
            report = daily_etl_run(files_df, column_map, destination, AS_OF)
        assert (report.status, list(report.outputs)) == (
            f"FAILED at {step}",
            steps[:num_completed],
        )
        with pytest.raises(InterruptedError):
            report.row_counts()
    final_counts = collect_sorted_rows(
        daily_etl_run(files_df, column_map, destination, AS_OF).row_counts()
    )

    monkeypatch.setattr(DailyRun, "ingest", None)
    spark.catalog.dropTempView("vw_FraudulentTransactions")
    assert (
        collect_sorted_rows(
            daily_etl_run(files_df, column_map, destination, AS_OF).row_counts()
        )
        == final_counts
    )
    assert {(name, count) for _, name, count in final_counts if count} == {
        ("retrieveinfo", 2),
        ("transactions", 1),
        ("vw_FraudulentTransactions", 1),
        ("vw_DailyTransactionSummary", 1),
    }
    assert FileAuditSink(spark, destination).read().count() == 2
    assert read_loaded_tables(spark, destination)["transactions"].count() == 1
    assert spark.table("vw_FraudulentTransactions").count() == 1
    assert (
        AppendTable(spark, destination, "run_reports")
        .read()
        .filter("status = 'SUCCESS'")
        .count()
        == 2
    )


def make_small_staging(spark, amount="20000", email="a@mail.test"):
    transactions = ({"id": "1", "from_card_id": "1"}, {"id": "2"})
    return {
        "users": staged(spark, "users", {"id": "1", "email": email}),
        "cards": staged(
            spark, "cards", {"id": "1", "user_id": "1", "card_number": "A"}
        ),
        "transactions": staged(
            spark, "transactions", *transactions, amount=amount, created_at="2024-04-01"
        ),
        "logs": staged(spark, "logs", {"id": "1", "transaction_id": "1"}, {"id": "2"}),
    }


def test_refresh_is_published_only_when_valid_and_complete(
    spark, destination, monkeypatch
):
    def refresh(**overrides):
        return (
            refresh_warehouse(
                make_small_staging(spark, **overrides), destination, AS_OF
            )
            .first()
            .published
        )

    def get_published_totals():
        session_total = spark.table("vw_DailyTransactionSummary").first().TotalAmount
        reopened_df = Warehouse(spark.newSession(), destination).open(AS_OF)[
            "vw_DailyTransactionSummary"
        ]
        return session_total, reopened_df.first().TotalAmount

    assert refresh(amount="1")
    assert not refresh(amount="2", email="x" * 256)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "/releases/")
        refresh(amount="3")
    assert get_published_totals() == (2.0, 2.0)
    assert refresh(amount="4")
    assert get_published_totals() == (8.0, 8.0)


def test_quarantine_cascades_from_user_to_logs(spark, destination):
    refresh_warehouse_quarantine(
        make_small_staging(spark, email="x" * 256), destination, AS_OF
    )
    warehouse = Warehouse(spark, destination)
    violations = {
        name: collect_sorted_rows(warehouse.table(f"quarantine/{name}"), "broken_rule")
        for name in FINAL_TABLES
    }
    assert violations == {
        "Users": [("WIDTH_Users_EmailAddress",)],
        "Cards": [("FK_Cards_Users",)],
        "Transactions": [("FK_Transactions_Cards_From",)],
        "Logs": [("FK_Logs_Transactions",)],
    }
    assert collect_sorted_rows(
        spark.sql("SELECT TransactionID FROM vw_FraudulentTransactions")
    ) == [(2,)]


@pytest.fixture(scope="module")
def merge(data_dir, decoded_dir):
    """Return the existing and merged transactions as dicts keyed by transaction ID."""
    existing = {
        row["TransactionID"]: tuple(row.values())
        for row in run_sql_definition(data_dir, "unique_transactions")
    }
    incoming = sorted(
        tuple(row.values())
        for row in run_sql_definition(decoded_dir, "candidate_transactions")
    )
    return existing, existing | {row[1]: row[1:] for row in incoming}


def test_upsert_matches_dict_merge(spark, data_dir, merge):
    existing, merged = merge
    expected = [
        (
            *row,
            (
                "inserted"
                if key not in existing
                else "unchanged" if existing[key] == row else "updated"
            ),
        )
        for key, row in merged.items()
    ]
    assert_same_rows(queries.upsert_transactions(spark, data_dir), expected)


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, merge, tmp_path):
    existing, merged = merge
    changed_keys = [key for key, row in merged.items() if existing.get(key) != row]
    affected_dates = {
        table[key][5].date() for key in changed_keys for table in merge if key in table
    }
    staging_rows = [
        (n, *(None if v is None else str(v) for v in row))
        for n, row in enumerate(merged.values())
    ]
    write_table(tmp_path / "stg_transactions.parquet", "stg_transactions", staging_rows)
    rebuilt_rows = run_sql_definition(tmp_path, "daily_transaction_summary")
    expected = [
        (*row.values(), row["TransactionDate"] in affected_dates)
        for row in rebuilt_rows
    ]
    assert_same_rows(queries.refresh_changed_days(spark, data_dir), expected)


def test_ledger_recovers_from_interruption_without_double_counting(
    spark, destination, monkeypatch
):
    def make_transactions(*id_date_pairs):
        return staged(
            spark,
            "transactions",
            *({"id": key, "created_at": day} for key, day in id_date_pairs),
            amount="5",
        )

    def collect_daily_summary():
        return collect_sorted_rows(
            ledger.summary(), "TransactionDate", "TotalTransactions", "rewritten"
        )

    ledger = TransactionLedger(spark, destination)
    ledger.start(
        unique_transactions(make_transactions(("1", "2024-01-01"), ("2", "2024-01-09")))
    )
    ledger.refresh_summary()
    initial_rows = collect_sorted_rows(ledger.transactions())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "/Transactions/")
        ledger.merge(make_transactions(("1", "2024-01-02")))
    assert collect_sorted_rows(ledger.transactions()) == initial_rows

    ledger.merge(make_transactions(("1", "2024-01-02")))
    ledger.merge(make_transactions(("1", "2024-01-05"), ("1", "2024-01-03")))
    ledger.refresh_summary()
    assert collect_daily_summary() == [
        (date(2024, 1, 3), 1, True),
        (date(2024, 1, 9), 1, False),
    ]
    ledger.merge(make_transactions(("1", "2024-01-03")))
    ledger.refresh_summary()
    assert collect_daily_summary() == [
        (date(2024, 1, 3), 1, True),
        (date(2024, 1, 9), 1, False),
    ]
    assert collect_sorted_rows(
        ledger.transactions(), "TransactionID", "merge_action"
    ) == [(1, "updated"), (2, "unchanged")]


def test_incremental_refresh_recovers_from_failure_before_each_commit(
    spark, awkward_dir, destination, monkeypatch
):
    baseline_rows = queries.refresh_changed_days(spark, awkward_dir).collect()
    with settings(spark, {DESTINATION_SETTING: destination}):
        for path_substring in (
            "/Transactions/0-",
            "Summary/0-",
            "/Transactions/1-",
            "Summary/1-",
        ):
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                fail_before_commit(patch, path_substring)
                queries.refresh_changed_days(spark, awkward_dir)
        for _ in range(2):
            assert_same_rows(
                queries.refresh_changed_days(spark, awkward_dir), baseline_rows
            )
    assert any(row.rewritten for row in baseline_rows)


def test_as_of_defaults_to_current_time(spark, monkeypatch):
    monkeypatch.setattr("cardmill.snapshot._application_defaults", {})
    with settings(spark, {AS_OF_SETTING: ""}):
        assert datetime.now() <= Snapshot(spark, "anywhere").as_of <= datetime.now()
