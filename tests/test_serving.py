"""Tests for serving the warehouse from a Spark catalog and an embedded Derby database."""

import uuid
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from cardmill.analytics.views import SUMMARY_VIEW, VIEW_NAMES, VIP_VIEW, view_totals
from cardmill.plans import queries
from cardmill.plans.serving import DatabaseBackend, CatalogBackend
from cardmill.plans.warehouse_refresh import (
    Warehouse,
    refresh_warehouse,
    serve_warehouse,
)
from cardmill.sinks.jdbc import Database
from cardmill.snapshot import DESTINATION_SETTING, Snapshot
from tests.support import AS_OF, assert_same_rows, collect_sorted_rows, settings, staged


@pytest.fixture(params=["catalog", "database"])
def host(request, spark, tmp_path, destination):
    if request.param == "catalog":
        return CatalogBackend(spark, f"bank_{uuid.uuid4().hex}", destination)
    return DatabaseBackend(Database.embedded(spark, str(tmp_path / "database")))


def make_single_payment_staging(spark, amount, created_at):
    payment = {
        "id": "1",
        "from_card_id": "1",
        "amount": str(amount),
        "status": "completed",
        "created_at": str(created_at),
    }
    return {
        "users": staged(spark, "users", {"id": "1"}),
        "cards": staged(
            spark, "cards", {"id": "1", "user_id": "1", "card_number": "A"}
        ),
        "transactions": staged(spark, "transactions", payment),
        "logs": staged(spark, "logs", {"id": "1", "transaction_id": "1"}),
    }


def test_served_tables_and_views_match_session_dataframes(
    spark, host, awkward_dir, destination
):
    host.stage(
        {
            name: Snapshot(spark, awkward_dir).staged(name)
            for name in ("users", "cards", "transactions", "logs")
        }
    )
    serve_warehouse(host, destination)
    host.set_clock(AS_OF)
    warehouse = Warehouse(spark, destination)
    for name, expected_df in {
        **warehouse.open(AS_OF),
        "Cards": warehouse.table("Cards"),
    }.items():
        assert host.read(name).dtypes == expected_df.dtypes
        assert_same_rows(host.read(name), expected_df)


def test_views_reflect_clock_and_latest_successful_publish(
    spark, host, destination, monkeypatch
):
    def publish(amount):
        staging_tables = make_single_payment_staging(
            spark, amount, datetime.now() - timedelta(days=80)
        )
        host.stage({name: df.drop("row_pos") for name, df in staging_tables.items()})
        serve_warehouse(host, destination)

    def raise_interrupted(*_):
        raise InterruptedError("made-up stop")

    def fail_on_create_view(database, statements, original_execute=Database.execute):
        original_execute(
            database,
            (
                raise_interrupted() if "CREATE VIEW" in statement else statement
                for statement in statements
            ),
        )

    publish(1)
    publish(200_000)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogBackend, "publish", raise_interrupted)
        patch.setattr(Database, "execute", fail_on_create_view)
        publish(3)
    assert collect_sorted_rows(
        host.read(VIP_VIEW), "TotalAmountLast90Days", "VipCategory"
    ) == [(200_000, "High Volume VIP")]
    host.set_clock(datetime.now() + timedelta(days=20))
    assert host.read(VIP_VIEW).isEmpty()
    if isinstance(host, DatabaseBackend):
        with pytest.raises(Py4JJavaError, match="FK_Cards_Users"):
            host.database.execute(['DELETE FROM "Users"'])


def test_shared_warehouse_updates_are_visible_in_other_sessions(spark, destination):
    reader_session = spark.newSession()
    refresh_warehouse(make_single_payment_staging(spark, 1, AS_OF), destination, AS_OF)
    Warehouse(spark, destination).share("bank")
    assert reader_session.table(f"bank.{SUMMARY_VIEW}").first().TotalAmount == 1
    refresh_warehouse(make_single_payment_staging(spark, 2, AS_OF), destination, AS_OF)
    assert reader_session.table(f"bank.{SUMMARY_VIEW}").first().TotalAmount == 2
    plan = (
        reader_session.sql("SELECT UserID FROM bank.Cards")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<UserID:bigint>" in plan


def test_serve_warehouse_reports_initial_republished_and_later_view_totals(
    spark, sample_dir, destination
):
    with settings(spark, {DESTINATION_SETTING: destination}):
        result_rows = queries.serve_warehouse(spark, sample_dir).collect()
    totals_by_phase = {
        name: [row[1:] for row in result_rows if row.reading == name]
        for name in ("first", "republished", "later")
    }
    warehouse = Warehouse(spark, f"{destination}/serve_warehouse")
    assert_same_rows(totals_by_phase["republished"], view_totals(warehouse.open(AS_OF)))
    assert_same_rows(
        totals_by_phase["later"],
        view_totals(warehouse.open(AS_OF + timedelta(days=30))),
    )
    queries.refresh_warehouse_quarantine(spark, sample_dir)
    assert_same_rows(
        totals_by_phase["first"],
        view_totals({name: spark.table(name) for name in VIEW_NAMES}),
    )
    assert (
        len(
            {
                tuple(sorted(row[:2] for row in rows))
                for rows in totals_by_phase.values()
            }
        )
        > 1
    )
