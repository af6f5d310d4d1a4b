"""Tests for the JDBC sink against an embedded Derby database."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from cardmill.plans import queries
from cardmill.plans.daily_run import daily_etl_run
from cardmill.plans.generic_refresh import refresh_generic
from cardmill.sinks.audit import DatabaseAuditSink
from cardmill.sinks.jdbc import (
    CONNECTIONS_SETTING,
    PROPERTY_SETTINGS,
    URL_SETTING,
    Database,
)
from cardmill.sources.column_map import ColumnMap
from cardmill.sources.tables import SCHEMAS
from tests.made_up import COLUMN_MAP
from tests.support import (
    AS_OF,
    make_df,
    make_landed_files,
    collect_sorted_rows,
    settings,
)

CARDS_SCHEMA = "id bigint, user_id bigint, card_number string, balance double, at timestamp_ntz, ok boolean, note string"
# Card numbers are synthetic.
VALID_CARDS = [
    (
        1,
        1,
        "0007",
        0.1,
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        True,
        "名前😀" * 20_000,
    ),
    (2**53 + 1, None, "😀" * 50, None, None, None, None),
]


@pytest.fixture
def database(spark, tmp_path):
    return Database.embedded(spark, str(tmp_path / "database"))


@pytest.mark.parametrize("keys", [["id"], []])
def test_task_retry_does_not_load_duplicate_rows(spark, database, monkeypatch, keys):
    original_insert = Database.insert
    df = spark.range(100)

    def insert_with_simulated_retry(self, name, batch):
        monkeypatch.undo()
        original_insert(self, name, batch.union(batch.filter("id < 30")))

    monkeypatch.setattr(Database, "insert", insert_with_simulated_retry)
    database.replace_tables({"Numbers": df}, {"Numbers": keys})
    assert collect_sorted_rows(database.read("Numbers")) == collect_sorted_rows(df)


def test_daily_run_and_generic_refresh_load_database(spark, database, destination):
    files = make_landed_files(
        spark, ("t02.csv", b"02-00,02-01,02-02,02-03\n1,7,0007,-5\n2,7," + b"9" * 120)
    )
    column_map = ColumnMap.from_text(spark, COLUMN_MAP)
    assert (
        daily_etl_run(
            files, column_map, f"{destination}/daily", AS_OF, database=database
        ).status
        == "SUCCESS"
    )
    assert collect_sorted_rows(database.read("Cards"), "id", "card_number") == [
        (1, "0007")
    ]
    refresh_generic(
        files, column_map, f"{destination}/generic", AS_OF, database=database
    )
    assert database.read("cards").count() == 2
    assert collect_sorted_rows(database.read("blocked_users")) == [
        (1, "Negative balance", AS_OF)
    ]


def test_database_audit_sink_records_each_run_once_and_enforces_unique_key(
    spark, database
):
    existing_row = (7, "t01.csv", None, None, None, None, "it's old")
    history = make_df(spark, SCHEMAS["retrieveinfo"], [existing_row])
    audit_sink = DatabaseAuditSink(database)
    for run_id in ("monday's", "monday's", None):
        audit_sink.adopt(history)
        audit_sink.record(history.withColumnRenamed("retrieve_id", "file_id"), run_id)
    assert collect_sorted_rows(audit_sink.read()) == [
        (retrieve_id, *existing_row[1:]) for retrieve_id in (7, 8, 9)
    ]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute(['INSERT INTO "retrieveinfo" ("retrieve_id") VALUES (9)'])


def test_connection_is_configured_from_spark_conf(spark, database):
    # Dummy credentials for testing.
    properties = {
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        "user": "app",
        "password": "made-up",
    }
    conf = {PROPERTY_SETTINGS[name]: value for name, value in properties.items()}
    with settings(spark, conf | {URL_SETTING: database.url, CONNECTIONS_SETTING: "2"}):
        configured_db = Database.configured(spark)
    assert (configured_db.properties, configured_db.connections) == (
        properties,
        2,
    ) and not configured_db.has("Users")
    assert Database.configured(spark) is None
