"""Tests for KeyedTable against a database embedded in the test process."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType
from crewscore.sources.database import SETTING_PREFIX, Database, KeyedTable
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "record_id string, note string, amount int"
ROWS = [("007", "", None), ("7", None, 1), ("7 ", " padded ", 2)]


@pytest.fixture
def notes(spark) -> KeyedTable:
    table = KeyedTable(
        spark,
        Database.embedded(spark),
        "notes",
        StructType.fromDDL(SCHEMA),
        "record_id",
    )
    table.create(create_df(spark, SCHEMA, ROWS + ROWS[:1]))
    return table


def test_upsert_deduplicates_rows_from_task_retries(spark, notes):
    changes_df = create_df(
        spark, "record_id string, amount int", [("7", None), ("8", 3)]
    )
    notes.upsert(changes_df.union(changes_df))
    assert collect_sorted_tuples(notes.read()) == [
        ROWS[0],
        ("7", None, None),
        ROWS[2],
        ("8", None, 3),
    ]


def test_failed_upsert_rolls_back_and_drops_staging_table(spark, notes):
    notes._commit('ALTER TABLE notes ADD CHECK ("amount" < 100)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        notes.upsert(
            create_df(
                spark,
                SCHEMA,
                [("7", "fine", 5), ("8", "fine", 6), ("9", "too much", 100)],
            )
        )
    assert collect_sorted_tuples(notes.read()) == ROWS
    catalog_df = spark.read.jdbc(notes.database.url, "SYS.SYSTABLES").filter(
        "TABLETYPE = 'T'"
    )
    assert collect_sorted_tuples(catalog_df, "TABLENAME") == [("NOTES",)]


def test_text_type_has_length_limit_only_for_derby():
    # These are dummy JDBC URLs; no connection is opened.
    databases = (
        Database("jdbc:derby:x"),
        Database("jdbc:postgresql:x"),
        Database("jdbc:h2:x", text_type="VARCHAR"),
    )
    assert [database.declared_text_type for database in databases] == [
        "VARCHAR(32672)",
        "TEXT",
        "VARCHAR",
    ]


def test_reads_database_settings_from_session_config(spark):
    # The URL and credentials are dummy values; no connection is opened.
    session = spark.newSession()
    settings = {
        "url": "jdbc:postgresql://db.example.invalid/safety",
        "user": "loader",
        "password": "pw1",
    }
    for name, value in settings.items():
        session.conf.set(SETTING_PREFIX + name, value)
    database = Database.of_session(session)
    assert database.properties == {"user": "loader", "password": "pw1"}
    assert "db.example.invalid" in repr(database) and "pw1" not in repr(database)
