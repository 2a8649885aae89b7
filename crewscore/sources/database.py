"""Create, upsert into and read keyed tables in a relational database over JDBC.

Spark's JDBC writer cannot upsert, and each task commits separately. Executors therefore write changes
in parallel to a staging table, and a single standard ``MERGE`` statement applies them atomically.
Staged rows are deduplicated with ``DISTINCT``, because a task lost just after its commit is retried.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StringType, StructType

from crewscore.folders import Folder, is_local_mode
from crewscore.operators.patches import DELIVERED_MASK_COLUMN

SETTING_PREFIX = "spark.crewscore.database."

# Some databases ignore trailing spaces when comparing text. Storing a hash with the key distinguishes "7"
# from "7 " and provides an evenly distributed partition column for parallel reads.
_KEY_HASH = "key_hash"
_KEEP, _CLEAR, _SET = 0, 1, 2
_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
}


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``properties`` are passed to JDBC and hold the user and password.

    Text columns are declared as ``text_type``, which defaults to the unbounded ``TEXT``. Derby defaults to a
    bounded ``VARCHAR`` because it cannot compare values of its longer text types.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    text_type: str | None = None

    @property
    def declared_text_type(self) -> str:
        return self.text_type or (
            "VARCHAR(32672)" if self.url.startswith("jdbc:derby:") else "TEXT"
        )

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.crewscore.database.url``, or a new embedded one if unset.

        Under the same prefix, ``.user`` and ``.password`` set the credentials and ``.text_type`` the text column type.
        """
        setting_names = ("url", "text_type", "user", "password")
        settings = {
            name: value
            for name in setting_names
            if (value := spark.conf.get(SETTING_PREFIX + name, None))
        }
        url = settings.pop("url", None)
        text_type = settings.pop("text_type", None)
        return cls(url, settings, text_type=text_type) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database. Requires local mode, as executors in other processes cannot connect."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        folder = Folder.scratch(spark, "database").path.removeprefix("file:")
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(f"jdbc:derby:{folder}/data;create=true", max_connections=2)


@dataclass(frozen=True)
class KeyedTable:
    """A database table with the given ``schema``, uniquely keyed by the text column ``key``."""

    spark: SparkSession
    database: Database
    name: str
    schema: StructType
    key: str

    def exists(self) -> bool:
        """Return whether the table exists in the connection's schema, matching its name case-insensitively."""
        with closing(self._connect()) as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == self.name.lower():
                    return True
        return False

    def create(self, df: DataFrame) -> None:
        """Create and populate the table. The primary key is added after the load, which is much faster."""
        columns = self._columns_of(df)
        with self._uploaded(df, columns) as staging_table:
            self._commit(
                f"CREATE TABLE {self.name} ({self._definitions(self.schema.names)})",
                f"INSERT INTO {self.name} ({_listed([*self._keys, *columns])}) "
                f"SELECT DISTINCT {self._inserted_values(columns)} FROM {staging_table} s",
                f"ALTER TABLE {self.name} ADD PRIMARY KEY ({_listed(self._keys)})",
            )

    def upsert(self, changes: DataFrame) -> None:
        """Insert new rows and update existing rows by key. For a patch, only the delivered columns are applied."""
        columns = self._columns_of(changes)
        with self._uploaded(changes, columns) as staging_table, self._work_table(
            columns
        ) as deduped_table:
            self._commit(
                f"INSERT INTO {deduped_table} SELECT DISTINCT * FROM {staging_table}",
                self._merge_statement(deduped_table, columns),
            )

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned by key hash."""
        df = self.spark.read.option("fetchsize", 10_000).jdbc(
            self.database.url,
            self.name,
            column=_KEY_HASH,
            lowerBound=-(2**31),
            upperBound=2**31,
            numPartitions=self.database.max_connections,
            properties=dict(self.database.properties),
        )
        return df.select(*self.schema.names)

    @property
    def _keys(self) -> list[str]:
        return [self.key, _KEY_HASH]

    def _columns_of(self, changes: DataFrame) -> list[str]:
        return [
            name
            for name in self.schema.names
            if name != self.key and name in changes.columns
        ]

    @contextmanager
    def _work_table(self, columns: Sequence[str]) -> Iterator[str]:
        """Create a staging table for encoded changes, yield its name and drop it on exit."""
        table_name = f"{self.name}_{uuid.uuid4().hex[:12]}"
        actions_ddl = "".join(f", {_action(column)} INTEGER" for column in columns)
        self._commit(
            f"CREATE TABLE {table_name} ({self._definitions([self.key, *columns])}{actions_ddl})"
        )
        try:
            yield table_name
        finally:
            self._commit(f"DROP TABLE {table_name}")

    @contextmanager
    def _uploaded(self, changes: DataFrame, columns: Sequence[str]) -> Iterator[str]:
        with self._work_table(columns) as staging_table:
            options = {
                "batchsize": 10_000,
                "numPartitions": self.database.max_connections,
            }
            writer = self._encode(changes, columns).write.options(**options)
            writer.jdbc(
                self.database.url,
                staging_table,
                "append",
                dict(self.database.properties),
            )
            yield staging_table

    def _encode(self, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Pair each value with a keep, clear or set action.

        Null strings are staged as empty strings, because Spark cannot bind null text for every database.
        """
        optional_columns = (
            changes.schema[DELIVERED_MASK_COLUMN].dataType.names
            if DELIVERED_MASK_COLUMN in changes.columns
            else ()
        )

        def encode_value(name: str) -> Column:
            is_text = self.schema[name].dataType == StringType()
            return coalesce(name, lit("")).alias(name) if is_text else col(name)

        def encode_action(name: str) -> Column:
            is_omitted = (
                ~col(DELIVERED_MASK_COLUMN)[name]
                if name in optional_columns
                else lit(False)
            )
            return (
                when(is_omitted, _KEEP)
                .when(isnull(name), _CLEAR)
                .otherwise(_SET)
                .alias(f"{name}_action")
            )

        return changes.select(
            self.key,
            F.hash(self.key).alias(_KEY_HASH),
            *map(encode_value, columns),
            *map(encode_action, columns),
        )

    def _inserted_values(self, columns: Sequence[str]) -> str:
        values = (
            f"CASE WHEN s.{_action(name)} = {_SET} THEN s.{_quote_identifier(name)} END"
            for name in columns
        )
        return ", ".join(
            [*(f"s.{_quote_identifier(key)}" for key in self._keys), *values]
        )

    def _merge_statement(self, source_table: str, columns: Sequence[str]) -> str:
        merge_condition = " AND ".join(
            f"t.{key} = s.{key}" for key in map(_quote_identifier, self._keys)
        )
        assignments = ", ".join(
            f"{_quote_identifier(name)} = CASE WHEN s.{_action(name)} = {_SET} THEN s.{_quote_identifier(name)} "
            f"WHEN s.{_action(name)} = {_KEEP} THEN t.{_quote_identifier(name)} END"
            for name in columns
        )
        return (
            f"MERGE INTO {self.name} t USING {source_table} s ON {merge_condition} "
            f"WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({_listed([*self._keys, *columns])}) "
            f"VALUES ({self._inserted_values(columns)})"
        )

    def _definitions(self, columns: Sequence[str]) -> str:
        sql_types = {**_SQL_TYPES, "string": self.database.declared_text_type}
        column_types = {
            name: sql_types[self.schema[name].dataType.simpleString()]
            for name in columns
        }
        column_types |= {
            self.key: f"{self.database.declared_text_type} NOT NULL",
            _KEY_HASH: "INTEGER NOT NULL",
        }
        return ", ".join(
            f"{_quote_identifier(name)} {sql_type}"
            for name, sql_type in column_types.items()
        )

    def _commit(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.database.url, properties)


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _action(column: str) -> str:
    return _quote_identifier(f"{column}_action")


def _listed(columns: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, columns))
