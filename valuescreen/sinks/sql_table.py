"""JDBC sink that stores results for dashboards, with display labels as column names."""

from collections.abc import Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from valuescreen.schemas import RESULT_LABELS
from valuescreen.sinks.history import conform_to_schema, to_display_labels
from valuescreen.workspace import cached

_MAX_LOAD_ATTEMPTS = 3
_MAX_SCORE = 10


@dataclass(frozen=True)
class SqlTable:
    """A table in any JDBC database that uses ANSI identifier quoting, such as PostgreSQL.

    Attributes:
        url: JDBC URL of the database.
        name: Table name. It is quoted, so its case is preserved.
        properties: Connection properties such as ``user`` and ``password``.
        connections: Maximum number of tasks that may connect to the database concurrently.
    """

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> Self:
        """Return a table in a new in-memory Derby database. Requires Spark local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "executors cannot see an embedded database; give a JDBC address"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid4().hex};create=true", name)

    def append(self, results: DataFrame) -> None:
        """Append a run atomically, creating the table if it does not exist.

        Each task commits independently, so a task retried after executor loss can write duplicate
        rows. The run is therefore written to a staging table first, then copied to the target
        table in a single statement once the row count is verified.
        """
        with cached(to_display_labels(conform_to_schema(results))) as df:
            self._create_for(df)
            if not any(self._load(df) for _ in range(_MAX_LOAD_ATTEMPTS)):
                raise RuntimeError(
                    f"could not stage each row exactly once for {self.name}"
                )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored runs with the result schema, in parallel partitions by score."""
        return conform_to_schema(
            spark.read.option("preferTimestampNTZ", "true").jdbc(
                self.url,
                _quote_identifier(self.name),
                column=_quote_identifier(RESULT_LABELS["test_points"]),
                lowerBound=0,
                upperBound=_MAX_SCORE + 1,
                numPartitions=min(self.connections, _MAX_SCORE + 1),
                properties={"fetchsize": "10000", **self.properties},
            )
        )

    def _load(self, df: DataFrame) -> bool:
        """Load ``df`` through a new staging table. Return False on a row count mismatch."""
        spark = df.sparkSession
        staging = replace(self, name=f"staging_{uuid4().hex}")
        staging._create_for(df)
        try:
            staging._insert(df)
            if staging._count(spark) != df.count():
                return False
            columns = ", ".join(map(_quote_identifier, df.columns))
            select_sql = f"SELECT {columns} FROM {_quote_identifier(staging.name)}"
            self._run(
                spark,
                f"INSERT INTO {_quote_identifier(self.name)} ({columns}) {select_sql}",
            )
            return True
        finally:
            self._run(spark, f"DROP TABLE {_quote_identifier(staging.name)}")

    def _create_for(self, df: DataFrame) -> None:
        """Create the table with the schema of ``df`` if it does not exist."""
        self._insert(df.limit(0))

    def _insert(self, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(
            self.url, _quote_identifier(self.name), "append", dict(self.properties)
        )

    def _count(self, spark: SparkSession) -> int:
        with self._statement(spark) as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) FROM {_quote_identifier(self.name)}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _run(self, spark: SparkSession, sql: str) -> None:
        with self._statement(spark) as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def _statement(self, spark: SparkSession):
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, properties)) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
