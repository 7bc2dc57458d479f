"""Tables in a relational database, written and read by the executors over JDBC."""

from collections.abc import Collection, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from gridtide.errors import MissingInputError
from gridtide.session import is_local_mode
from gridtide.sinks.scratch import create_scratch_folder

SETTINGS_PREFIX = "spark.gridtide.jdbc."
_STAGING_SUFFIX = "_staging"
# Rename statements, keyed by JDBC subprotocol, for databases that don't support ALTER TABLE ... RENAME TO.
_RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {} TO {}",
    "db2": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename {}, {}",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection options, such as ``user`` and ``password``.

    ``connections`` limits the number of concurrent JDBC connections opened by tasks.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 50_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database named by ``spark.gridtide.jdbc.url``, if any; sibling settings become options."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Set up an embedded Derby database in a scratch folder for trying out jobs; Derby is bundled with Spark.

        It runs in the driver JVM and opens no port, so executors in other processes cannot connect to it.
        """
        if not is_local_mode(spark):
            raise MissingInputError(
                f"name a database that all executors can reach in {SETTINGS_PREFIX}url"
            )
        folder_uri = urlsplit(create_scratch_folder(spark, "database"), "file")
        if folder_uri.scheme != "file":
            raise MissingInputError(
                f"an embedded database needs a local disk; name another in {SETTINGS_PREFIX}url"
            )
        properties = {
            "derby.stream.error.file": f"{folder_uri.path}/derby.log",
            "derby.storage.pageSize": "32768",
            # A large insert takes a table lock, so other tasks should wait for it rather than time out.
            "derby.locks.waitTimeout": "-1",
        }
        for name, value in properties.items():
            spark.sparkContext.setSystemProperty(name, value)
        return cls(f"jdbc:derby:{folder_uri.path}/warehouse;create=true")

    def stage_table(self, name: str, df: DataFrame) -> str:
        """Overwrite the staging table for ``name`` and return the staging table's name.

        Each task inserts in a single transaction, so a failed task leaves no partial writes.
        """
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(
            self.url,
            name + _STAGING_SUFFIX,
            mode="overwrite",
            properties=dict(self.options),
        )
        return name + _STAGING_SUFFIX

    def swap_in(self, spark: SparkSession, names: Collection[str]) -> None:
        """Replace the target tables with their staging tables, atomically if the database supports transactional DDL."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        table_options = {
            name: jdbc.JdbcOptionsInWrite(self.url, name, options) for name in names
        }
        rename_sql = _RENAME_SQL_BY_DIALECT.get(
            self.url.split(":")[1], "ALTER TABLE {} RENAME TO {}"
        )
        with closing(
            dialect.createConnectionFactory(next(iter(table_options.values()))).apply(
                -1
            )
        ) as connection:
            existing = [
                name
                for name, opts in table_options.items()
                if jdbc.JdbcUtils.tableExists(connection, opts)
            ]
            statements = [
                *map(dialect.dropTable, existing),
                *(rename_sql.format(name + _STAGING_SUFFIX, name) for name in names),
            ]
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read_table(
        self,
        spark: SparkSession,
        name: str,
        partition_col: str,
        lower_bound: int,
        upper_bound: int,
    ) -> DataFrame:
        """Read a whole table in parallel on ``partition_col``; the bounds set the stride and do not filter rows."""
        reader = spark.read.option("fetchsize", self.batch_size)
        return reader.jdbc(
            self.url,
            name,
            partition_col,
            lower_bound,
            upper_bound,
            self.connections,
            properties=dict(self.options),
        )
