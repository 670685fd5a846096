"""JDBC database access. Executors transfer the data; only short SQL statements run on the driver."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, octet_length
from pyspark.sql.types import StringType

from moodtape.sources.scratch import create_scratch_folder, is_local_mode

JDBC_URL_CONF_KEY = "spark.moodtape.jdbc.url"
MIN_TEXT_WIDTH = 255
# Derby's maximum VARCHAR length. Longer strings fall back to the dialect's large text type.
MAX_TEXT_WIDTH = 32_672


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark JDBC options, such as ``user``; ``connections`` caps write parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        """Read a table or a parenthesised subquery, with predicate pushdown and column pruning."""
        return self.spark.read.jdbc(
            self.url, table, properties={"preferTimestampNTZ": "true", **self.options}
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0])

    def load(self, table: str, rows: DataFrame) -> None:
        """Create or overwrite a table with ``rows``. Strings use VARCHAR, which unlike CLOB supports comparison."""
        widths = {
            name: width
            for name, width in compute_varchar_widths(rows).items()
            if width <= MAX_TEXT_WIDTH
        }
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        if widths:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR({width})" for name, width in widths.items()
            )
        rows.write.jdbc(self.url, table, mode="overwrite", properties=options)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits when the block exits and rolls back on error."""
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.options)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class Transaction:
    """A wrapper around an open JDBC connection that handles SQL dialect differences."""

    def __init__(self, connection):
        self._connection = connection
        self._catalog = connection.getMetaData()

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        statement = self._connection.createStatement()
        try:
            return statement.executeUpdate(sql)
        finally:
            statement.close()

    def has_table(self, table: str) -> bool:
        stored_name = (
            table.upper() if self._catalog.storesUpperCaseIdentifiers() else table
        )
        result_set = self._catalog.getTables(
            self._connection.getCatalog(),
            self._connection.getSchema(),
            stored_name,
            None,
        )
        try:
            return result_set.next()
        finally:
            result_set.close()

    def rename(self, table: str, new_name: str) -> None:
        is_derby = "Derby" in self._catalog.getDatabaseProductName()
        self.execute(
            f"RENAME TABLE {table} TO {new_name}"
            if is_derby
            else f"ALTER TABLE {table} RENAME TO {new_name}"
        )

    def quoted(self, column: str) -> str:
        """Quote a column name the way Spark does when it creates a table."""
        quote = self._catalog.getIdentifierQuoteString()
        return f"{quote}{column}{quote}"


def compute_varchar_widths(rows: DataFrame) -> dict[str, int]:
    """Return a width per string column that fits its longest value, whether measured in bytes or characters."""
    string_columns = [
        column.name for column in rows.schema if isinstance(column.dataType, StringType)
    ]
    width_exprs = [
        greatest(F.max(octet_length(name)), lit(MIN_TEXT_WIDTH)).alias(name)
        for name in string_columns
    ]
    return rows.agg(*width_exprs).first().asDict() if string_columns else {}


def get_session_database(spark: SparkSession) -> Database:
    """Return the database set in the Spark session config.

    In local mode, fall back to a temporary embedded Derby database if none is configured. It needs
    no server and is not visible to other processes.
    """
    url = spark.conf.get(JDBC_URL_CONF_KEY, None)
    if url:
        return Database(spark, url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {JDBC_URL_CONF_KEY} to a database that every executor can reach"
        )
    folder = create_scratch_folder(spark, "database").path.removeprefix("file:")
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{folder}/market;create=true", connections=1)
