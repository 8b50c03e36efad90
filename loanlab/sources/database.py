"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from loanlab.functions.numbers import finite_or_null
from loanlab.sources.scratch import (
    is_local,
    local_scratch_folder,
    materialize,
    scratch_scope,
)

_JDBC_BATCH_SIZE = "10000"
_MAX_WRITE_ATTEMPTS = 3
# A prime modulus distributes round numbers well, and the sum of the remainders cannot overflow.
_PARTITION_HASH_PRIME = 9973


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``properties`` holds credentials and other JDBC options; ``connections`` limits server load."""

    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. NaN and infinite values are written as null, as not every database supports them.

        Rows are written to a staging table that is swapped in within one transaction, so a failure leaves the old table
        intact. Each task commits separately, so retrying a task that failed just after committing would insert
        duplicates. The staged row count is therefore validated before the swap, and the write is retried on a mismatch.
        """
        spark = df.sparkSession
        staging = replace(self, name=f"{self.name}_{uuid.uuid4().hex[:8]}")
        double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
        try:
            with scratch_scope():
                staging._fill(
                    materialize(
                        df.withColumns(
                            {name: finite_or_null(name) for name in double_columns}
                        )
                    )
                )
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby")
                else "ALTER TABLE {} RENAME TO {}"
            )
            self._execute(
                spark,
                *self._dropping(spark),
                rename_sql.format(staging.name, self.name.rpartition(".")[2]),
            )
        finally:
            self._execute(spark, *staging._dropping(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table over parallel connections, using the schema reported by the database.

        Rows are partitioned by a hash of all integer columns, so skew in a single column does not overload a task.
        """
        options = {"fetchsize": _JDBC_BATCH_SIZE, **self.properties}
        table_df = spark.read.jdbc(self.url, self.name, properties=options)
        quote = self._dialect(spark).quoteIdentifier
        int_columns = [
            quote(column.name)
            for column in table_df.schema
            if isinstance(column.dataType, IntegralType)
        ]
        if not int_columns:
            return table_df
        hash_expr = " + ".join(
            f"COALESCE(MOD({column}, {_PARTITION_HASH_PRIME}), 0)"
            for column in int_columns
        )
        predicates = [
            f"MOD(ABS({hash_expr}), {self.connections}) = {bucket}"
            for bucket in range(self.connections)
        ]
        return spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=options
        )

    def _fill(self, df: DataFrame) -> None:
        options = {"batchsize": _JDBC_BATCH_SIZE, **self.properties}
        expected_count = df.count()
        count_query = f"(SELECT COUNT(*) AS n FROM {self.name}) totals"
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.repartition(self.connections).write.jdbc(
                self.url, self.name, "overwrite", options
            )
            if (
                df.sparkSession.read.jdbc(
                    self.url, count_query, properties=options
                ).first()[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"{self.name} does not hold the {expected_count} rows that were written to it"
        )

    def _dropping(self, spark: SparkSession) -> list[str]:
        """Return a list containing the DROP TABLE statement, or an empty list if the table does not exist."""
        connection, options = self._connect(spark)
        try:
            return (
                [f"DROP TABLE {self.name}"]
                if _jdbc_package(spark).JdbcUtils.tableExists(connection, options)
                else []
            )
        finally:
            connection.close()

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        connection, _ = self._connect(spark)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _connect(self, spark: SparkSession) -> tuple:
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = _jdbc_package(spark).JdbcOptionsInWrite(
            self.url, self.name, properties
        )
        return self._dialect(spark).createConnectionFactory(options).apply(-1), options

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


def _jdbc_package(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def create_embedded_table(spark: SparkSession, name: str) -> DatabaseTable:
    """Return a table in a new scratch database backed by the embedded Derby engine that ships with Spark.

    No server is required, but only this process can open the database, so this raises ``ValueError`` on a cluster.
    """
    if not is_local(spark):
        raise ValueError(
            "executors cannot reach an embedded database; name a database server"
        )
    scratch_dir = local_scratch_folder(spark).removeprefix("file:")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{scratch_dir}/derby.log"
    )
    # Disable predicate pushdown: Spark stores strings in Derby as CLOB, which Derby cannot compare.
    return DatabaseTable(
        f"jdbc:derby:{scratch_dir}/database;create=true",
        name,
        {"pushDownPredicate": "false"},
    )
