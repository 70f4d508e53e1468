"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gondola.sources import files
from gondola.sources.scratch import new_scratch_path, is_local_mode

# Session settings with this prefix are passed as JDBC options (url, user, password, etc.).
SETTINGS_PREFIX = "spark.gondola.jdbc."

_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


def to_database_schema(schema: StructType, url: str) -> StructType:
    """Map a schema to the database's types. Derby supports neither infinity nor NaN, so its doubles become strings."""
    overrides = {DoubleType(): StringType()} if url.startswith("jdbc:derby:") else {}
    return StructType(
        [
            StructField(column.name, overrides.get(column.dataType, column.dataType))
            for column in schema
        ]
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` holds the credentials; ``connections`` caps concurrent connections per table."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.gondola.jdbc.url``, if that is set."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        return cls(spark, url, options) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for dry runs. It opens no port and is visible only to this process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        db_dir = urlparse(
            files.make_folder(spark, new_scratch_path(spark, "database"))
        ).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(spark, f"jdbc:derby:{db_dir}/data;create=true", connections=4)

    def write(self, name: str, rows: DataFrame, *, append: bool = False) -> None:
        """Overwrite or ``append`` to a table, creating it from the schema of ``rows`` if it does not exist."""
        options = {
            **_DEFAULT_OPTIONS,
            "numPartitions": str(self.connections),
            "truncate": "true",
            **self.options,
        }
        rows.to(to_database_schema(rows.schema, self.url)).write.jdbc(
            self.url, name, "append" if append else "overwrite", options
        )

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, in parallel over ranges of the numeric or date ``partition_column`` if one is given."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, **{**_DEFAULT_OPTIONS, **self.options}
        )
        if partition_column:
            dialect = getattr(
                self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
            ).get(self.url)
            quoted_column = dialect.quoteIdentifier(partition_column)
            bounds_query = f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {name}) span"
            lower_bound, upper_bound = (
                reader.option("dbtable", bounds_query).load().first()
            )
            if lower_bound is not None:
                reader.options(
                    partitionColumn=partition_column,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.option("dbtable", name).load()
