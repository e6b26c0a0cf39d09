"""Readers for the input tables and the table sinks jobs load into."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestrel import schemas as S

#: Declared schemas of the input tables this library reads. Reading with the
#: declared schema means a group missing from every file still resolves (as
#: nulls) instead of failing analysis.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "dossiers": S.DOSSIER_SCHEMA,
    "staged_reports": S.STAGED_REPORT_SCHEMA,
    "aic_companies": S.AIC_COMPANY_SCHEMA,
    "dossier_lines": S.RAW_LINE_SCHEMA,
    "recollected_lines": S.RECOLLECTED_LINE_SCHEMA,
    "feed_lines": S.FEED_LINE_SCHEMA,
}


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<folder>/<name>.parquet``."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(_nullable(INPUT_SCHEMAS[name]))
    return reader.parquet(table_path(folder, name))


def read_dossier_json(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = S.DOSSIER_SCHEMA,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read raw dossiers from JSON Lines files or folders.

    With a schema (the default) nothing is inferred and the input is read once.
    Pass ``schema=None`` to infer one merged schema from all lines instead,
    which costs an extra pass. ``mode`` is the reader's parse mode.
    """
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_overwrite(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as JSON Lines (nested rows stay nested)."""
    df.write.mode("overwrite").json(path)


def sql_over_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``query`` over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)


class TableSink:
    """Where flat tables are loaded. Subclasses store them somewhere."""

    def write(self, name: str, df: DataFrame, mode: str = "append") -> None:
        raise NotImplementedError

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except AnalysisException:
            return False

    def row_files(self, name: str) -> set[str] | None:
        """The files that hold the table's rows; ``None`` if the sink can't tell one load's rows from another's."""
        return None

    def max_value(self, name: str, column: str) -> int | None:
        """Largest value of ``column`` in table ``name``; ``None`` if empty or absent."""
        if not self.exists(name):
            return None
        row = self.read(name).agg(F.max(column).alias("m")).first()
        return None if row is None else row["m"]


class ParquetTables(TableSink):
    """Tables stored as Parquet folders ``<root>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "append") -> None:
        df.write.mode(mode).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def row_files(self, name: str) -> set[str] | None:
        return set(self.read(name).inputFiles()) if self.exists(name) else set()


class JdbcTables(TableSink):
    """Tables in a relational database reached over JDBC.

    The caller supplies the URL and connection properties (user, password,
    driver); nothing is built in. ``write_options`` pass through to the JDBC
    writer, e.g. ``{"numPartitions": "32", "batchsize": "5000"}`` to bound the
    number of concurrent connections and the insert batch size. A missing table
    is created by the first append. Tables with a numeric column ``id`` are read by
    ``read_partitions`` tasks at once, each taking an equal part of the range of ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        write_options: Mapping[str, str] | None = None,
        read_partitions: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.read_partitions = read_partitions
        self.properties = dict(properties or {})
        self.write_options = dict(write_options or {})

    def write(self, name: str, df: DataFrame, mode: str = "append") -> None:
        writer = df.write.mode(mode)
        for key, value in self.write_options.items():
            writer = writer.option(key, value)
        writer.jdbc(self.url, name, mode=mode, properties=self.properties)

    def _whole(self, name: str) -> DataFrame:
        # Aggregates over the table (such as the largest key) run in the database.
        reader = self.spark.read.option("pushDownAggregate", "true")
        return reader.jdbc(self.url, name, properties=self.properties)

    def read(self, name: str) -> DataFrame:
        whole = self._whole(name)
        ids = [field for field in whole.schema.fields if field.name == "id" and isinstance(field.dataType, T.NumericType)]
        if not ids or self.read_partitions < 2:
            return whole
        least, largest = whole.agg(F.min("id"), F.max("id")).first()
        if least is None or least == largest:
            return whole
        return self.spark.read.jdbc(
            self.url, name, column="id", lowerBound=int(least), upperBound=int(largest) + 1, numPartitions=self.read_partitions,
            properties=self.properties,
        )

    def max_value(self, name: str, column: str) -> int | None:
        return self._whole(name).agg(F.max(column)).first()[0] if self.exists(name) else None

    def exists(self, name: str) -> bool:
        try:
            self._whole(name).schema
            return True
        except Exception:
            # Databases report a missing table as a driver error, not an analysis error.
            return False
