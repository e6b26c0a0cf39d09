"""Jobs over raw JSON Lines dossiers, each taking ``(spark, folder)``.

``folder`` holds ``dossier_lines.parquet``: one raw text line per row with its
dump file name and line number. ``recollected_lines.parquet`` adds the time of
collection, as its dumps hold companies again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrel.plans import jobs as J
from nestrel.plans.open_tables import import_open
from nestrel.plans.refresh import CompanyTables
from nestrel.sources import json_lines as JL
from nestrel.sources.tables import ParquetTables, read_table
from nestrel.workspace import new_run_folder


def raw_json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Check every raw line against the declared schema: ok, blank or corrupt.

    Returns one row per line with the number of dossiers it holds. Corrupt lines
    are written with their text to a quarantine table next to the report, and the
    dossiers of ok lines to a table of their own.
    """
    run = new_run_folder(spark, "raw_json_quarantine")
    checked = JL.check_lines(read_table(spark, folder, "dossier_lines"), run)
    JL.good_dossiers(checked, f"{run}/ok-lines").write.parquet(f"{run}/dossiers")
    return JL.quarantine_report(checked)


def import_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Import the dossiers of ok raw lines into all thirty tables; rows written per table.

    Blank lines are skipped and corrupt lines quarantined; each object of an
    array line is a dossier of its own.
    """
    run = new_run_folder(spark, "import_json_lines")
    checked = JL.check_lines(read_table(spark, folder, "dossier_lines"), run)
    return J.import_dossiers(JL.good_dossiers(checked, f"{run}/ok-lines"), ParquetTables(spark, f"{run}/tables"), run)


def infer_dossier_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The merged schema a scan without a declared schema infers, one row per field."""
    run = new_run_folder(spark, "infer_dossier_schema")
    schema = JL.infer_schema(read_table(spark, folder, "dossier_lines"), f"{run}/lines")
    return JL.schema_rows(spark, schema)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields present in ok raw dossiers that the declared schema would drop."""
    classified = JL.classify_lines(read_table(spark, folder, "dossier_lines"))
    return JL.schema_drift(classified)


def refresh_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Load dumps that collect companies repeatedly, in two deliveries; one row per company, as its newest dossier has it.

    The second delivery brings newer dossiers of companies already loaded, and late older ones.
    """
    tables = CompanyTables(spark, new_run_folder(spark, "refresh_companies"))
    lines = read_table(spark, folder, "recollected_lines")
    second = F.crc32(F.col("file_name").cast("binary")) % 2 == 1
    tables.refresh(lines.where(~second))
    tables.refresh(lines.where(second))
    return tables.overview()


def import_open_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Import dumps of a revised layout with all fields of their elements; one row per column of the tables."""
    return import_open(read_table(spark, folder, "recollected_lines"), new_run_folder(spark, "import_open_tables"))
