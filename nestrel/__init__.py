"""Nested company-registry documents to linked relational tables, on Spark.

The main entry points::

    from nestrel import import_dossiers, validate_tables, ParquetTables, JdbcTables
    from nestrel import read_dossier_json, classify_lines, TABLES
"""

from nestrel.plans.jobs import import_dossiers, load_entity_tables, stage_entities, table_counts
from nestrel.plans.registry import TABLES, TableMapping
from nestrel.plans.validate import validate_tables
from nestrel.sources.tables import JdbcTables, ParquetTables, read_dossier_json

__all__ = [
    "JdbcTables",
    "ParquetTables",
    "TABLES",
    "TableMapping",
    "import_dossiers",
    "load_entity_tables",
    "read_dossier_json",
    "stage_entities",
    "table_counts",
    "validate_tables",
]
