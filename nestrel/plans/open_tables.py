"""Imports that keep fields which the declared layout doesn't know.

A source may add fields to its elements at any time, and an import by the declared
schema drops them. Here the fields and their types are found in the data: all lines
are merged into one schema, and what it has beyond the declared one becomes further columns
of the table that loads the element.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestrel import schemas as S
from nestrel.functions.literal_rows import literal_rows
from nestrel.functions.schema_paths import element_type, type_at
from nestrel.plans import registry as R
from nestrel.plans.jobs import import_dossiers
from nestrel.sources import json_lines as JL
from nestrel.sources.tables import ParquetTables

#: Tables whose elements may bring further columns: all but the two base tables.
OPEN_TABLES = tuple(mapping for mapping in R.IMPORT_TABLES if not mapping.base)


def open_schema(declared: T.DataType, found: T.DataType) -> T.DataType:
    """``declared`` with the further fields that ``found`` has in the same structs, after the declared ones.

    Declared fields keep their types, whatever kinds of values were found.
    """
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(open_schema(declared.elementType, found.elementType))
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        kinds = {field.name: field.dataType for field in found.fields}
        known = [T.StructField(f.name, open_schema(f.dataType, kinds.get(f.name, f.dataType))) for f in declared.fields]
        return T.StructType(known + [T.StructField(name, kind) for name, kind in kinds.items() if name not in declared.names])
    return declared


def open_layouts(schema: T.StructType) -> dict[str, R.TableMapping]:
    """The tables' mappings with all fields that ``schema`` has in their elements.

    A further column is called like its field. Where a key or a renamed field has that name already, it gets an underscore.
    """
    layouts = {}
    for mapping in OPEN_TABLES:
        path = f"ent.reports.{mapping.path}" if mapping.entity == R.REPORT else mapping.path
        element, declared = element_type(type_at(schema, path)), element_type(type_at(S.DOSSIER_SCHEMA, path))
        further = [name for name in element.names if name not in declared.names]
        taken, renames = {"id", mapping.parent_key, *mapping.output_fields}, dict(mapping.renames)
        for name in further:
            column = name
            while column in taken:
                column += "_"
            taken.add(column)
            if column != name:
                renames[name] = column
        layouts[mapping.name] = replace(mapping, fields=mapping.fields + tuple(further), renames=renames)
    return layouts


def import_open(lines: DataFrame, run: str) -> DataFrame:
    """Import raw JSON lines into thirty tables below ``run/tables``, with a column for every field found in an element.

    Returns ``table_name, column_name, data_type, filled`` for the columns of the 28 tables of elements, keys left out;
    ``filled`` counts rows where the column is not null. ``run`` is a new folder; corrupt lines are kept in ``run/quarantine``.

    Declared fields are strings. Others have the type of all their values together: ``bigint``, ``double``, ``boolean``, struct or
    array, or string for text, mixed kinds and nothing but null. Integers beyond 64 bits are decimals, so that none is
    lost. Names are case-sensitive, so read the tables in a session with ``spark.sql.caseSensitive``.
    """
    spark = lines.sparkSession
    JL.good_dossiers(JL.check_lines(lines, run), f"{run}/ok-lines")
    schema = open_schema(S.DOSSIER_SCHEMA, JL.read_schema(spark, f"{run}/ok-lines"))
    # Only the declared roots are loaded.
    schema = T.StructType([field for field in schema.fields if field.name in S.DOSSIER_SCHEMA.names])
    layouts = open_layouts(schema)
    session = JL.case_sensitive_session(spark)
    dossiers = session.read.schema(schema).option("lineSep", "\n").json(f"{run}/ok-lines")
    sink = ParquetTables(session, f"{run}/tables")
    import_dossiers(dossiers, sink, run, layouts=layouts)
    return _filled_columns(spark, sink, layouts)


def _filled_columns(spark: SparkSession, sink: ParquetTables, layouts: dict[str, R.TableMapping]) -> DataFrame:
    found = None
    for name, mapping in layouts.items():
        rows = sink.read(name).drop("id", mapping.parent_key)
        columns = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.count(F.col(f"`{f.name}`")).alias("filled"))
                for f in rows.schema.fields
            ]
        )
        part = rows.agg(columns.alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
        found = part if found is None else found.unionByName(part)
    # One row per column, brought over from the case-sensitive session.
    return literal_rows(spark, "table_name string, column_name string, data_type string, filled bigint", found.collect())
