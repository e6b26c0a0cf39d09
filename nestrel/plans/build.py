"""Turn a keyed entity into one flat table following its mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestrel.functions.schema_paths import type_at
from nestrel.operators.keys import with_ordered_key, with_unique_key
from nestrel.operators.nested import SKIP, expand_element_fields, unnest_fields
from nestrel.plans.registry import COMPANY, REPORT, TableMapping


def build_table(
    entity: DataFrame,
    mapping: TableMapping,
    id_offset: int = 0,
    keep_positions: bool = False,
    null_elements: str = SKIP,
    ordered_ids_store: str | None = None,
) -> DataFrame:
    """The rows of ``mapping``'s table, columns in output order.

    Base tables give one row per entity row and reuse the entity key as ``id``.
    Every other table gives one row per non-null element (or present struct)
    reached by the mapping's path, with a fresh unique ``id`` (plus
    ``id_offset``) first and the parent key second. ``keep_positions`` adds the
    positions in every array crossed (``mortgages_pos``, ``collateral_pos``,
    ...) after the parent key; ``null_elements="error"`` fails on a null
    element instead of skipping it. With ``ordered_ids_store`` (a new folder)
    ids are dense instead, ``id_offset`` onwards, in the order of the parent key
    and then the array positions, so they are the same on every run.
    """
    if mapping.base:
        struct_type = type_at(entity.schema, mapping.path)
        if not isinstance(struct_type, T.StructType):
            raise TypeError(f"{mapping.name}: {mapping.path} is not a struct")
        fields = expand_element_fields(F.col(mapping.path), struct_type, mapping.fields, mapping.renames)
        if mapping.entity == COMPANY:
            keys = [F.col("company_id").alias("id")]
        elif mapping.entity == REPORT:
            keys = [F.col("report_id").alias("id"), F.col("company_id")]
        else:
            raise ValueError(f"{mapping.name}: no base table for entity {mapping.entity}")
        return entity.select(*keys, *fields, *[F.col(c) for c in mapping.trailing])

    ordered = ordered_ids_store is not None
    rows = unnest_fields(
        entity, mapping.path, [mapping.parent_key], mapping.fields, mapping.renames,
        keep_positions=keep_positions or ordered, null_elements=null_elements,
    )
    if not ordered:
        return with_unique_key(rows, "id", id_offset)
    positions = rows.columns[1 : len(rows.columns) - len(mapping.fields)]
    order = [F.col(mapping.parent_key)] + [F.col(c) for c in positions]
    keyed = with_ordered_key(rows, "id", order, ordered_ids_store, id_offset)
    return keyed if keep_positions else keyed.drop(*positions)
