"""Projection and unnesting of nested records.

All operators take and return DataFrames and use only built-in expressions and
generators, so Catalyst prunes nested columns down to the Parquet scan and
fuses the generators into one code-generated stage.

The one general operator is :func:`unnest`. It walks a dotted path through the
schema, adds a ``posexplode`` for every array it crosses and drops null
elements, and leaves the struct at the end of the path in a column. That single
walk covers every unnesting shape of the registry:

* an array of structs (``bus.changes``): one row per element;
* a struct inside an array (``bus.mortgages.debt_secured``): one row per outer
  element whose struct is present;
* an array inside an array (``bus.mortgages.collateral``): one row per inner
  element; a null or empty inner array is skipped while its siblings are kept,
  which a bare ``flatten`` would not do;
* an optional struct (``operation``): zero or one row per parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELEMENT = "_elem"


def project_nested(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Lift struct leaves to top-level columns: ``[(path, alias), ...]``.

    One row out per row in; a null struct on the way gives null columns.
    """
    return df.select(*[F.col(path).alias(alias) for path, alias in columns])


def project_through_array(path: str) -> Column:
    """One field taken from every element of an array of structs.

    ``bus.mortgages.debt_secured`` gives an array as long as ``bus.mortgages``,
    in the same order, with nulls where the element or the field is null.
    """
    return F.col(path)


def filter_not_null(df: DataFrame, path: str) -> DataFrame:
    """Keep rows whose array or struct at ``path`` is present (``[]`` passes)."""
    return df.where(F.col(path).isNotNull())


def rename_if_present(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns that exist; names that are absent are ignored."""
    present = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def expand_element_fields(
    struct_col: Column,
    struct_type: T.StructType,
    fields: Sequence[str],
    renames: Mapping[str, str] | None = None,
) -> list[Column]:
    """Columns for ``fields`` of a struct, in the given order.

    A field the struct does not have (for example under an inferred schema)
    comes out as a null string, so the output columns never depend on the data.
    """
    renames = renames or {}
    out = []
    for name in fields:
        alias = renames.get(name, name)
        if name in struct_type.names:
            out.append(struct_col.getField(name).alias(alias))
        else:
            out.append(F.lit(None).cast(T.StringType()).alias(alias))
    return out


SKIP = "skip"
ERROR = "error"


def unnest(
    df: DataFrame,
    path: str,
    carry: Sequence[str] = (),
    keep_positions: bool = False,
    require_struct: bool = True,
    null_elements: str = SKIP,
) -> tuple[DataFrame, T.DataType]:
    """Walk ``path`` and return one row per reached node.

    The result holds the ``carry`` columns, one ``<array>_pos`` column per
    array crossed when ``keep_positions`` is set (0-based, null elements
    counted), and the reached value in column ``_elem``. Null or empty arrays
    give no rows. Null elements are skipped before any key is assigned, or,
    with ``null_elements="error"``, fail the job; in that mode a null struct
    reached through an array fails it too. When the path ends in a struct and
    ``require_struct`` is set, rows whose struct is null are dropped. Returns
    the DataFrame and the data type of ``_elem``.
    """
    if null_elements not in (SKIP, ERROR):
        raise ValueError(f"null_elements must be {SKIP!r} or {ERROR!r}")
    names = path.split(".")
    current: Column = F.col(names[0])
    dtype: T.DataType = df.schema[names[0]].dataType
    out = df
    kept = list(carry)
    level = 0
    crossed = False

    def present(value: Column, where: str) -> Column:
        message = F.lit(f"null element in {where}")
        return F.when(value.isNull(), F.raise_error(message)).otherwise(value)

    def cross_array(frame: DataFrame, arr: Column, array_name: str) -> tuple[DataFrame, Column]:
        nonlocal level, crossed
        pos_name, elem_name = f"{array_name}_pos", f"_e{level}"
        if pos_name in kept:
            # An array directly inside an array: number the inner positions.
            pos_name = f"{array_name}_pos{level}"
        level += 1
        crossed = True
        frame = frame.select(*kept, F.posexplode(arr).alias(pos_name, elem_name))
        if null_elements == ERROR:
            frame = frame.select(*kept, pos_name, present(F.col(elem_name), array_name).alias(elem_name))
        else:
            frame = frame.where(F.col(elem_name).isNotNull())
        if keep_positions:
            kept.append(pos_name)
        return frame, F.col(elem_name)

    last = names[0]
    for name in names[1:]:
        while isinstance(dtype, T.ArrayType):
            out, current = cross_array(out, current, last)
            dtype = dtype.elementType
        if not isinstance(dtype, T.StructType) or name not in dtype.names:
            raise KeyError(f"no field {name!r} on the way to {path!r}")
        current = current.getField(name)
        dtype = dtype[name].dataType
        last = name

    while isinstance(dtype, T.ArrayType):
        out, current = cross_array(out, current, last)
        dtype = dtype.elementType

    if isinstance(dtype, T.StructType) and crossed and null_elements == ERROR:
        current = present(current, path)
    out = out.select(*kept, current.alias(ELEMENT))
    if isinstance(dtype, T.StructType) and require_struct:
        out = out.where(F.col(ELEMENT).isNotNull())
    return out, dtype


def unnest_fields(
    df: DataFrame,
    path: str,
    carry: Sequence[str],
    fields: Sequence[str],
    renames: Mapping[str, str] | None = None,
    keep_positions: bool = False,
    null_elements: str = SKIP,
) -> DataFrame:
    """:func:`unnest` followed by expanding the reached struct's ``fields``."""
    rows, dtype = unnest(df, path, carry, keep_positions=keep_positions, null_elements=null_elements)
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{path} does not end in a struct but in {dtype.simpleString()}")
    positions = [c for c in rows.columns if c not in carry and c != ELEMENT]
    return rows.select(
        *carry, *positions, *expand_element_fields(F.col(ELEMENT), dtype, fields, renames)
    )


def narrow_to_path(df: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Keep only what ``path`` needs, with the same nesting.

    ``bus.mortgages.collateral`` keeps ``bus`` as a struct holding only
    ``mortgages``. Selecting the field before a non-deterministic expression
    such as a generated key lets the Parquet scan read just that field.
    """
    names = path.split(".")
    prefix: list[str] = []
    struct: T.StructType = df.schema
    for name in names:
        prefix.append(name)
        inner = struct[name].dataType
        if not isinstance(inner, T.StructType):
            break
        struct = inner
    expr = F.col(".".join(prefix))
    for name in reversed(prefix[1:]):
        expr = F.struct(expr.alias(name))
    return df.select(*keep, expr.alias(prefix[0]))


def narrow_to_paths(df: DataFrame, paths: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`narrow_to_path` for several paths; shared struct parents are merged."""
    tree: dict = {}
    for path in paths:
        node = tree
        struct: T.DataType = df.schema
        for name in path.split("."):
            inner = struct[name].dataType  # struct is a StructType here
            node = node.setdefault(name, {})
            if not isinstance(inner, T.StructType):
                node.clear()
                node["*"] = True
                break
            struct = inner
        else:
            node.clear()
            node["*"] = True

    def build(prefix: str, node: dict) -> Column:
        if "*" in node:
            return F.col(prefix)
        return F.struct(*[build(f"{prefix}.{name}", child).alias(name) for name, child in node.items()])

    return df.select(*keep, *[build(name, child).alias(name) for name, child in tree.items()])
