"""Helpers that walk a nested schema.

Paths name fields from the root joined by ``.``; stepping into the elements of
an array adds no step, so ``bus.mortgages.collateral`` is the collateral array
inside every mortgage.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import types as T


def element_type(dtype: T.DataType) -> T.DataType:
    """Strip any number of array layers."""
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return dtype


def iter_fields(schema: T.StructType, prefix: str = "") -> Iterator[tuple[str, T.DataType]]:
    """Yield ``(path, data_type)`` for every field at any depth, parents first."""
    for field in schema.fields:
        path = f"{prefix}.{field.name}" if prefix else field.name
        yield path, field.dataType
        inner = element_type(field.dataType)
        if isinstance(inner, T.StructType):
            yield from iter_fields(inner, path)


def field_paths(schema: T.StructType) -> list[str]:
    return [path for path, _ in iter_fields(schema)]


def array_paths(schema: T.StructType) -> list[str]:
    """Paths whose field holds an array."""
    return [path for path, dtype in iter_fields(schema) if isinstance(dtype, T.ArrayType)]


def type_at(schema: T.StructType, path: str) -> T.DataType:
    """Data type of the field at ``path`` (array layers on the way are crossed)."""
    dtype: T.DataType = schema
    for name in path.split("."):
        dtype = element_type(dtype)
        if not isinstance(dtype, T.StructType) or name not in dtype.names:
            raise KeyError(f"no field {name!r} on the way to {path!r}")
        dtype = dtype[name].dataType
    return dtype
