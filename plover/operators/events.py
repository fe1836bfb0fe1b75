"""Editing log events: routing, field edits and tags, all as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_route(branches: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """An if / else-if / else chain: the label of the first condition that holds.

    A condition that is null (a comparison with a missing field) does not hold;
    wrap tests that must hold on null, such as 'not in', in ``coalesce`` first.
    """
    out: Column | None = None
    for cond, label in branches:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(label)) if out is None else out.when(c, F.lit(label))
    return F.lit(otherwise) if out is None else out.otherwise(F.lit(otherwise))


def field_mutate(df: DataFrame, rename: Mapping[str, str] | None = None, replace: Mapping[str, Column] | None = None,
                 convert: Mapping[str, str] | None = None, add: Mapping[str, Column] | None = None,
                 remove: Sequence[str] = ()) -> DataFrame:
    """Apply rename, replace, convert, add and remove, in that order.

    ``add`` on a field that already exists turns it into a list of the old and
    the new value (a list field gets the value appended).  ``convert`` uses
    ``try_cast``, so a bad value becomes null instead of failing the job.
    """
    out = df
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    if replace:
        out = out.withColumns(dict(replace))
    for name, kind in (convert or {}).items():
        out = out.withColumn(name, F.col(name).try_cast(kind))
    for name, value in (add or {}).items():
        if name in out.columns:
            current = F.col(name)
            is_list = out.schema[name].dataType.typeName() == "array"
            merged = F.array_append(current, value) if is_list else F.array(current.cast("string"), value.cast("string"))
            out = out.withColumn(name, merged)
        else:
            out = out.withColumn(name, value)
    return out.drop(*remove)


def tag_edit(df: DataFrame, add: Sequence[str] = (), remove: Sequence[str] = (), when: Column | None = None,
             tags_col: str = "tags") -> DataFrame:
    """Append tags (duplicates kept) and drop every copy of removed ones, where ``when`` holds."""
    tags = F.coalesce(F.col(tags_col), F.array().cast("array<string>")) if tags_col in df.columns else \
        F.array().cast("array<string>")
    edited = F.concat(tags, F.array(*[F.lit(t) for t in add]).cast("array<string>"))
    for t in remove:
        edited = F.array_remove(edited, t)
    if when is not None:
        edited = F.when(F.coalesce(when, F.lit(False)), edited).otherwise(tags)
    return df.withColumn(tags_col, edited)
