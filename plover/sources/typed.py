"""Typed reading of quoted text files: fields bound to a schema by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType, TimestampType

from plover.functions.text import parse_integer
from plover.sources.csv import REASON_FIELD_COUNT
from plover.sources.quoted import read_csv_records

_ELEMENT = "(?:'[^']*+(?:''[^']*+)*+'|null)"
_INSTANT = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}[+-]\d{4}\z"


def parse_list(text: Column) -> Column:
    """A list like ['a', 'b'], with single quotes inside elements doubled; null if the text is no such list."""
    whole = text.rlike(rf"\A\[(?:{_ELEMENT}(?:, {_ELEMENT})*+)?\]\z")
    element = lambda e: F.when(e != "null", F.replace(e.substr(F.lit(2), F.length(e) - 2), F.lit("''"), F.lit("'")))
    return F.when(whole, F.transform(F.regexp_extract_all(text, F.lit(_ELEMENT), 0), element))


def _parsed(text: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, IntegralType):
        return parse_integer(text, kind.simpleString())
    if isinstance(kind, TimestampType):
        return F.when(text.rlike(_INSTANT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSZ")))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StringType):
        return parse_list(text)
    return text.try_cast(kind)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, separator: str = ",", header: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of UTF-8 files with quoted fields: the inverse of the bulk export.

    Fields bind to ``schema`` by position; ``separator`` is one character, taken
    literally.  An unquoted empty field is null.  Records with another number of
    fields, or a value that doesn't fit its type, go to the quarantine with
    their file, line number, text and reason.
    """
    records = read_csv_records(spark, path, "UTF-8", separator).where(F.col("line_no") > (1 if header else 0))
    text = [F.get("fields", F.lit(i)) for i in range(len(schema))]
    reason = F.when(F.size("fields") != len(schema), REASON_FIELD_COUNT)
    for field, own in zip(schema, text, strict=True):
        reason = reason.when(own.isNotNull() & F.col(field.name).isNull(), f"bad_{field.name}")
    where = {"path": "_path", "line_no": "_line_no", "line": "_line"}
    typed = records.withColumnsRenamed(where).select(
        *where.values(), "fields", *[_parsed(own, field.dataType).alias(field.name) for field, own in zip(schema, text, strict=True)])
    judged = typed.withColumn("_reason", reason)
    bad = judged.where("_reason IS NOT NULL").select(*[F.col(old).alias(new) for new, old in where.items()], F.col("_reason").alias("reason"))
    return judged.where("_reason IS NULL").select(*schema.names), bad
