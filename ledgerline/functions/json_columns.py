"""A column of JSON text expanded into typed columns, with a schema inferred from every row."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def inferred_json_schema(df: DataFrame, col: str) -> str | None:
    """A DDL type covering every JSON value in ``col``, merged across all rows in one aggregation.

    Objects become structs; JSON null alone gives text. NULL when no row parses.
    """
    merged = df.select(F.schema_of_variant_agg(F.try_parse_json(F.col(col))).alias("s")).first()["s"]
    if merged is None:
        return None
    ddl = merged.replace("OBJECT<", "STRUCT<")
    return re.sub(r"\bVOID\b", "STRING", ddl)


def expand_json_column(df: DataFrame, col: str, schema: str | None = None, prefix: str | None = None) -> DataFrame:
    """Replaces ``col`` (JSON objects as text) by one column per top-level field.

    Without ``schema`` the type is inferred over all rows. Text that is no JSON
    object gives NULL fields. With ``prefix`` new columns are named
    ``<prefix><field>``.
    """
    ddl = schema or inferred_json_schema(df, col)
    if ddl is None or not ddl.upper().startswith("STRUCT<"):
        raise ValueError(f"column {col} holds no JSON objects")
    parsed = df.withColumn("_json", F.from_json(F.col(col), ddl))
    fields = parsed.schema["_json"].dataType.fieldNames()
    others = [c for c in df.columns if c != col]
    out = parsed.select(*others, *[F.col("_json")[f].alias(f"{prefix or ''}{f}") for f in fields])
    return out


def conform(value: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """``value`` of type ``found`` as ``wanted``: fields are matched by name at every depth.

    Fields that ``found`` lacks are NULL, others that ``wanted`` lacks are left out.
    """
    if isinstance(wanted, T.StructType) and isinstance(found, T.StructType):
        own = {f.name: f.dataType for f in found}
        fields = [
            (conform(value[f.name], own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in wanted
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(wanted, T.ArrayType) and isinstance(found, T.ArrayType):
        return F.transform(value, lambda element: conform(element, found.elementType, wanted.elementType))
    return value.try_cast(wanted)


def _common(found: T.DataType, wanted: T.DataType) -> T.DataType:
    """``found`` without the fields that ``wanted`` lacks, at every depth."""
    if isinstance(wanted, T.StructType) and isinstance(found, T.StructType):
        own = {f.name: f.dataType for f in found}
        shared = [T.StructField(f.name, _common(own[f.name], f.dataType)) for f in wanted if f.name in own]
        return T.StructType(shared) if shared else found
    if isinstance(wanted, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(_common(found.elementType, wanted.elementType))
    return found


def restore_documents(texts: DataFrame, col: str, wanted: T.StructType) -> DataFrame:
    """One row per JSON text in ``col``, with the columns of ``wanted``.

    The fields and their nesting are found from all texts; each is then brought to its type in
    ``wanted``. A field that a text lacks is NULL there. Text that is no JSON object gives a row
    of NULLs.
    """
    json = texts.select(col)
    schema = inferred_json_schema(json.where(F.col(col).rlike(r"^\s*\{")), col)
    if schema is None or not schema.startswith("STRUCT<"):
        return json.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in wanted])
    found = _common(T.DataType.fromDDL(schema), wanted)
    parsed = json.select(F.from_json(F.col(col), found).alias("document"))
    return parsed.select(conform(F.col("document"), found, wanted).alias("document")).select("document.*")
