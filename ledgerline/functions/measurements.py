"""Functional-test measurement text: JSON objects joined by commas, without brackets.

The text is parsed once into Spark's VARIANT type, which keeps each value's
JSON kind. That lets a field holding text where a number belongs read as NULL
instead of being coerced, and lets strict loading check the exact key set and
kinds of every object, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FIELDS = ("item", "unit")
NUMBER_FIELDS = ("value", "lo", "hi")
# Variant kinds that are JSON numbers.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# The exact object shape strict loading accepts: these five keys, text or number as listed.
STRICT_SHAPE = (
    r"^OBJECT<hi: NUM, item: STRING, lo: NUM, unit: STRING, value: NUM>$"
    .replace("NUM", r"(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))")
)


def measurement_array(text: Column) -> Column:
    """ARRAY<VARIANT> of the objects in ``text``; NULL unless it is a JSON array of objects.

    One trailing comma is removed and the rest is read inside brackets.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(text, r",\z", ""), F.lit("]")))
    arr = F.try_variant_get(parsed, "$", "array<variant>")

    def all_objects(values: Column) -> Column:
        return F.forall(values, lambda e: F.schema_of_variant(e).startswith("OBJECT<"))

    # Filtering a list that holds just this array names the array once, so the text is parsed once.
    return F.get(F.filter(F.array(arr), all_objects), 0)


def _field(e: Column, name: str, number: bool) -> Column:
    v = F.try_variant_get(e, f"$.{name}", "variant")
    kind = F.schema_of_variant(v)
    if number:
        return F.when(kind.rlike(NUMBER_KIND), F.try_variant_get(v, "$", "double"))
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))


def measurement_struct(e: Column) -> Column:
    """item, value, lo, hi, unit of one object; absent or wrong-kind fields are NULL."""
    return F.struct(
        _field(e, "item", False).alias("item"),
        _field(e, "value", True).alias("value"),
        _field(e, "lo", True).alias("lo"),
        _field(e, "hi", True).alias("hi"),
        _field(e, "unit", False).alias("unit"),
    )


def binds_strictly(arr: Column) -> Column:
    """True when every object has exactly item and unit as text and value, lo, hi as numbers."""
    return F.forall(arr, lambda e: F.schema_of_variant(e).rlike(STRICT_SHAPE))
