"""Free-form JSON metadata: typed access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (an empty one included)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def top_level_string(v: Column, key: str) -> Column:
    """Text of a top-level string field of a JSON object VARIANT, else NULL."""
    field = F.try_variant_get(v, f"$['{key}']", "variant")
    return F.when(
        is_object(v) & (F.schema_of_variant(field) == "STRING"),
        F.try_variant_get(field, "$", "string"),
    )


def with_strict_object(df, text_col: str, out_col: str):
    """``df`` plus ``out_col``: the VARIANT of ``text_col`` when it is exactly one JSON object.

    The text is parsed inside an array and inside an object, so anything
    after the first value (prose, a second object) fails one of the two
    parses.  Each parse is its own column, so it runs once per row.
    """
    arr, obj = f"_{out_col}_arr", f"_{out_col}_obj"
    staged = df.withColumn(arr, F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit("]")))).withColumn(
        obj, F.try_parse_json(F.concat(F.lit('{"k":'), F.col(text_col), F.lit("}"))).isNotNull()
    )
    first = F.try_variant_get(F.col(arr), "$[0]", "variant")
    staged = staged.withColumn(f"{out_col}_first", first)
    ok = (
        F.coalesce(F.schema_of_variant(F.col(arr)).startswith("ARRAY"), F.lit(False))
        & F.try_variant_get(F.col(arr), "$[1]", "variant").isNull()
        & F.col(obj)
        & is_object(F.col(f"{out_col}_first"))
    )
    return staged.withColumn(out_col, F.when(ok, F.col(f"{out_col}_first"))).drop(arr, obj, f"{out_col}_first")
