"""Column functions for fields that hold the JSON text of a value.

``amount_promised`` and ``retry_flag`` arrive as JSON text so that a real
boolean, a number and a quoted string stay distinguishable. The text is decoded
once into a VARIANT and tested by its JSON type, never by a cast, because a
cast would coerce ``"12"`` to 12.

A column is decoded once by ``with_json_parts``; the ``parts_*`` functions
read the decoded parts. An absent field (SQL null) and an explicit JSON
``null`` both count as missing. Text that is not JSON at all is present but
neither a number nor a boolean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def with_json_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Decode a JSON-text column once: ``<prefix>_var`` (VARIANT) and ``<prefix>_type`` (its JSON type)."""
    df = df.withColumn(f"{prefix}_var", F.try_parse_json(F.col(column)))
    return df.withColumn(f"{prefix}_type", F.schema_of_variant(F.col(f"{prefix}_var")))


def parts_missing(column: str, prefix: str) -> Column:
    """Absent or JSON null, from decoded parts."""
    return F.col(column).isNull() | F.coalesce(F.col(f"{prefix}_type") == "VOID", F.lit(False))


def parts_empty_string(prefix: str) -> Column:
    t, v = F.col(f"{prefix}_type"), F.col(f"{prefix}_var")
    return F.coalesce((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""), F.lit(False))


def parts_boolean(prefix: str) -> Column:
    return F.coalesce(F.col(f"{prefix}_type") == "BOOLEAN", F.lit(False))


def parts_number(prefix: str) -> Column:
    """A JSON number or boolean (booleans count as numbers)."""
    t = F.col(f"{prefix}_type")
    return F.coalesce(t.isin(*NUMBER_TYPES, "BOOLEAN") | t.startswith("DECIMAL"), F.lit(False))


def parts_double(prefix: str) -> Column:
    return F.when(parts_number(prefix), F.try_variant_get(F.col(f"{prefix}_var"), "$", "double"))


def parts_boolean_value(prefix: str) -> Column:
    return F.when(parts_boolean(prefix), F.try_variant_get(F.col(f"{prefix}_var"), "$", "boolean"))
