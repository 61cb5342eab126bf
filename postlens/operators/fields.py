"""Which fields open-schema records carry, at any depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.sinks.tables import materialize

#: How a JSON value's type is called, by the start of its VARIANT schema; all other schemas are numbers.
TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_type(value: Column) -> Column:
    """``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    schema, kind = F.schema_of_variant(value), F.lit("number")
    for start, name in TYPES.items():
        kind = F.when(schema.startswith(start), name).otherwise(kind)
    return kind


def schema_paths(schema: StructType, above: str = "") -> list[str]:
    """The dotted path of every field of a schema, nested ones included."""
    paths = []
    for field in schema.fields:
        paths.append(above + field.name)
        if isinstance(field.dataType, StructType):
            paths += schema_paths(field.dataType, f"{above}{field.name}.")
    return paths


def unmodelled_fields(records: DataFrame, modelled: list[str], record: str = "record") -> DataFrame:
    """``path``, ``type``, ``records`` and ``share`` for every path outside ``modelled``.

    A path joins the field names from the record down with ``.``; the elements of an
    array have its path plus ``[]``. ``records`` counts the records that hold a value
    of the type there, however many; ``share`` is their part of all records. Records
    are opened level by level until only plain values are left.
    """
    level = materialize(records.select(F.monotonically_increasing_id().alias("row"), F.lit(None).cast("string").alias("path"),
                                       F.col(record).alias("node")), "record-fields")
    total, levels = level.count(), []
    while not levels or not level.isEmpty():
        inner = level.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("node").outer()))
        path = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).otherwise(F.concat_ws(".", "path", "key"))
        kind = json_type(F.col("value"))
        found = inner.select("row", path.alias("path"), kind.alias("type"), F.when(kind.isin("object", "array"), F.col("value")).alias("node"))
        found = materialize(found, "record-fields")
        levels.append(found.select("row", "path", "type"))
        level = found.where("node IS NOT NULL").select("row", "path", "node")
    fields = reduce(DataFrame.unionAll, levels).where(~F.col("path").isin(modelled)).distinct()
    return fields.groupBy("path", "type").agg(F.count("*").alias("records")).withColumn("share", F.col("records") / F.lit(total))
