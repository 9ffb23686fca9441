"""Projection helpers for conforming to a schema and evaluating expensive expressions once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType


def project(df: DataFrame, schema: str, missing_as_null: bool = False) -> DataFrame:
    """Select, order and cast columns as a schema such as `"id bigint, name string"` declares."""
    casts = []
    for field in StructType.fromDDL(schema):
        source_expr = (
            "NULL"
            if missing_as_null and field.name not in df.columns
            else f"`{field.name}`"
        )
        casts.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*casts)


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Predicate pushdown through a plain projection inlines the projected expression everywhere the
    filter references it, which re-evaluates splits and regular expressions. The optimizer never
    inlines the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))
