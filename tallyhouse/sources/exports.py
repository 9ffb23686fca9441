"""Parsing of headerless, unquoted text exports of orders and products.

Lines are split at every separator: quotes are literal, empty fields stay empty strings and fields
beyond the schema are ignored. Spark's CSV reader differs on all three points.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, size, split, when
from pyspark.sql.types import LongType, StringType, StructType

from tallyhouse.functions.money import MONEY
from tallyhouse.functions.numbers import parse_integer, parse_price
from tallyhouse.plans.projection import with_computed_columns
from tallyhouse.sources.text_files import preaggregate_lines

SHORT = "short"
BAD_NUMBER = "bad_number"
QUARANTINE_SCHEMA = "path string, line_no bigint, line string, problem string"

_NUMBER_PARSERS = {LongType(): parse_integer, MONEY: parse_price}


@dataclass(frozen=True)
class ExportLayout:
    """The separator and schema of an export. Columns must be of string, long or money type."""

    separator: str
    schema: StructType

    def __post_init__(self):
        for field in self.schema:
            if field.dataType not in (StringType(), *_NUMBER_PARSERS):
                raise ValueError(
                    f"{field.name} cannot be read as {field.dataType.simpleString()}"
                )


ORDERS_LAYOUT = ExportLayout(
    ",",
    StructType()
    .add("order_id", LongType())
    .add("order_date", StringType())
    .add("order_customer_id", LongType())
    .add("order_status", StringType()),
)
PRODUCTS_LAYOUT = ExportLayout(
    "|",
    StructType()
    .add("product_id", LongType())
    .add("product_cat_id", LongType())
    .add("product_name", StringType())
    .add("product_desc", StringType())
    .add("product_price", MONEY)
    .add("product_image", StringType()),
)
PRODUCT_TEXT_COLUMNS = ("product_name", "product_desc", "product_image")


def parse_export(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse the `line` column into the layout's columns plus validation columns, keeping all rows.

    `problem` is `short` if fields are missing, `bad_number` if a number is invalid, else null.
    For invalid rows, the layout's columns are null and `bad_line` holds the raw text.
    `extra_fields` flags lines with more fields than the layout.
    """
    num_fields = len(layout.schema)
    fields = col("_fields")
    columns, numeric_columns = {}, {}
    for index, field in enumerate(layout.schema):
        columns[field.name] = get(fields, index)
        if parse := _NUMBER_PARSERS.get(field.dataType):
            numeric_columns[field.name] = parse(columns[field.name])
            columns[field.name] = col(field.name)

    tokenized = with_computed_columns(
        lines, _fields=split("line", re.escape(layout.separator), num_fields + 1)
    )
    has_bad_number = reduce(
        or_, (col(name).isNull() for name in numeric_columns), lit(False)
    )
    problem = when(size(fields) < num_fields, SHORT).when(has_bad_number, BAD_NUMBER)
    return with_computed_columns(tokenized, **numeric_columns).select(
        *lines.drop("line").columns,
        *(
            when(problem.isNull(), column).alias(name)
            for name, column in columns.items()
        ),
        problem.alias("problem"),
        when(problem.isNotNull(), col("line")).alias("bad_line"),
        (size(fields) > num_fields).alias("extra_fields"),
    )


def preaggregate_export(parsed: DataFrame, folder: str, *keys: Column) -> DataFrame:
    """Pre-aggregate the valid lines of a parsed scan of `folder` to partial counts `n` by `keys`.

    Invalid lines remain individual rows.
    """
    return preaggregate_lines(
        parsed, folder, col("problem").isNotNull(), "problem", "bad_line", *keys
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed rows of a parsed export without the validation columns."""
    return parsed.filter(col("problem").isNull()).drop(
        "problem", "bad_line", "extra_fields"
    )


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the location, raw text and problem of each invalid line in a parsed export."""
    return parsed.filter(col("problem").isNotNull()).select(
        "path", "line_no", col("bad_line").alias("line"), "problem"
    )
