"""Reader for headerless CSV files with standard quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, backslashes and surrounding whitespace are preserved, and records
# end with LF.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by `write_csv`. Fields may contain line breaks; empty fields are null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
