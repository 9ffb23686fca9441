"""Reader for Avro files."""

from pyspark.sql import DataFrame, SparkSession

# The short name "avro" needs an extra jar; the class itself ships with Spark SQL.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro file or a folder of Avro files using the embedded schema."""
    return spark.read.format(AVRO_FORMAT).load(path)
