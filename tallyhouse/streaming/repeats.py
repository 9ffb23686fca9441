"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires `update` output mode.

    On a stream, `dropDuplicates` shuffles every duplicate, so a frequently redelivered row
    overloads one task. An aggregation combines duplicates before the shuffle. Its state stores
    the timestamp of a row's first batch, which Spark preserves when it replays that batch. There
    is no watermark, because duplicates can arrive arbitrarily late.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
