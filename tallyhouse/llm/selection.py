"""Filter documents by a set of keys, without shuffling their text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tallyhouse.llm.columns import unique_column_name
from tallyhouse.plans.lineage import checkpoint

# Well above Spark's default broadcast threshold, since the alternative is to shuffle the corpus.
MAX_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 48


def filter_by_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Return rows whose `key` is (`left_semi`) or is not (`left_anti`) in single-column `keys_df`.

    Uses a broadcast join if the estimated size of the keys is small enough, else a shuffle join.
    """
    key_name = unique_column_name(docs, "listed")
    distinct_keys_df = checkpoint(keys_df.toDF(key_name).distinct())
    estimated_bytes = (
        distinct_keys_df.agg(
            F.sum(octet_length(col(key_name).cast("string")) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        distinct_keys_df = broadcast(distinct_keys_df)
    return docs.join(distinct_keys_df, key == col(key_name), how)
