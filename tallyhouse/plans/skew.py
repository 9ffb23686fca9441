"""Detection of hot keys that have too many rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def find_hot_keys(df: DataFrame, key: str, one_in: int = 1000) -> list:
    """Return the values of `key` that occur in more than `1 / one_in` of its non-null rows.

    The column is scanned into a fixed-size sketch that never underestimates, so values just below
    the threshold may be included. At most `2 * one_in` values are returned for any input size.
    """
    # A sketch tracking m keys has an error of at most 3.5 / m of all rows: here, half the threshold.
    top_k = expr(f"approx_top_k(`{key}`, {2 * one_in}, {7 * one_in})")
    counts, total = df.dropna(subset=key).agg(top_k, F.count("*")).first()
    return [value for value, count in counts if count * one_in > total]
