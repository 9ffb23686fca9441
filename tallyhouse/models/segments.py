"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, datediff, greatest, lit, log1p

from tallyhouse.functions.money import cents_to_double
from tallyhouse.operators.revenue import build_sales
from tallyhouse.plans.lineage import checkpoint

RFM_COLUMNS = ("recency_days", "total_orders", "total_amount")


def segment_customers(
    orders: DataFrame, items: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's `RFM_COLUMNS` and zero-based k-means `segment`.

    Recency is measured from the latest order across all customers. Features are log-transformed and
    standardised so that a few very large accounts do not dominate the clustering.
    """
    totals = checkpoint(
        build_sales(
            orders.dropna(subset=["order_customer_id", "order_date"]), items, "left"
        )
        .groupBy("order_customer_id")
        .agg(
            F.max("order_day").alias("last_day"),
            count("*").alias("total_orders"),
            cents_to_double(F.sum("cents")).alias("total_amount"),
        )
    )
    latest_day = totals.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(latest_day), "last_day").cast("long")
    customers = totals.withColumn("recency_days", recency).select(
        "order_customer_id", *RFM_COLUMNS
    )
    if latest_day is None:
        return customers.withColumn("segment", lit(0))

    log_features = array(*(log1p(greatest(name, lit(0))) for name in RFM_COLUMNS))
    features_df = customers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(withMean=True, inputCol="logs", outputCol="features")
    features_df = scaler.fit(features_df).transform(features_df)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select(*customers.columns, "segment")
