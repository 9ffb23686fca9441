"""Predict the probability that an order is flagged as suspect from its basket features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, zeroifnull

from tallyhouse.operators.records import deduplicate_items, deduplicate_orders
from tallyhouse.plans.lineage import checkpoint

SUSPECT = "SUSPECT"


def basket_features(items: DataFrame) -> DataFrame:
    """Compute log-scaled features per order: max and mean quantity, item count and total amount."""
    quantity = F.abs(col("quantity").cast("double"))
    aggregates = [F.max(quantity), avg(quantity), count("*"), F.sum(F.abs("cents"))]
    features = array(*(log1p(zeroifnull(aggregate)) for aggregate in aggregates))
    return deduplicate_items(items).groupBy("order_id").agg(features.alias("features"))


def score_orders(
    orders: DataFrame, items: DataFrame, first_scored_day: date
) -> DataFrame:
    """Score orders from `first_scored_day` on with a logistic regression trained on earlier orders.

    `is_suspect` is the label derived from the order status. `score` ranges from 0 to 1 and never
    depends on the scored order's own status.
    """
    examples = checkpoint(
        deduplicate_orders(orders.dropna(subset="order_date"))
        .join(basket_features(items), "order_id")
        .select(
            "order_id",
            "features",
            col("order_status").eqNullSafe(SUSPECT).alias("is_suspect"),
            (col("order_day") >= first_scored_day).alias("is_new"),
        )
    ).withColumn("features", array_to_vector(col("features")))
    training_df = examples.filter(~col("is_new"))
    scoring_df = examples.filter("is_new")

    if training_df.filter("is_suspect").isEmpty():
        return scoring_df.select("order_id", "is_suspect", lit(0.0).alias("score"))
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        training_df.withColumn("label", col("is_suspect").cast("double"))
    )
    score = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        "order_id", "is_suspect", score.alias("score")
    )
