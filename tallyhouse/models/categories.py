"""Product category prediction from names and descriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.records import deduplicate_products
from tallyhouse.plans.joins import (
    broadcast_if_small,
    join_lookup,
    with_group_aggregates,
)
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import with_position
from tallyhouse.plans.parallel import compute_num_partitions

FOLDS = 3
WORD_PATTERN = r"\p{L}{2,}"
SMOOTHING = 0.01
MIN_SHARE = 0.02

CATEGORY_COLUMN = "product_cat_id"


def predict_categories(
    products: DataFrame, folds: int = FOLDS, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each product's existing `product_cat_id` and a `predicted_cat_id` based on its text.

    Predictions are out-of-fold: each fold is scored by a model trained on the other folds, so a
    product's own label is never used to predict it. Text with no known words falls back to the most
    frequent category.

    The model is complement naive Bayes, which handles class imbalance. It is stored as a table of
    whole-word weights, so it works the same for any number of words and categories. `min_share`
    only affects performance; predictions are the same as when scoring with all weights.
    """
    category = col(CATEGORY_COLUMN)
    text = lower(concat_ws(" ", "product_name", "product_desc"))
    words = array_distinct(regexp_extract_all(text, lit(WORD_PATTERN), 0)).alias(
        "words"
    )
    # Assign folds round-robin, labelled products first, so every model has training examples.
    examples = with_position(
        deduplicate_products(products).select("product_id", category, words),
        category.isNull(),
        "product_id",
    ).withColumn("fold", when(category.isNull(), 0).otherwise(col("position") % folds))
    tokens = examples.withColumn("word", explode("words"))

    class_counts = _count_for_other_folds(examples, folds).groupBy("fold")
    majority_class = class_counts.agg(
        max_by(category, struct("n", category)).alias("largest")
    )
    weights = checkpoint(
        word_weights(_count_for_other_folds(tokens, folds, "word"), min_share)
    )
    predictions = _best_categories(tokens.select("product_id", "fold", "word"), weights)
    return join_lookup(
        examples.join(predictions, "product_id", "left"),
        majority_class,
        ["fold"],
        "left",
    ).select(
        "product_id", category, coalesce("best", "largest").alias("predicted_cat_id")
    )


def word_weights(counts: DataFrame, min_share: float) -> DataFrame:
    """Compute complement naive Bayes weights from the count `n` of each `word` per category.

    A weight is the log of how much rarer the word is in the other categories. Weights are decimals
    so that sums are order-independent. `is_major` is true if the category accounts for at least
    `min_share` of the word's occurrences.
    """
    n = col("n")
    category_totals = counts.groupBy("fold", CATEGORY_COLUMN).agg(
        F.sum(n).alias("of_category")
    )
    category_totals = with_group_aggregates(
        category_totals, "fold", of_all=F.sum("of_category")
    )
    word_totals = counts.groupBy("fold", "word").agg(F.sum(n).alias("of_word"))
    log_complement_share = log1p(-col("of_category") / (col("of_all") + SMOOTHING))
    weight = log_complement_share - log1p(-n / (col("of_word") + SMOOTHING))
    is_major = (n >= min_share * col("of_word")).alias("is_major")
    return join_lookup(
        join_lookup(counts, word_totals, ["fold", "word"]),
        category_totals,
        ["fold", CATEGORY_COLUMN],
    ).select(
        "fold",
        "word",
        CATEGORY_COLUMN,
        weight.cast("decimal(8, 6)").alias("weight"),
        is_major,
    )


def _best_categories(tokens: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each product's `best` category, the one with the highest sum of word weights.

    A common word has a weight for nearly every category but few major weights, so the first pass
    uses only those. `sway` is an upper bound on how much the remaining weights can change the
    margin between two categories. Only products whose margin does not exceed that bound are
    rescored with all weights.
    """
    weight_range = greatest(F.max("weight"), lit(0)) - least(F.min("weight"), lit(0))
    word_bounds = (
        weights.filter(~col("is_major"))
        .groupBy("fold", "word")
        .agg(weight_range.alias("sway"))
    )
    product_bounds = (
        join_lookup(tokens, broadcast_if_small(word_bounds), ["fold", "word"])
        .groupBy("product_id")
        .agg(F.sum("sway").alias("sway"))
    )
    first_pass = checkpoint(
        _top_categories_with_margin(tokens, weights.filter("is_major")).join(
            product_bounds, "product_id", "full"
        )
    )
    is_resolved = col("sway").isNull() | (zeroifnull("lead") > col("sway"))
    unresolved_ids = broadcast_if_small(
        first_pass.filter(~is_resolved).select("product_id")
    )
    second_pass = _top_categories_with_margin(
        tokens.join(unresolved_ids, "product_id", "left_semi"), weights
    )
    return (
        first_pass.filter(is_resolved)
        .drop("sway")
        .unionByName(second_pass)
        .drop("lead")
    )


def _top_categories_with_margin(tokens: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each product's `best` category and its margin (`lead`) over max(runner-up score, 0).

    The join produces one row per token and matching weight. These rows far outnumber the products,
    so they are counted first to choose the number of partitions for aggregation and ranking.
    """
    weights = broadcast_if_small(weights)
    counts_per_weight = join_lookup(
        tokens.groupBy("fold", "word").count(), weights, ["fold", "word"]
    )
    join_row_count = counts_per_weight.agg(zeroifnull(F.sum("count"))).first()[0]
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("score"), desc(CATEGORY_COLUMN)
    )
    margin = col("score") - greatest(lead("score").over(rank_window), lit(0))
    return (
        join_lookup(tokens, weights, ["fold", "word"])
        .repartition(
            compute_num_partitions(tokens.sparkSession, join_row_count), "product_id"
        )
        .groupBy("product_id", CATEGORY_COLUMN)
        .agg(F.sum("weight").alias("score"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .withColumn("lead", margin)
        .filter(col("place") == 1)
        .select("product_id", col(CATEGORY_COLUMN).alias("best"), "lead")
    )


def _count_for_other_folds(df: DataFrame, folds: int, *keys: str) -> DataFrame:
    """For each `fold`, count the labelled rows in all other folds by category and `keys`."""
    other_folds = array_remove(
        sequence(lit(0).cast("long"), lit(folds - 1)), col("fold")
    )
    return checkpoint(
        df.dropna(subset=CATEGORY_COLUMN)
        .select(explode(other_folds).alias("fold"), CATEGORY_COLUMN, *keys)
        .groupBy("fold", CATEGORY_COLUMN, *keys)
        .agg(count("*").alias("n"))
    )
