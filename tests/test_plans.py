from collections import Counter, defaultdict
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tallyhouse.plans import ordering
from tallyhouse.plans.joins import (
    BROADCAST_THRESHOLD_KEY,
    broadcast_if_small,
    join_lookup,
)
from tallyhouse.plans.lineage import checkpoint, get_checkpoint_dir
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.percentiles import percentile_of_counts
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    configured,
    frame,
    in_order,
    get_executed_plan,
    rows_of,
)

SCHEMA = "key bigint, step bigint, value bigint"


@pytest.fixture(autouse=True)
def spread_out(spark):
    with configured(spark, FORCE_SHUFFLE_SETTINGS):
        yield


def generate_skewed_rows() -> list[tuple]:
    rng = Random(2)
    keys = [0] * 200 + [rng.randint(1, 30) for _ in range(100)]
    steps = rng.sample(range(-500, 500), len(keys))
    return [
        (key, step, rng.choice([None] * 9 + [step])) for key, step in zip(keys, steps)
    ]


def build_all_measures() -> dict:
    builders = (
        ordering.sum_before,
        ordering.sum_after,
        ordering.last_before,
        ordering.first_after,
    )
    return {builder.__name__: builder(col("value")) for builder in builders}


def compute_expected_measures(rows: list[tuple]) -> list[tuple]:
    non_null_rows = sorted(row for row in rows if row[2] is not None)
    result = []
    for key, step, value in rows:
        preceding = [v for k, s, v in non_null_rows if k == key and s < step]
        following = [v for k, s, v in non_null_rows if k == key and s > step]
        nearest = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        result.append((key, step, value, sum(preceding), sum(following), *nearest))
    return in_order(result)


def test_positions_are_consecutive_across_partitions(spark):
    rows = generate_skewed_rows()
    result_df = ordering.with_position(frame(spark, SCHEMA, rows), "key", desc("step"))
    expected = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert result_df.collect() == [
        (*row, position) for position, row in enumerate(expected, 1)
    ]
    partition_sizes = result_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < len(rows) / 4


@pytest.mark.parametrize("span", [7, 10_000])
def test_running_measures_carry_across_slice_boundaries(spark, span):
    rows = generate_skewed_rows()
    sliced_df = ordering.slice_by_number(frame(spark, SCHEMA, rows), "step", span)
    result_df = ordering.with_running(sliced_df, ["key"], **build_all_measures())
    assert rows_of(
        result_df.drop(ordering.SLICE_COL, ordering.POSITION_COL)
    ) == compute_expected_measures(rows)


@pytest.mark.parametrize("group_rows", [50, 10_000])
def test_scan_groups_is_independent_of_group_size_threshold(spark, group_rows):
    rows = generate_skewed_rows()
    result_df = ordering.scan_groups(
        frame(spark, SCHEMA, rows + rows[::3]),
        "key",
        ["step"],
        lambda df, with_running: with_running(df, **build_all_measures()),
        group_rows,
    )
    assert rows_of(result_df) == compute_expected_measures(rows)


@pytest.mark.parametrize("percent", [50, 95])
def test_percentiles_are_exact(spark, percent):
    rng = Random(3)
    groups = defaultdict(list, {9: [5], 8: list(range(20))})
    for _ in range(400):
        groups[rng.choice([None, 1])].append(
            rng.randint(-9, 9) * 10 ** rng.randrange(18)
        )
    counts = [
        (key, *count)
        for key, values in groups.items()
        for count in Counter(values).items()
    ]
    result_df = percentile_of_counts(
        frame(spark, "k bigint, v bigint, n bigint", counts), ["k"], "v", percent
    )
    assert rows_of(result_df) == in_order(
        (key, sorted(values)[-(-percent * len(values) // 100) - 1], len(values))
        for key, values in groups.items()
    )


def test_join_lookup_allows_aqe_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, null, id)")
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_settings):
        total_df = join_lookup(skewed_df, counts_df, ["key"]).agg(
            F.sum("count"), F.max("id")
        )
        assert "skew=true" in get_executed_plan(total_df)
        assert total_df.first()[0] == 30_000**2 + 30_000


@pytest.mark.parametrize(
    "threshold, expected", [("2k", True), ("1000b", False), ("-1", False)]
)
def test_broadcasts_only_tables_within_threshold(spark, threshold, expected):
    df = checkpoint(
        spark.range(10**6).filter("id < 10").withColumn("text", lit("x" * 100))
    )
    with configured(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert (broadcast_if_small(df) is not df) == expected


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///c/"})
        )
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
