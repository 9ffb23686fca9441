"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), the `benchmark` (item_id, text) to
exclude from training, and `labels` (doc_id, quality, toxic) for a subset of documents. Each query
takes `(spark, data_dir)` and returns a flat report with one row per document.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.filesystem import Folder
from tallyhouse.llm import (
    decontamination,
    language,
    licences,
    line_chunks,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from tallyhouse.llm.known_licences import built_in_licences
from tallyhouse.llm.selection import filter_by_keys

FOLDS = 5
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir`.

    Small files are repartitioned, since they often have a single row group that one task would read.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    statuses = Folder(spark, data_dir).glob(f"{name}.parquet")
    is_small_file = (
        len(statuses) == 1
        and statuses[0].isFile()
        and statuses[0].getLen() <= ROW_GROUP_BYTES
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_small_file else df
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout excluded from language model training."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % FOLDS == 0, lit(False))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


# DuckDB equivalent of `benchmark_contamination` that compares every window by brute force.
BENCHMARK_CONTAMINATION_SQL = rf"""
    WITH worded AS (
        SELECT doc_id, item_id, regexp_extract_all(
            translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT * FROM benchmark)
    ), windows AS (
        SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width, unnest([
            array_to_string(words[n:n + 12], ' ') FOR n IN range(1, greatest(len(words) - 11, 2))
        ]) AS phrase
        FROM worded WHERE doc_id IS NULL AND len(words) > 0
    ), runs AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest([
            array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
        ]) AS phrase
        FROM worded, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
    ), hits AS (
        SELECT doc_id, item, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (phrase)
    )
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
    LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled (`taken`) per document for 1.5 epochs with source weights 3, 1, 2."""
    docs = read_corpus_table(spark, data_dir)
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes, the criterion reported in `law`.

    Adding a shard reassigns all documents, so `grown_shard` is always null.
    """
    return sharding.shard_manifest(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts, a digest of known-pattern matches, and all `spans`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_PATTERNS),
        sha2(format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its connected component."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), simhash.BITS // 4, "0").alias(
        "fingerprint"
    )
    components_df = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    return components_df.select("doc_id", hex_fingerprint, "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs = read_corpus_table(spark, data_dir)
    model = language.fit_languages(docs.filter(~is_held_out()))
    predictions_df = language.identify_languages(
        docs, model, language.UNKNOWN_LANGUAGE_ODDS
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the built-in `licences` found in each document and whether it is only licence text."""
    docs = read_corpus_table(spark, data_dir)
    return licences.find_licences(docs, built_in_licences(spark)).select(
        "doc_id",
        size("licences").cast("long").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
        "is_licence",
        "canonical_sha256",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, and report the removals."""
    return line_chunks.drop_duplicate_chunks(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and pass/fail flags, trusting documents labelled good and not toxic."""
    docs = read_corpus_table(spark, data_dir)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    trusted_ids_df = labels_df.filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    ).select("doc_id")
    quality_df = quality.evaluate_quality(
        docs, filter_by_keys(docs, col("doc_id"), trusted_ids_df, "left_semi")
    )
    return quality_df.select(*quality_df.drop("score", "key").columns, "score")
