"""Evaluate document quality using heuristic rules and similarity to trusted text.

Unigrams and bigrams are hashed into buckets to fit one multinomial distribution for the trusted
texts and one for the raw corpus. A document's score is the mean log-likelihood ratio between the two
per n-gram (after Xie et al., "Data selection for language models via importance resampling", 2023).
Only built-in Spark functions are used.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.columns import (
    WORD,
    document_key,
    bind_once,
    text_or_empty,
    split_words,
)
from tallyhouse.llm.selection import filter_by_keys
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import checkpoint

SYMBOLS = "#*$%&|<>"
# A token is a run of ASCII punctuation or a run of other non-whitespace characters. Java matches
# explicitly listed characters with a lookup table, which is much faster than ranges.
_PUNCTUATION = re.sub(".", r"\\\g<0>", string.punctuation)
TOKEN = f"[^{_PUNCTUATION}{string.whitespace}]+|[{_PUNCTUATION}]+"
# Capped because the weights are broadcast, at 16 bytes per bucket.
MAX_BUCKETS = 1 << 20
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and smoothing parameters for the quality filter.

    A document needs at least `min_words` words, at most `max_repeat_percent` of them in repeated
    n-grams of `repeat_window` words, and a score of at least `min_score`. A score of 0 means its
    n-grams are as likely in trusted text as in the corpus. The trusted distribution is smoothed
    with the corpus distribution at weight `raw_share`, which bounds the penalty for one n-gram.
    A small trusted sample leaves many buckets empty by chance, so the corpus weight is never less
    than the equivalent of `prior_per_bucket` pseudocounts per bucket.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.1
    buckets: int = 1 << 11
    raw_share: float = 0.05
    prior_per_bucket: float = 16.0

    def __post_init__(self) -> None:
        if not 1 <= self.buckets <= MAX_BUCKETS or not 0 < self.raw_share < 1:
            raise ValueError(
                f"need 1 to {MAX_BUCKETS} buckets and a raw share between 0 and 1"
            )


def evaluate_quality(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a `kept` flag for each row of `docs`, given `trusted_docs`.

    The output has `doc_id`, the counts from `text_statistics`, `base_failed` (too short or too
    repetitive), `score`, `key` and `kept`. Both distributions are fit on all n-grams of all rows.

    Null, empty or blank text scores 0 and fails as too short; long text is not truncated. A score
    equal to the threshold passes. Without trusted text, all scores are 0 and only the heuristic
    rules reject documents. Duplicate rows and rows with null ids are counted and preserved, empty
    input gives empty output, and other columns are ignored.
    """
    texts_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), text_or_empty().alias("text")
    )
    weights_df = _log_ratios(
        texts_df, trusted_docs.select(text_or_empty().alias("text")), rules
    )
    # Partial aggregation sums a document's n-grams map-side, so one row per document is shuffled.
    scores_df = (
        _hashed_ngrams(texts_df, rules.buckets, *_DOCUMENT_KEYS)
        .join(broadcast(weights_df), "bucket")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.round(avg("weight"), 9).alias("score"))
    )
    statistics = text_statistics(col("text"), rules.repeat_window)
    metrics_df = texts_df.select(*_DOCUMENT_KEYS, inline(array(statistics)))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        join_lookup(metrics_df, scores_df, _DOCUMENT_KEYS, "left")
        .select(
            *metrics_df.drop("text_hash").columns,
            ((col("n_words") < rules.min_words) | too_repetitive).alias("base_failed"),
            coalesce("score", lit(0.0)).alias("score"),
            document_key(col("text_hash")).alias("key"),
        )
        .withColumn("kept", ~col("base_failed") & (col("score") >= rules.min_score))
    )


def drop_low_quality_documents(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all their columns."""
    rejected_df = evaluate_quality(docs, trusted_docs, rules).filter(~col("kept"))
    return filter_by_keys(docs, document_key(), rejected_df.select("key"), "left_anti")


def text_statistics(text: Column, repeat_window: int) -> Column:
    """Return a struct of counts for a non-null text column.

    The fields are `n_words`; `word_chars`, the code points in those words; `n_symbols`, the
    characters in `SYMBOLS`; `n_dup_lines`, the lines that contain a word and duplicate an earlier
    line; and `n_repeat_words`, the words covered by repeated n-grams of `repeat_window` words.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(split_words(text), build_statistics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the `words` covered by n-grams of length `ngram_size` that occur more than once.

    Materializing every n-gram is slow, so each is first sorted as an integer that packs a hash of
    three of its words with its start offset. Only n-grams that share a hash are compared in full.
    """

    def encode_ngram(first_word: Column, start: Column) -> Column:
        sample_hash = F.hash(
            first_word, words[start + ngram_size // 2], words[start + (ngram_size - 1)]
        )
        return shiftleft(sample_hash.cast("long"), 32).bitwiseOR(start)

    def materialize_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << 32) - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, ngram_size))
        return struct(ngram.alias("run"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(lit(ngram_size), start - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    first_words = F.slice(words, 1, greatest(size(words) - ngram_size + 1, lit(0)))
    candidates = _find_duplicate_entries(
        transform(first_words, encode_ngram), lambda entry: shiftright(entry, 32)
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, materialize_ngram), lambda entry: entry.run
    )
    return bind_once(sort_array(duplicates.start), count_covered_words)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `entries` whose `key` is not unique. Entries must sort by `key` first."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(sort_array(entries), filter_duplicates)


def _hashed_ngrams(
    texts_df: DataFrame, num_buckets: int, *passthrough_cols: str
) -> DataFrame:
    """Return a hash `bucket` per unigram and bigram, pairing the last token with an empty string."""
    next_tokens = F.slice("token", 2, size("token")).alias("next")
    hashes = array(xxhash64("token"), xxhash64("token", coalesce("next", lit(""))))
    return (
        texts_df.select(
            *passthrough_cols, regexp_extract_all("text", lit(TOKEN), 0).alias("token")
        )
        .select(*passthrough_cols, inline(arrays_zip("token", next_tokens)))
        .select(*passthrough_cols, explode(hashes).alias("hash"))
        .select(*passthrough_cols, pmod("hash", lit(num_buckets)).alias("bucket"))
    )


def _log_ratios(
    raw_df: DataFrame, trusted_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the smoothed log ratio of trusted to raw probability for each corpus `bucket`."""
    raw_counts_df, trusted_counts_df = (
        _hashed_ngrams(texts_df, rules.buckets)
        .groupBy("bucket")
        .agg(F.count("*").alias(name))
        for name, texts_df in (("raw", raw_df), ("trusted", trusted_df))
    )
    counts_df = checkpoint(
        raw_counts_df.join(trusted_counts_df, "bucket", "full").fillna(0)
    )
    raw_total, trusted_total = counts_df.agg(F.sum("raw"), F.sum("trusted")).first()
    weight = lit(0.0)
    if trusted_total:
        prior = rules.prior_per_bucket * rules.buckets
        smoothing = max(rules.raw_share, prior / (prior + trusted_total))
        ratio = col("trusted") / col("raw") * (raw_total / trusted_total)
        weight = log(smoothing + (1 - smoothing) * ratio)
    return counts_df.filter(col("raw") > 0).select("bucket", weight.alias("weight"))
