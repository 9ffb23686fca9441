"""Detect benchmark contamination in training documents using winnowing.

Each window of words is fingerprinted by its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows have the same fingerprint, so joining on fingerprints yields
no false negatives. Each candidate match is then expanded to the windows that produced its
fingerprint, and those are compared word for word.

Words are sequences of digits, letters and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.columns import (
    as_spans,
    document_key,
    bind_once,
    word_ngrams,
    text_or_empty,
)
from tallyhouse.llm.selection import filter_by_keys
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import checkpoint

WINDOW_WORDS = 13
MIN_PERCENT = 5
FILTER_BITS_PER_FINGERPRINT = 1 << 12
# Cap the filter at 32 MiB. As it fills up, more false positives reach the join.
MAX_FILTER_BITS = 1 << 28

_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A span of `words` starting at index `first`, whose `width`-word windows share one `fingerprint`.
_STRETCH = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "first": pa.int64(),
        "words": pa.string(),
    }
)
_WINNOWED = pa.struct({"n_words": pa.int64(), "stretches": pa.list_(_STRETCH)})

FingerprintFilter = Callable[[np.ndarray], np.ndarray]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
) -> DataFrame:
    """Measure the overlap of each row of `docs` with the `benchmark` items `(item_id, text)`.

    A word is matched if it lies in a sequence of `window_size` words that also occurs in an item.
    Shorter items must match in full. Returns `doc_id`, its `key`, `n_words`, `n_hit`, the `spans`
    of matched words (zero-based, end exclusive), the sorted `item_ids`, and `contaminated`, which
    is true if at least one word and at least `min_percent` percent of the words are matched.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents and
    rows with null ids are preserved. `item_ids` is deduplicated; items with a null id still match
    but are not listed. An empty benchmark matches nothing, empty `docs` yields no rows, and other
    columns are ignored.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    text = text_or_empty().cast("binary")
    winnowed = apply_text_udf(
        text, lambda texts: _winnow_items(texts, window_size), pa.list_(_STRETCH)
    )
    benchmark_spans = checkpoint(benchmark.select("item_id", inline(winnowed)))
    widths = [row.width for row in benchmark_spans.select("width").distinct().collect()]
    prefilter = _build_fingerprint_filter(benchmark_spans)

    winnowed = apply_text_udf(
        text, lambda texts: _winnow_documents(texts, widths, prefilter), _WINNOWED
    )
    scanned = docs.select(
        "doc_id", document_key().alias("key"), winnowed.alias("found")
    )
    scanned = checkpoint(scanned.select("doc_id", "key", "found.*"))

    candidates = scanned.select("key", inline("stretches")).join(
        benchmark_spans, "fingerprint", "left_semi"
    )
    matches = _match_windows(
        _explode_windows(candidates), _explode_windows(benchmark_spans)
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return (
        scanned.join(matches, "key", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .select("doc_id", "key", "n_words", n_hit.alias("n_hit"), "spans", "item_ids")
        .withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window_size, min_percent).filter(
        "contaminated"
    )
    return filter_by_keys(docs, document_key(), contaminated.select("key"), "left_anti")


def _build_fingerprint_filter(benchmark_spans: DataFrame) -> FingerprintFilter:
    """Build a bitmap filter that drops most non-matching fingerprints before the shuffle."""
    num_bits = min(
        FILTER_BITS_PER_FINGERPRINT * max(benchmark_spans.count(), 1), MAX_FILTER_BITS
    )
    cells = (
        benchmark_spans.select(
            pmod("fingerprint", lit(num_bits)).cast("int").alias("bit")
        )
        .groupBy(expr("bit >> 6").alias("cell"))
        .agg(expr("bit_or(1L << (bit & 63))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = benchmark_spans.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        bits = fingerprints % num_bits
        return (broadcast_bitmap.value[bits >> 6] >> (bits & 63) & 1).astype(bool)

    return might_contain


def _explode_windows(stretches: DataFrame) -> DataFrame:
    """Explode each span into one row per window, with its start index `first` and its `phrase`."""
    windows = bind_once(
        split("words", " "), lambda words: word_ngrams(words, col("width"))
    )
    other_columns = stretches.drop("words").columns
    exploded = stretches.select(
        *other_columns, posexplode(windows).alias("shift", "phrase")
    )
    return exploded.withColumn("first", col("first") + col("shift")).drop("shift")


def _match_windows(doc_windows: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return `spans` and `item_ids` for each document `key` that matches a benchmark window.

    A phrase may occur many times in a document and in many items. Its positions are kept only on
    one extra row with a null `item_id`, so the data grows with the sum of those two counts rather
    than their product.
    """
    join_keys = ["fingerprint", "phrase"]
    positions = collect_set(struct("first", "width")).alias("windows")
    item_id_or_null = explode(array("item_id", lit(None))).alias("item_id")
    lookup = benchmark_windows.select(*join_keys, item_id_or_null).distinct()
    return (
        join_lookup(
            doc_windows.groupBy("key", *join_keys).agg(positions), lookup, join_keys
        )
        .withColumn("windows", when(col("item_id").isNull(), col("windows")))
        .groupBy("key")
        .agg(
            flatten(collect_list("windows")).alias("windows"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select(
            "key",
            "item_ids",
            bind_once(_covered_positions(col("windows")), as_spans).alias("spans"),
        )
    )


def _covered_positions(windows: Column) -> Column:
    positions = transform(windows, lambda w: sequence(w.first, w.first + w.width - 1))
    return sort_array(array_distinct(flatten(positions)))


def _tokenize(texts: pa.Array) -> list[list[bytes]]:
    return [text.translate(_WORD_BYTES).split() for text in texts.to_pylist()]


def _winnow_items(texts: pa.Array, window_size: int) -> list[list[tuple]]:
    return [
        _fingerprint_spans([words], [min(window_size, len(words))])[0] if words else []
        for words in _tokenize(texts)
    ]


def _winnow_documents(
    texts: pa.Array, widths: list[int], prefilter: FingerprintFilter
) -> list[tuple]:
    documents = _tokenize(texts)
    return list(
        zip(map(len, documents), _fingerprint_spans(documents, widths, prefilter))
    )


def _fingerprint_spans(
    texts: list[list[bytes]],
    widths: list[int],
    prefilter: FingerprintFilter | None = None,
) -> list[list[tuple]]:
    """Return each text's spans, for all window `widths`, whose fingerprints pass `prefilter`."""
    words = list(chain.from_iterable(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    word_counts = np.array([len(text) for text in texts])
    text_ids = np.repeat(np.arange(len(texts)), word_counts)
    offsets = (np.cumsum(word_counts) - word_counts).tolist()
    spans = [[] for _ in texts]
    for width in widths:
        for fingerprint, first, last in _winnow(hashes, text_ids, width, prefilter):
            text_id = text_ids[first]
            phrase = b" ".join(words[first : last + width])
            spans[text_id].append(
                (fingerprint, width, first - offsets[text_id], phrase)
            )
    return spans


def _winnow(
    hashes: np.ndarray,
    text_ids: np.ndarray,
    width: int,
    prefilter: FingerprintFilter | None,
) -> Iterator[tuple[int, int, int]]:
    """Return `(fingerprint, first, last)` per run of windows with the same minimum k-gram hash."""
    if len(hashes) < width:
        return iter(())
    k = width // 2 + 1
    kgram_hashes = np.full(len(hashes) - k + 1, width, np.uint64)
    for shift in range(k):
        kgram_hashes *= _MULTIPLIER
        kgram_hashes += hashes[shift : shift + len(kgram_hashes)]
    min_hashes = kgram_hashes[: len(hashes) - width + 1].copy()
    for shift in range(1, width - k + 1):
        np.minimum(
            min_hashes, kgram_hashes[shift : shift + len(min_hashes)], out=min_hashes
        )

    start_text_ids = text_ids[: len(min_hashes)]
    end_text_ids = text_ids[width - 1 :]
    is_boundary = (np.diff(min_hashes) != 0) | (
        np.diff(start_text_ids + end_text_ids) != 0
    )
    run_starts = np.flatnonzero(np.r_[True, is_boundary])
    run_ends = np.flatnonzero(np.r_[is_boundary, True])
    fingerprints = min_hashes[run_starts].view(np.int64)
    keep_mask = start_text_ids[run_starts] == end_text_ids[run_starts]
    if prefilter:
        keep_mask &= prefilter(fingerprints)
    return zip(
        *(values[keep_mask].tolist() for values in (fingerprints, run_starts, run_ends))
    )
