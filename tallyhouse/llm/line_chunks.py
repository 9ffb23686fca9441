"""Corpus-wide passage deduplication using content-defined chunking over whole lines.

Texts are split into chunks at the local minima of a rolling hash over their line hashes. A boundary
depends only on nearby lines, so a passage is split at the same points wherever it appears, and its
interior chunks are identical in every copy.

The edges of a passage, or all of a short one, would still share chunks with the surrounding text.
However, adjacent line pairs (the `seams` column) are more frequent inside a repeated passage than
across its edges, so each span of frequent line pairs is also chunked independently.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.columns import (
    as_spans,
    document_key,
    bind_once,
    numbers,
    split_words,
)
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import checkpoint

# Chunks are packed into one integer (start line in the high bits, line count in the low bits)
# because Spark's set functions take quadratic time on arrays of structs.
_SIZE_BITS = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    A boundary follows each line whose rolling hash over `window` lines is the strict minimum within
    `radius` lines. Chunks therefore have more than `radius` lines, and `2 * radius + 1` on average.
    A chunk is eligible for removal if it has at least two non-blank lines. A line with more than
    `passage_words` words is treated as a paragraph and also forms its own chunk; `None` disables
    single-line chunks.
    """

    window: int = 2
    radius: int = 1
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if not 1 <= self.window < 64 or self.radius < 1:
            raise ValueError("the window takes 1 to 63 lines, and the radius 1 or more")
        if self.passage_words is not None and self.passage_words < 0:
            raise ValueError("a passage cannot have a negative number of words")


def drop_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the `text` of each row of `docs` with duplicate chunks removed.

    A chunk is removed if it is byte-identical to an earlier one, ordered by `doc_id` and position,
    so the first occurrence of every line is kept. Also returns `doc_id`, `n_lines`, and the number
    of lines and UTF-8 bytes removed. A text can become empty.

    Lines are split on line feeds only. Null and empty texts are unchanged, and long texts are not
    truncated. Rows with the same id and text count as one document and get the same result. Null
    ids sort last, and ties are broken by text hash. Empty input gives empty output, and other
    columns are ignored.
    """
    lines = split(col("text").cast("string"), "\n").alias("lines")
    doc_lines = docs.select("doc_id", document_key().alias("key"), lines)
    chunk_hashes = checkpoint(_hash_chunks(_summarize_lines(doc_lines), config))
    candidates = _collect_chunks_by_document(
        _find_duplicate_hashes(chunk_hashes), "suspects"
    )
    # This is the only shuffle of the full texts; both branches below reuse it.
    with_candidates = doc_lines.repartition("key").join(candidates, "key", "left")

    def with_content(chunk: Column) -> Column:
        content = concat_ws("\n", _slice_by_chunk("lines", chunk))
        return struct(chunk.alias("chunk"), content.alias("content"))

    # Only chunks with a duplicate hash are grouped by their exact content.
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "chunk")
    first_occurrences = (
        with_candidates.select(
            "doc_id", "key", inline(transform("suspects", with_content))
        )
        .groupBy("content")
        .agg(F.min(sort_key).alias("place"))
    )
    annotated_docs = with_candidates.join(
        _collect_chunks_by_document(first_occurrences.select("place.*"), "firsts"),
        "key",
        "left",
    )
    duplicate_chunks = array_except(
        *(coalesce(name, array()) for name in ("suspects", "firsts"))
    )
    return _rewrite_documents(annotated_docs, duplicate_chunks)


def _summarize_lines(doc_lines: DataFrame) -> DataFrame:
    """Compute line `hashes`, word counts (`words`) and repeated line pairs (`seams`) per `key`.

    Each pair has the index of its first line (`number`) and a log2 frequency bucket (`level`).
    """
    hashes = transform("lines", lambda line: xxhash64(line)).alias("hashes")
    word_counts = transform("lines", lambda line: size(split_words(line))).alias(
        "words"
    )
    summaries = checkpoint(doc_lines.select("key", hashes, word_counts).distinct())

    next_hashes = F.slice("hashes", 2, size("hashes"))
    pair_hashes = transform(
        next_hashes, lambda next_hash, i: xxhash64(col("hashes")[i], next_hash)
    )
    line_pair = struct("number", ceil(log2("count")).alias("level"))
    repeated_pairs = (
        _find_duplicate_hashes(
            summaries.select("key", posexplode(pair_hashes).alias("number", "hash"))
        )
        .groupBy("key")
        .agg(sort_array(collect_list(line_pair)).alias("seams"))
    )
    return summaries.join(repeated_pairs, "key", "left").withColumn(
        "seams", coalesce("seams", array())
    )


def _hash_chunks(summaries: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return `(key, chunk, hash)` for each chunk eligible for removal. Chunks may overlap."""

    def find_frequent_spans(min_level: Column) -> Column:
        pair_indices = F.filter("seams", lambda pair: pair.level >= min_level).number
        spans = bind_once(pair_indices, as_spans)
        return transform(spans, lambda span: _pack_chunk(span.start, span.end + 1))

    def has_multiple_nonblank_lines(chunk: Column) -> Column:
        return size(array_remove(_slice_by_chunk("words", chunk), 0)) > 1

    def pack_if_paragraph(word_count: Column, line_idx: Column) -> Column:
        return when(
            word_count > lit(config.passage_words), _pack_chunk(line_idx, line_idx + 1)
        )

    def with_hash(chunk: Column) -> Column:
        return struct(
            chunk.alias("chunk"),
            xxhash64(_slice_by_chunk("hashes", chunk)).alias("hash"),
        )

    frequent_spans = flatten(
        transform(array_distinct("seams.level"), find_frequent_spans)
    )
    spans = array_union(array(_pack_chunk(lit(0), size("hashes"))), frequent_spans)
    span_chunks = flatten(
        transform(spans, lambda span: _split_into_chunks(span, config))
    )
    paragraphs = array_compact(transform("words", pack_if_paragraph))
    chunks = array_union(F.filter(span_chunks, has_multiple_nonblank_lines), paragraphs)
    return summaries.select("key", inline(transform(chunks, with_hash)))


def _split_into_chunks(span: Column, config: ChunkingConfig) -> Column:
    """Split a span into chunks at rolling hash minima, independently of the surrounding lines."""

    def build_chunks(boundaries: Column) -> Column:
        return zip_with(
            array_prepend(boundaries, 0),
            array_append(boundaries, _chunk_size(span)),
            lambda start, end: _pack_chunk(
                _chunk_start(span) + start, _chunk_start(span) + end
            ),
        )

    rolling_hashes = bind_once(
        _slice_by_chunk("hashes", span),
        lambda hashes: _rolling_hashes(hashes, config.window),
    )
    return bind_once(
        bind_once(
            rolling_hashes, lambda values: _find_local_minima(values, config.radius)
        ),
        build_chunks,
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the `window` lines ending at each line."""

    def rotate_lagged_hash(line_idx: Column, lag: int) -> Column:
        value = coalesce(get(hashes, line_idx - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, line_idx: Column) -> Column:
        lagged_hashes = (rotate_lagged_hash(line_idx, lag) for lag in range(1, window))
        return reduce(
            lambda acc, value: acc.bitwiseXOR(value), lagged_hashes, line_hash
        )

    return transform(hashes, hash_window)


def _find_local_minima(values: Column, radius: int) -> Column:
    """Return the 1-based positions of strict local minima with room for a full chunk after."""

    def is_boundary(position: Column) -> Column:
        neighbours = [
            get(values, position - 1 + offset)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        return (position > radius) & (values[position - 1] < least(*neighbours))

    return F.filter(numbers(size(values) - radius - 1), is_boundary)


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Return the rows whose `hash` occurs more than once, along with its `count`."""
    return join_lookup(
        df, df.groupBy("hash").count().filter(col("count") > 1), ["hash"]
    )


def _collect_chunks_by_document(chunks: DataFrame, output_col: str) -> DataFrame:
    return chunks.groupBy("key").agg(collect_set("chunk").alias(output_col))


def _rewrite_documents(docs: DataFrame, duplicate_chunks: Column) -> DataFrame:
    lines = col("lines")
    removed_indices = transform(
        duplicate_chunks,
        lambda chunk: sequence(
            _chunk_start(chunk), _chunk_start(chunk) + _chunk_size(chunk) - 1
        ),
    )
    retained_indices = array_except(
        transform(lines, lambda _, i: i), flatten(removed_indices)
    )
    text = array_join(transform("kept", lambda i: lines[i]), "\n")
    counts = {
        "n_lines": array_size(lines),
        "n_removed_lines": array_size(lines) - array_size("kept"),
        "n_removed_bytes": octet_length(array_join(lines, "\n")) - octet_length("text"),
    }
    count_cols = (
        zeroifnull(count).cast("long").alias(name) for name, count in counts.items()
    )
    rewritten = docs.withColumn("kept", retained_indices).withColumn("text", text)
    return rewritten.select("doc_id", "text", *count_cols)


def _pack_chunk(start: Column, end: Column) -> Column:
    """Pack the 0-based line range `[start, end)` into a single long."""
    return shiftleft(start.cast("long"), _SIZE_BITS) + (end - start)


def _chunk_start(chunk: Column) -> Column:
    return shiftright(chunk, _SIZE_BITS).cast("int")


def _chunk_size(chunk: Column) -> Column:
    return chunk.bitwiseAND((1 << _SIZE_BITS) - 1).cast("int")


def _slice_by_chunk(array_col: str, chunk: Column) -> Column:
    """Slice `array_col`, which has one element per line, to the chunk's line range."""
    return F.slice(array_col, _chunk_start(chunk) + 1, _chunk_size(chunk))
