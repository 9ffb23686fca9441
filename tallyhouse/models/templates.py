"""Template mining for raw log lines.

Numbers are masked and lines are counted per masked message. All later steps operate on distinct
masked messages, so even a message that makes up a third of the logs is a single row. Messages with
different log levels are never merged.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    percentile_approx,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    stack,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyhouse.operators.entries import with_entry_fields
from tallyhouse.plans.joins import join_lookup
from tallyhouse.plans.lineage import checkpoint
from tallyhouse.plans.ordering import slice_by_sorting, sum_before, with_running

WILDCARD = "<*>"
FREE_TEXT = "<text>"
TRUNCATED_LINE = "<cut line>"
# Matches a number, including date and time separators, or the value of a key=value field.
VARIABLE_PATTERN = r"[0-9](?:[0-9:.\-]*[0-9])?|(=)\S++"
# Matches the prefix of a masked line: the log header and any leading key=value fields.
PREFIX_PATTERN = r"\A(?:<\*> <\*> ([A-Z]+) \[[a-z]+\](?: \w+=<\*>)*+ ?)?"
FIELD_PATTERN = r" \w+=<\*>"
# Used to detect truncated log headers after replacing every digit with 0.
ZERO_TIME = "0000-00-00 00:00:00.000"
TRUNCATED_HEAD_PATTERN = rf"\A\Q{ZERO_TIME}\E [A-Z]*(?: \[?[a-z]*\]?)?\z"
# A message is treated as truncated if messages that extend its last word have at least this many
# times its line count.
TRUNCATION_FACTOR = 5
# A variant is not wildcarded if the median variant has at least this many times its line count.
UNUSUAL_FACTOR = 10
# Messages are treated as free text if their mean line count is below this threshold.
FREE_TEXT_REPEATS = 2
AFTER_SPACE, LAST_CHARACTER = "!", "\U0010ffff"

_TEMPLATE_KEYS = ["level", "template"]


def mine_templates(
    lines: DataFrame, min_variants: int = 5, rare_share: float = 1e-4
) -> DataFrame:
    """Return one row per `level` and message `template`, counting each line exactly once.

    Numbers are replaced with `<*>`. So is a word that has at least `min_variants` variants in
    otherwise identical messages, unless it is far rarer than the other variants. If that many
    messages share a prefix but rarely repeat, the remainder is replaced with `<text>`. A suffix
    that follows that many distinct messages is stripped as noise. Lines truncated in the header, or
    mid-word in a common message, are grouped under `<cut line>` so they are not mistaken for rare
    messages.

    Each template has a count of `lines`, the number that had a suffix stripped (`lines_with_tail`),
    its `share` of all lines, an `is_rare` flag set when that share is at most `rare_share`, and
    `first_seen` and `last_seen` timestamps.
    """
    masked_messages = checkpoint(_count_masked_messages(lines))
    total_lines = masked_messages.agg(F.sum("lines")).first()[0]

    is_truncated = col("is_cut")
    flagged = join_lookup(
        masked_messages, _flag_truncated(masked_messages), _TEMPLATE_KEYS
    )
    flagged = flagged.withColumn("level", when(~is_truncated, col("level")))
    message = when(is_truncated, TRUNCATED_LINE).otherwise(
        regexp_replace("template", FIELD_PATTERN, "")
    )
    templates = _aggregate_by_template(flagged, message)

    for rewrite in (_strip_common_suffixes, _generalise_messages):
        messages = checkpoint(templates.withColumn("id", monotonically_increasing_id()))
        templates = _aggregate_by_template(
            rewrite(messages, min_variants), col("rewritten")
        )
    share = col("lines") / lit(total_lines)
    return templates.withColumns({"share": share, "is_rare": share <= rare_share})


def _aggregate_by_template(counts: DataFrame, template: Column) -> DataFrame:
    return counts.groupBy("level", template.alias("template")).agg(
        F.sum("lines").alias("lines"),
        F.sum("lines_with_tail").alias("lines_with_tail"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _count_masked_messages(lines: DataFrame) -> DataFrame:
    """Count lines per level and masked message, parsing the level even with an invalid timestamp."""
    zeroed = regexp_replace(btrim("line", lit(string.whitespace)), "[0-9]", "0")
    is_header_prefix = lit(ZERO_TIME).startswith(zeroed) | zeroed.rlike(
        TRUNCATED_HEAD_PATTERN
    )
    is_header_truncated = col("logged_at").isNull() & (zeroed != "") & is_header_prefix
    masked = regexp_replace("line", VARIABLE_PATTERN, f"$1{WILDCARD}")
    masked_lines = with_entry_fields(lines).select(
        "level",
        when(is_header_truncated, TRUNCATED_LINE).otherwise(masked).alias("masked"),
        lit(1).alias("lines"),
        lit(0).alias("lines_with_tail"),
        col("logged_at").alias("first_seen"),
        col("logged_at").alias("last_seen"),
    )
    normalized = trim(regexp_replace("template", r"(?U)\s+", " "))
    level = nullif(regexp_extract(normalized, PREFIX_PATTERN, 1), lit(""))
    counts = _aggregate_by_template(masked_lines, col("masked")).withColumn(
        "level", level
    )
    return _aggregate_by_template(
        counts, regexp_replace(normalized, PREFIX_PATTERN, "")
    )


def _flag_truncated(masked_messages: DataFrame) -> DataFrame:
    """Return an `is_cut` flag indicating whether each masked message is truncated.

    In lexicographic order, the messages that extend a message's last word form a contiguous range.
    Their total line count is therefore the difference between the running sums at its two bounds.
    """
    template = col("template")
    line_count = col("lines")
    lower, upper = (
        concat(template, lit(suffix)) for suffix in (AFTER_SPACE, LAST_CHARACTER)
    )
    bound_rows = stack(
        lit(3), template, line_count, lower, line_count * 0, upper, line_count * 0
    )
    bounds = masked_messages.select(*_TEMPLATE_KEYS, bound_rows.alias("bound", "lines"))
    sorted_bounds = slice_by_sorting(bounds, "level", "bound", line_count)
    sum_at_bound = when(line_count == 0, col("before"))
    is_truncated = (template != "") & (
        F.max(sum_at_bound) - F.min(sum_at_bound)
        >= TRUNCATION_FACTOR * F.sum(line_count)
    )
    running_sums = with_running(sorted_bounds, before=sum_before(line_count))
    return running_sums.groupBy(*_TEMPLATE_KEYS).agg(is_truncated.alias("is_cut"))


def _hash_word_contexts(messages: DataFrame) -> DataFrame:
    """Explode messages into words and hash the context of each word.

    `opening` hashes the preceding words, `context` all other words, `whole` the full message, and
    `tail` the suffix starting at the word. Word hashes are combined with XOR, which takes time
    linear in the message length. An empty sequence hashes to 0. All hashes except `tail` include
    the log level.
    """
    window = Window.partitionBy("id")
    word_hash = xxhash64("level", "word", "place")
    reverse_hash = xxhash64("word", "remaining")

    def xor_preceding(value: Column) -> Column:
        return bit_xor(value).over(window.orderBy("place")).bitwiseXOR(value)

    return checkpoint(
        messages.select("*", posexplode(split("template", " ")).alias("place", "word"))
        .withColumn("remaining", F.max("place").over(window) - col("place"))
        .select(
            "id",
            "lines",
            "place",
            "word",
            xor_preceding(word_hash).alias("opening"),
            bit_xor(word_hash).over(window).bitwiseXOR(word_hash).alias("context"),
            bit_xor(word_hash).over(window).alias("whole"),
            bit_xor(reverse_hash)
            .over(window)
            .bitwiseXOR(xor_preceding(reverse_hash))
            .alias("tail"),
        )
    )


def _strip_common_suffixes(messages: DataFrame, min_variants: int) -> DataFrame:
    """Add `rewritten`, stripping a common suffix where that leaves a more frequent message."""
    words = _hash_word_contexts(messages)
    parents = words.filter("place = 0").selectExpr(
        "whole AS opening", "lines AS parent_lines"
    )
    suffixes = join_lookup(words, parents, ["opening"]).filter(
        col("parent_lines") > col("lines")
    )
    common_suffixes = (
        suffixes.groupBy("tail").count().filter(col("count") >= min_variants)
    )
    prefix_lengths = (
        join_lookup(suffixes, common_suffixes, ["tail"])
        .groupBy("id")
        .agg(F.min("place").alias("kept"))
    )
    return messages.join(prefix_lengths, "id", "left").withColumns(
        {
            "rewritten": expr(
                "coalesce(substring_index(template, ' ', kept), template)"
            ),
            "lines_with_tail": expr("if(kept IS NULL, 0, lines)"),
        }
    )


def _generalise_messages(messages: DataFrame, min_variants: int) -> DataFrame:
    """Add `rewritten`, replacing variable words and free text with placeholders."""
    words = _hash_word_contexts(messages)
    variable_contexts = (
        words.filter(col("context") != 0)
        .groupBy("context")
        .agg(
            count("*").alias("variants"),
            percentile_approx("lines", 0.5, 100).alias("usual"),
        )
        .filter(col("variants") >= min_variants)
    )
    is_rarely_repeated = avg("lines") < FREE_TEXT_REPEATS
    free_text_prefixes = (
        words.filter(col("opening") != 0)
        .groupBy("opening")
        .agg(
            ((count_distinct("word") >= min_variants) & is_rarely_repeated).alias(
                "is_free"
            )
        )
        .filter("is_free")
    )
    position = col("place")
    free_text_start = col("free_from")
    is_variable = UNUSUAL_FACTOR * col("lines") > col("usual")
    word = coalesce(
        when(is_variable, WILDCARD).when(position == free_text_start, FREE_TEXT), "word"
    )
    candidate_start = when(col("is_free") & col("variants").isNull(), position)
    ordered_words = sort_array(collect_list(struct(position, word.alias("word"))))
    rewritten = (
        join_lookup(
            join_lookup(words, variable_contexts, ["context"], "left"),
            free_text_prefixes,
            ["opening"],
            "left",
        )
        .withColumn("free_from", F.min(candidate_start).over(Window.partitionBy("id")))
        .filter(free_text_start.isNull() | (position <= free_text_start))
        .groupBy("id")
        .agg(array_join(ordered_words.word, " ").alias("rewritten"))
    )
    return messages.join(rewritten, "id")
