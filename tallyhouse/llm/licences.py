"""Licence detection by hashing canonicalized text, using only built-in Spark functions.

Two texts are the same licence if they differ only in case, whitespace, punctuation, list markers,
copyright lines and equivalent spellings, much as in the SPDX matching guidelines. Any other change,
such as an added "not", produces a different digest.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from tallyhouse.llm.columns import document_key, bind_once, text_or_empty
from tallyhouse.plans.joins import broadcast_if_small

# Spelling variants and their canonical forms, written without spaces or punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
RESERVED = "allrightsreserved"

_YEAR_PATTERN = r"[<\[{]?(?:\d{4}|year|yyyy)"
# Matches a line's leading copyright statement (up to any licence grant) or list marker.
_LINE_PREFIX_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:"
    rf"(?:copyright[ :]*(?:\(c\)|©|{_YEAR_PATTERN})|\(c\) *{_YEAR_PATTERN}|©)"
    r"[^\n]*?(?=$|\b(?:licen[sc]ed|released|distributed) under\b)"
    r"|\(?(?:\d{1,2}|[a-z])[.)](?=\s))"
)
_PUNCTUATION_PATTERN = r"\.0(?!\d)|[^a-z\p{L}\p{N}\n]++"
_VERSION_PREFIX_PATTERN = r"v(?:ersion)?(?=\d)"
_PARAGRAPH_BREAK_PATTERN = r"\n\n++"


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of a non-null text's canonical form."""
    return _digest(_normalize_lines(text))


def find_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Match each document against the `(licence, text)` rows of `known_licences`.

    The full text, each paragraph and each line are looked up, since licences are often embedded in
    other text, such as a source file header. An embedded multi-paragraph licence matches if all its
    paragraphs appear consecutively and in order. Returns `doc_id`, the sorted `licences`,
    `is_licence` (whether the full text is a known licence) and the text's `canonical_sha256`. A
    full-text match takes precedence over paragraph and line matches.

    Null and empty texts match nothing, and long texts are not truncated. Known licences that share
    a digest are all reported; those with a null name or no words are ignored. Rows are deduplicated
    by id and text, null ids are allowed, empty input gives empty output, and other columns are
    ignored.
    """
    units = posexplode(
        bind_once(_normalize_lines(text_or_empty()), _split_match_units)
    ).alias("number", "unit")
    start = when(col("parts") > 1, col("number") - col("part")).otherwise(0)
    occurrence = struct("licence", "known_text", "parts", start.alias("start")).alias(
        "copy"
    )
    is_full_text = col("number") == 0
    is_match = col("licence").isNotNull()
    doc_matches = (
        docs.select("doc_id", document_key().alias("key"), "text")
        .select("doc_id", "key", units)
        .select("doc_id", "key", "number", _digest(col("unit")).alias("digest"))
        .join(broadcast_if_small(_known_digests(known_licences)), "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "key")
        .agg(
            collect_set(when(is_full_text & (col("parts") == 1), col("licence"))).alias(
                "own"
            ),
            collect_set(when(is_match, struct(occurrence, "part"))).alias("matches"),
            F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        )
        .withColumn("is_licence", size("own") > 0)
    )
    embedded_licences = bind_once(sort_array("matches"), _fully_matched_licences)
    licences = sort_array(
        when(col("is_licence"), col("own")).otherwise(embedded_licences)
    )
    return doc_matches.select(
        "doc_id", licences.alias("licences"), "is_licence", "canonical_sha256"
    )


def read_licence_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(licence, text)` from one `NAME` or `NAME.txt` file per licence (SPDX list layout)."""
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return spark.read.text(folder, wholetext=True).select(
        regexp_replace(file_name, r"\.txt$", "").alias("licence"),
        col("value").alias("text"),
    )


def _known_digests(known_licences: DataFrame) -> DataFrame:
    """Build the `digest` lookup table, hashing each text as a single `part` and per paragraph."""

    def build_segmentations(plain: Column) -> Column:
        return array(array(plain), split(plain, _PARAGRAPH_BREAK_PATTERN))

    digests = array_remove(transform("division", _digest), sha2(lit(""), 256))
    return (
        known_licences.filter(col("licence").isNotNull())
        .select(
            "licence",
            explode(
                bind_once(_normalize_lines(text_or_empty()), build_segmentations)
            ).alias("division"),
        )
        .select("licence", digests.alias("digests"))
        .select(
            "licence",
            sha2(concat_ws("", "digests"), 256).alias("known_text"),
            size("digests").alias("parts"),
            posexplode("digests").alias("part", "digest"),
        )
        .distinct()
    )


def _fully_matched_licences(matches: Column) -> Column:
    """Return the licences with every part matched in a single occurrence (`copy`).

    `matches` must be sorted and distinct.
    """

    def has_all_parts(match: Column, index: Column) -> Column:
        return get(matches, index + match.copy.parts - 1).copy == match.copy

    return array_distinct(F.filter(matches, has_all_parts).copy.licence)


def _normalize_lines(text: Column) -> Column:
    """Lowercase, strip copyrights and list markers, and keep only letters, digits and line feeds."""
    normalized = replace(lower(text), lit("&"), lit("and"))
    return regexp_replace(
        regexp_replace(normalized, _LINE_PREFIX_PATTERN, ""), _PUNCTUATION_PATTERN, ""
    )


def _split_match_units(plain: Column) -> Column:
    """Return the full text, then its paragraphs, then its lines, with a null between groups."""

    def keep_if_multiple(parts: Column) -> Column:
        return when(size(parts) > 1, array_prepend(parts, lit(None))).otherwise(array())

    unit_groups = (
        bind_once(split(plain, sep), keep_if_multiple)
        for sep in (_PARAGRAPH_BREAK_PATTERN, "\n")
    )
    return concat(array(plain), *unit_groups)


def _digest(plain: Column) -> Column:
    """Hash normalized text after joining its lines and canonicalizing versions and spellings.

    "All rights reserved" on its own is kept as a notice. Alongside other text, it is treated as
    part of a copyright statement and removed.
    """
    joined = regexp_replace(replace(plain, lit("\n")), _VERSION_PREFIX_PATTERN, "")
    canonical = reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        joined,
    )
    return sha2(
        regexp_replace(canonical, f"{RESERVED}(?:(?=.)|(?<=.{RESERVED}))", ""), 256
    )
