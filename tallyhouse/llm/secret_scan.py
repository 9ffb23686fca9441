"""Detect credentials in text using known patterns and the characters-per-token ratio.

A tokenizer trained on natural language encodes words and identifiers in few tokens, but falls back
to one or two characters per token on random strings. This reveals keys with no known format.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.llm import vocabulary
from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.columns import text_or_empty

# Known secret formats by kind: a regex that captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"

# Known false positives: strings that tokenize poorly but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?:[A-Za-z0-9]+[/=]|[a-z]+[_-]|/)*          # after any folders or a name:
    (?: [0-9A-Fa-f]{32} | [0-9A-Fa-f]{40}           # MD5, SHA-1
      | [0-9A-Fa-f]{56} | [0-9A-Fa-f]{64} | [0-9A-Fa-f]{96} | [0-9A-Fa-f]{128}  # SHA-2
      | [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}  # UUID
      | [0-7][0-9A-HJKMNP-TV-Z]{25}                 # ULID
    )
    | (?:md5|sha\d+)-.*                             # integrity value
    | [0-9TZ+/_=-]+                                 # number, date or time
    | (?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|\d++)\d{0,4}+[+/_=-]++)++[A-Za-z]?[a-z]*+\d*+  # snake_case
    | [a-z]*+(?:[A-Z][a-z]{2,}+){2,}+\d*+           # camelCase
    """,
    re.VERBOSE,
)
# Labels that introduce a digest or embedded data, matched at the end of the preceding text.
_SAFE_LABEL_PATTERN = re.compile(
    r"(?:\b(?:md5|sha-?\d+|checksum|digest|etag|commit|integrity)\W{1,4}|;base64,)\Z",
    re.IGNORECASE,
)
_LABEL_LOOKBEHIND_CHARS = 16
# BPE merging takes superlinear time, so very long strings are tokenized in chunks.
_ENCODE_CHUNK_SIZE = 4096
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class RandomnessThresholds:
    """Thresholds for classifying a string as random.

    A string of at least `min_length` key characters is random if it averages fewer than
    `min_chars_per_token`. Single-case alphabetic strings are more often rare words than keys, so
    they use `min_letters_per_token` instead.
    """

    vocabulary_path: str = vocabulary.ENGLISH
    min_length: int = 20
    min_chars_per_token: float = 2.0
    min_letters_per_token: float = 1.7


def scan_secrets(
    docs: DataFrame,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
    whole_matches: bool = False,
) -> DataFrame:
    """Return the `doc_id` and secret `spans` `(kind, start, end)` for each row of `docs`.

    The kind is a key of `SECRET_PATTERNS`, or `random` for a random string that those patterns do
    not fully cover. Offsets are zero-based code points with an exclusive end. An assignment's span
    covers its value, and also its name if `whole_matches` is set. Spans are sorted by start, then
    by kind in the order above.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids are preserved, empty input gives empty output, and other columns are ignored.
    """
    find_secrets = _make_secret_finder(docs.sparkSession, thresholds, whole_matches)
    spans = apply_text_udf(
        text_or_empty(),
        lambda texts: list(map(find_secrets, texts.to_pylist())),
        _SPANS_TYPE,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in `docs` with `placeholder`.

    Everything else is unchanged, including nulls.
    """
    find_secrets = _make_secret_finder(docs.sparkSession, thresholds)

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for _, start, end in find_secrets(text):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    redacted_text = apply_text_udf(
        text_or_empty(), lambda texts: list(map(redact, texts.to_pylist())), pa.string()
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted_text))


def _make_secret_finder(
    spark: SparkSession, thresholds: RandomnessThresholds, whole_matches: bool = False
) -> Callable[[str], list[Span]]:
    encoding = tiktoken.Encoding(
        "secret-scan",
        pat_str=vocabulary.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.read_ranks(thresholds.vocabulary_path),
        special_tokens={},
    )
    broadcast_encoding = spark.sparkContext.broadcast(encoding)

    def find_secrets(text: str) -> list[Span]:
        spans = [
            (kind, *match.span(0 if whole_matches else 1))
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        coverage_mask = bytearray(len(text))
        for _, start, end in spans:
            coverage_mask[start:end] = b"\1" * (end - start)
        for start, end in _find_random_strings(
            text, broadcast_encoding.value, thresholds
        ):
            if 0 in coverage_mask[start:end]:
                spans.append((RANDOM_KIND, start, end))
        return sorted(spans, key=lambda span: span[1])

    return find_secrets


def _find_random_strings(
    text: str, encoding: tiktoken.Encoding, thresholds: RandomnessThresholds
) -> Iterator[tuple[int, int]]:
    for match in re.finditer(rf"[A-Za-z0-9+/_-]{{{thresholds.min_length},}}=*", text):
        candidate, start = match[0], match.start()
        if _ALLOWLIST_PATTERN.fullmatch(candidate) or _SAFE_LABEL_PATTERN.search(
            text, max(start - _LABEL_LOOKBEHIND_CHARS, 0), start
        ):
            continue
        num_tokens = sum(
            len(
                encoding.encode_ordinary(
                    candidate[offset : offset + _ENCODE_CHUNK_SIZE]
                )
            )
            for offset in range(0, len(candidate), _ENCODE_CHUNK_SIZE)
        )
        is_wordlike = candidate.isalpha() and (
            candidate[1:].islower() or candidate.isupper()
        )
        min_ratio = (
            thresholds.min_letters_per_token
            if is_wordlike
            else thresholds.min_chars_per_token
        )
        if len(candidate) < min_ratio * num_tokens:
            yield match.span()
