"""Brute-force Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def contamination(texts, items, window=13):
    """Yield the word count, matched word positions and matched item IDs for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        ngram_size = min(window, len(words))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(words[start : start + ngram_size]):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        yield len(words), hit_positions, item_ids - {None}


def targets(sizes, weights, epochs=Fraction(3, 2), max_epochs=2):
    """Return target word counts per source, redistributing the excess until none is over its cap."""
    capped, budget = {}, epochs * sum(sizes.values())
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        caps = {source: max_epochs * sizes[source] for source in uncapped}
        if not (
            over_cap := {
                source: cap for source, cap in caps.items() if shares[source] > cap
            }
        ):
            return capped | shares
        capped |= over_cap


def fingerprint(text, shingle_size=3):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=3):
    """Map each ID to the smallest ID in its component, linking fingerprints by Hamming distance."""
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        while stack:
            current_hash = fingerprints[stack.pop()]
            for other_id, other_hash in fingerprints.items():
                if (
                    other_id not in components
                    and (current_hash ^ other_hash).bit_count() <= max_distance
                ):
                    components[other_id] = root_id
                    stack.append(other_id)
    return components


def known_secrets(text, whole_matches=False):
    """Return `(kind, start, end)` for each detected secret, sorted by start, then rule priority."""
    keyword_pattern = "|".join(
        "".join(
            f"[{char}{char.upper()}]" if char.isalpha() else char for char in keyword
        )
        for keyword in ("password", "passwd", "secret", "token", "api_?key")
    )
    rules = [
        (
            "assign",
            rf"""({keyword_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def split_into_chunks(lines, start, end, window=2, radius=1):
    """Return the content-defined chunk ranges of `lines[start:end]`, using a rolling hash."""
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines[start:end]]
    rolling_hashes = []
    for i in range(len(hashes)):
        value = 0
        for lag, line_hash in enumerate(
            reversed(hashes[max(i - window + 1, 0) : i + 1])
        ):
            value ^= (line_hash << lag | line_hash >> 64 - lag) % 2**64
        rolling_hashes.append(value - 2**64 * (value >= 2**63))
    boundaries = [
        start + i + 1
        for i in range(radius, len(hashes) - radius - 1)
        if rolling_hashes[i]
        < min(rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1])
    ]
    return pairwise([start, *boundaries, end])


def find_removable_chunks(lines, line_pair_counts, window, radius, passage_words):
    counts = [line_pair_counts[pair] for pair in pairwise(lines)]
    word_counts = [len(split_words(line)) for line in lines]
    candidates, threshold = set(), 0
    while threshold < max(counts, default=0):
        boundaries = [i for i, count in enumerate(counts, 1) if count <= threshold]
        for segment_start, segment_end in pairwise([0, *boundaries, len(lines)]):
            chunks = split_into_chunks(
                lines, segment_start, segment_end, window, radius
            )
            candidates |= {
                (start, end)
                for start, end in chunks
                if sum(map(bool, word_counts[start:end])) > 1
            }
        threshold = max(2 * threshold, 1)
    if passage_words is not None:
        candidates |= {
            (i, i + 1) for i, count in enumerate(word_counts) if count > passage_words
        }
    return sorted(candidates)


def remove_duplicate_chunks(texts, window=2, radius=1, passage_words=50):
    """Yield each text with previously seen chunks removed. `texts` must be in document ID order."""
    split_texts = [(text, (text or "").split("\n")) for text in texts]
    line_pair_counts = Counter(
        pair for _, lines in split_texts for pair in pairwise(lines)
    )
    seen = set()
    for text, lines in split_texts:
        duplicate_indices = set()
        for start, end in find_removable_chunks(
            lines, line_pair_counts, window, radius, passage_words
        ):
            if (chunk := tuple(lines[start:end])) in seen:
                duplicate_indices.update(range(start, end))
            seen.add(chunk)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ]
        yield None if text is None else "\n".join(remaining_lines)
