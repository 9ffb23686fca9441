"""Public byte-level vocabularies in tiktoken's rank format."""

import base64
import os
from pathlib import Path

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern these vocabularies use to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping, resolving a relative `path` against `TOKENIZER_DIR`.

    Operators broadcast the parts they need, so executors do not need access to the file.
    """
    lines = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
