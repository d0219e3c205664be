"""Readers for the vocabulary files of byte-level BPE tokenizers."""

from __future__ import annotations

import base64
import json
import os
from itertools import count
from pathlib import Path

from terrace.errors import TerraceError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes that map to themselves in a tokenizer file; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise TerraceError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def bytes_to_unicode() -> str:
    """Return the byte-to-character mapping used in tokenizer files, as a string indexed by byte value."""
    fallback_code_points = count(0x100)
    return "".join(
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_merges(path: str) -> tuple[dict[bytes, int], list[bytes]]:
    """Read the merge ranks and special tokens from a ``tokenizer.json``.

    Raises ``TerraceError`` if the file configures anything beyond the default split pattern and merges.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise TerraceError(f"{path} is not a plain byte-level BPE tokenizer")

    unicode_to_byte = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    merged_tokens = (
        "".join(pair).replace(" ", "").translate(unicode_to_byte).encode("latin-1")
        for pair in model["merges"]
    )
    ranks = {token: rank for rank, token in enumerate(merged_tokens)}
    if len(ranks) < len(model["merges"]):
        raise TerraceError(f"{path} has tokens that more than one merge makes")
    return ranks, [token["content"].encode() for token in added_tokens]
