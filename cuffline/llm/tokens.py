"""Encode text to the same token ids as the `tokenizers` library, without adding special tokens."""

import functools
import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its
# vocabularies. The remaining bytes map, in order, to characters starting at U+0100.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_ASCII = bytes(range(128))
_MAX_RUN_LENGTH = 20_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH}}}|(?<!\s)\s{{{_MAX_RUN_LENGTH}}}"
)


class Encoder:
    """A tokenizer that is loaded once and serialized to tasks, so executors don't need its file.

    Plain byte-level BPE uses `tiktoken`, which produces the same ids about six times as fast.
    Other tokenizers, and texts on which the two libraries might differ, fall back to `tokenizers`.
    The default path is `DEFAULT_TOKENIZER_FILE` under `$TOKENIZER_DIR`.
    """

    def __init__(self, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = file.read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._added = [token["content"] for token in definition["added_tokens"]]
        self._ranks = _byte_ranks(definition)

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 text to token ids without truncation. Invalid bytes become U+FFFD."""
        text = data.decode(errors="replace")
        if self._ranks and self._is_ordinary(data, text):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _is_ordinary(self, data: bytes, text: str) -> bool:
        """Check that `tiktoken` is safe: no added tokens, long runs or newer Unicode characters."""
        non_ascii_chars = set(data.translate(None, _ASCII).decode(errors="ignore"))
        return not (
            any(token in text for token in self._added)
            or any(map(_is_unicode_version_dependent, non_ascii_chars))
            or (len(text) >= _MAX_RUN_LENGTH and _LONG_RUN_PATTERN.search(text))
        )

    @functools.cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @functools.cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_unicode_version_dependent(character: str) -> bool:
    """Return whether the character's category may depend on a library's Unicode version."""
    category = unicodedata.category(character)
    return (category[0] in "LN" or category == "Cn") and unicodedata.ucd_3_2_0.category(
        character
    ) == "Cn"


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return None
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    codepoint_to_byte = {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 0x100)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or any(
        vocab[a] >= vocab[b] for a, b in zip(merged, merged[1:])
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }
