"""Load a byte-level BPE tokenizer from the ``tokenizers`` library's JSON format."""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import regex
import tokenizers

from changefold.llm.byte_pairs import MergeTable

# Default split pattern for byte-level pre-tokenizers, used unless the tokenizer file overrides it.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# In the vocabulary, printable bytes map to their own code points. Other bytes map to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Python and the library may use different Unicode versions and disagree beyond Latin letters and common punctuation.
_UNSAFE_CHAR_PATTERN = re.compile("[^\x00-ɏ‐-‧€]")


@dataclass(frozen=True)
class PreTokenizer:
    """Normalises text and splits it into words that are encoded independently."""

    normalisers: Sequence[Callable[[str], str]]
    pattern: str
    library: tokenizers.Tokenizer
    """Reference implementation of the same steps, with no vocabulary. Several times slower, but always correct."""

    def __call__(self, text: str) -> list[str]:
        if _UNSAFE_CHAR_PATTERN.search(text):
            text = (
                self.library.normalizer.normalize_str(text)
                if self.normalisers
                else text
            )
            return [
                text[start:end]
                for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalise in self.normalisers:
            text = normalise(text)
        return regex.findall(self.pattern, text)


@dataclass(frozen=True)
class Tokenizer:
    """The state needed for encoding and decoding. Small enough to be serialized to executors with each task."""

    split_words: PreTokenizer
    merges: MergeTable
    special_ids: dict[str, int]
    spellings: Sequence[bytes | None]
    """The decoded bytes for each token id."""
    separator: bytes
    """The bytes inserted between tokens when decoding."""


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from a local file. Raises ``ValueError`` for unsupported settings."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    _require_supported(
        model["type"] == "BPE" and not any(map(model.get, unsupported_model_options)),
        "model",
    )
    unsupported_token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    _require_supported(
        not any(
            token[option]
            for token in added_tokens
            for option in unsupported_token_options
        ),
        "added token",
    )
    _require_supported(
        spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel", "decoder"
    )

    special_ids = {token["content"]: token["id"] for token in added_tokens}
    to_bytes = _token_to_bytes if spec["decoder"] else str.encode
    bytes_by_id = {
        token_id: to_bytes(token) for token, token_id in model["vocab"].items()
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    token_bytes = [
        bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)
    ]
    return Tokenizer(
        _build_pre_tokenizer(spec),
        _build_merge_table(model),
        special_ids,
        token_bytes,
        b"" if spec["decoder"] else b" ",
    )


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(f"This kind of {component} is not supported.")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _build_merge_table(model: dict) -> MergeTable:
    vocabulary = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pairs = np.array(
        [vocabulary[left] << 32 | vocabulary[right] for left, right in merges], np.int64
    )
    ranks = np.argsort(pairs).astype(np.int32)

    # Every pair of adjacent bytes in a token was the boundary between the left and right sides of some merge.
    joinable = np.zeros((256, 256), bool)
    for left, right in merges:
        joinable[
            _CODEPOINT_TO_BYTE[ord(left[-1])], _CODEPOINT_TO_BYTE[ord(right[0])]
        ] = True
    return MergeTable(
        inner_ids=np.array([vocabulary[char] for char in _BYTE_TO_CHAR], np.int32),
        final_ids=np.array(
            [vocabulary[char + word_suffix] for char in _BYTE_TO_CHAR], np.int32
        ),
        pairs=pairs[ranks],
        ranks=ranks,
        merged_ids=np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        ),
        joinable=joinable,
    )


def _flatten_steps(spec: dict | None, steps_key: str) -> Iterator[dict]:
    if spec is not None and spec["type"] == "Sequence":
        for step in spec[steps_key]:
            yield from _flatten_steps(step, steps_key)
    elif spec is not None:
        yield spec


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"The normaliser {step['type']} is not supported.")


def _build_pre_tokenizer(spec: dict) -> PreTokenizer:
    match list(_flatten_steps(spec["pre_tokenizer"], "pretokenizers")):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            pass
        case _:
            raise ValueError("This kind of pre-tokenizer is not supported.")
    spec_without_vocab = spec | {
        "added_tokens": [],
        "model": spec["model"] | {"vocab": {}, "merges": []},
    }
    normalisers = [
        _build_normaliser(step)
        for step in _flatten_steps(spec["normalizer"], "normalizers")
    ]
    return PreTokenizer(
        normalisers,
        pattern,
        tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab)),
    )
