"""Candidate span generation and span-level feature extraction for PII detection."""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from changefold.llm.pii_patterns import extract_digits, is_card, is_ip
from changefold.llm.semi_crf import Candidate

MAX_ENTITY_TOKENS = 9

_VALUE_CUE = re.compile(r"[0-9@]|\b(?:[dD]ot|DOT)\b|[A-Za-z_+/-]{16}")
_SPELLED_AT = re.compile(r"\b[aA][tT](?: ?[\])}>]| [A-Za-z-]+\.[A-Za-z])")
_SECRET_KEYWORD = re.compile(
    r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|bearer|(?:\b|_|api)key)\b"
)

# Only spans with a cue are scored: a digit, "@", a spelled-out symbol in an obfuscated address, a long run of letters,
# or a preceding keyword such as "password". This pattern must work in both the Python and Arrow regex engines.
CUE_PATTERN = "|".join(
    cue.pattern for cue in (_VALUE_CUE, _SPELLED_AT, _SECRET_KEYWORD)
)

_TOKEN = re.compile(
    r"(?:[0-9a-fA-F]{0,4}:){3,7}[0-9a-fA-F]{1,4}\b|[^\W_]++(?:[.@+/_%-]{1,3}[^\W_]++)*+|\S"
)
_SPELLED_SYMBOLS = ("at", "dot")
_CONTEXT_TOKENS = 3


@dataclass(frozen=True)
class TokenWindow:
    """A token window whose candidates all lie in ``tokens[first:last]``. The remaining tokens provide context."""

    tokens: list[re.Match]
    first: int
    last: int

    def __len__(self) -> int:
        return self.last - self.first

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Convert a window-relative token range to code point offsets in the text."""
        return (
            self.tokens[self.first + start].start(),
            self.tokens[self.first + end - 1].end(),
        )

    def candidates(self) -> Iterator[Candidate]:
        """Yield single-line spans of up to ``MAX_ENTITY_TOKENS`` that contain a cue or follow a secret keyword."""
        indices = range(self.first - _CONTEXT_TOKENS, self.last + 1)
        tokens = [_Token.at(self.tokens, index) for index in indices]
        for start in range(_CONTEXT_TOKENS, _CONTEXT_TOKENS + len(self)):
            span = tokens[
                start : min(start + MAX_ENTITY_TOKENS, _CONTEXT_TOKENS + len(self))
            ]
            left_context = tokens[start - _CONTEXT_TOKENS : start]
            start_features = _span_start_features(left_context, span[0])
            keyword_context = _find_keyword_context(left_context)
            for length, has_cue in enumerate(
                accumulate((token.cue for token in span), max), start=1
            ):
                if length > 1 and span[length - 1].gap == "\n":
                    break
                if has_cue or keyword_context:
                    features = start_features + _span_features(
                        span[:length], tokens[start + length]
                    )
                    if keyword_context and length == 1:
                        features += _keyword_features(keyword_context, span[0])
                    yield Candidate(
                        start - _CONTEXT_TOKENS,
                        start - _CONTEXT_TOKENS + length,
                        features,
                    )


def iter_cue_windows(text: str) -> Iterator[TokenWindow]:
    """Yield the token windows around cues. No other token can be in an entity, so the windows are independent.

    Only the tokens around the current window are held in memory, regardless of text length.
    """
    recent = deque(maxlen=MAX_ENTITY_TOKENS + _CONTEXT_TOKENS)
    tokens = []
    first = 0
    last = 0
    for token in _TOKEN.finditer(text):
        recent.append(token)
        if tokens:
            tokens.append(token)
        if _is_cue(token):
            if not tokens:
                tokens = list(recent)
                first = max(len(recent) - MAX_ENTITY_TOKENS, 0)
            last = len(tokens) - 1 + MAX_ENTITY_TOKENS
        elif len(tokens) >= last + MAX_ENTITY_TOKENS:
            yield TokenWindow(tokens, first, last)
            tokens = []
    if tokens:
        yield TokenWindow(tokens, first, min(last, len(tokens)))


def _is_cue(token: re.Match) -> bool:
    return bool(
        _VALUE_CUE.search(token[0])
        or _SECRET_KEYWORD.search(token[0])
        or _SPELLED_AT.match(token.string, token.start())
    )


class _Token(NamedTuple):
    word: str
    gap: str
    """The separator before this token: an empty string, a space or a newline."""
    shape: str
    outline: str
    """The shape with each run of digits collapsed to a single 9."""
    digits: str
    cue: bool

    @classmethod
    def at(cls, tokens: list[re.Match], index: int) -> "_Token":
        if not 0 <= index < len(tokens):
            return cls("", " ", "a", "a", "", False)
        token = tokens[index]
        separator = (
            token.string[tokens[index - 1].end() : token.start()] if index else " "
        )
        gap = "\n" if "\n" in separator else " " * bool(separator)
        shape = _token_shape(token[0])
        outline = re.sub("9+", "9", shape)
        return cls(
            token[0].lower(),
            gap,
            shape,
            outline,
            extract_digits(token[0]),
            _is_cue(token),
        )


def _token_shape(token: str) -> str:
    """Map digits to ``9`` and letter runs to ``a``. Long random strings and addresses get a placeholder instead."""
    if len(token) >= 16 and _looks_random(token):
        return "<letters>"
    if token.isalpha():
        return token.lower() if token.lower() in _SPELLED_SYMBOLS else "a"
    if "@" in token[1:]:
        return "a@a.a" if "." in token.partition("@")[2] else "a@a"
    if token.count(":") > 2:
        return "a:a:a"
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", token))
    if len(token) >= 16 and ("a9" in shape or "9a" in shape) and "." not in shape:
        alphabet = (
            "hex"
            if re.fullmatch("[0-9a-f-]+", token)
            else "upper" if token.isupper() else "mixed"
        )
        return f"<{alphabet}{'-' * min(token.count('-'), 2)}>"
    return shape[:40]


def _looks_random(token: str) -> bool:
    """Return whether a digit-free token looks random rather than like a compound word or camel-case name."""
    letters = re.sub("[_+/-]", "", token)
    distinct = set(letters.lower())
    if not (letters.isascii() and letters.isalpha()) or len(distinct) < 5:
        return False
    vowel_ratio = sum(map(letters.lower().count, "aeiou")) / len(letters)
    uppercase_ratio = sum(map(str.isupper, letters)) / len(letters)
    is_unusual = 0.3 < uppercase_ratio < 0.8 or len(distinct & set("jqxz")) > 1
    return distinct <= set("abcdef") or vowel_ratio < (1 / 3 if is_unusual else 0.2)


def _find_keyword_context(left_context: list[_Token]) -> list[str]:
    """Return the last secret keyword and the words after it, or an empty list if there is none."""
    for index in reversed(range(len(left_context))):
        if match := _SECRET_KEYWORD.search(left_context[index].word):
            return [match[0], *(token.word for token in left_context[index + 1 :])]
    return []


def _keyword_features(keyword_context: list[str], value: _Token) -> list[str]:
    value_kind = (
        "sign"
        if not value.word[0].isalnum()
        else "long" if len(value.word) >= 12 else "short"
    )
    keyword = keyword_context[0][:4]
    separator = " ".join(keyword_context[1:]).replace("'", '"').replace(":", "=")
    return [
        f"led in by {keyword} {separator} {value_kind}",
        f"linked by {separator} {value_kind}",
    ]


def _span_start_features(left_context: list[_Token], first: _Token) -> list[str]:
    return [
        "entity",
        f"first {first.shape}",
        f"left edge {left_context[-1].outline}{' ' * bool(first.gap)}{first.outline}",
        f"after {left_context[-1].word}",
        *(f"follows {token.word}" for token in left_context),
    ]


def _span_features(span: list[_Token], next_token: _Token) -> list[str]:
    shape = "".join([token.gap + token.shape for token in span]).strip()
    outline = "".join([token.gap + token.outline for token in span]).strip()
    digits = "".join([token.digits for token in span])
    last = span[-1]
    shapes = [token.shape for token in span]
    n_words = shapes.count("a")
    n_symbols = shapes.count("at") + shapes.count("dot") + shapes.count("@")
    has_letters = "a" in shape or "<" in shape
    return [
        f"shape {shape}",
        f"outline {outline}",
        f"last {last.shape}",
        f"right edge {last.outline}{' ' * bool(next_token.gap)}{next_token.outline}",
        f"before {next_token.word}",
        f"digits {min(len(digits), 20)} {has_letters}",
        f"spare words {n_words - n_symbols} {min(n_symbols, 2)}",
        f"balanced {shape.count('(') == shape.count(')') and shape.count('[') == shape.count(']')}",
        f"card {not has_letters and is_card(digits)}",
        f"ip {outline == '9.9.9.9' and is_ip(last.word)}",
    ]
