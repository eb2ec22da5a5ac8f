"""Generate synthetic training texts for the PII model, covering each kind's formats and similar-looking non-PII values.

In a format string, ``#`` is any digit, ``N`` a digit from 2 to 9, ``O`` a number up to 255, ``H`` a hexadecimal digit,
``U`` an uppercase letter or digit, ``M`` any letter or digit, ``L`` any letter, ``C`` an uppercase letter, ``S`` a
lowercase letter and ``W`` a word. A backslash escapes the next character.
"""

import random
import re
import string
from collections.abc import Iterator

from changefold.llm.pii_patterns import Span, extract_digits, is_card

LabelledText = tuple[str, list[Span]]

PII_FORMATS = {
    "email": (
        "W@W.com",
        "W.W@W.W.org",
        "W##@W#.net",
        "W at W dot com",
        "W dot W at W dot org",
        "W [at] W [dot] com",
        "W(at)W(dot)net",
        "W AT W D\\OT com",
        "W @ W.com",
        "W [at] W.org",
        "W.W [at] W.com",
        "W(at)W.net",
        "W (at) W.org",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O.O.O.O",
        "HHHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHH#",
        "2001:HHH::HHHH:HH",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "3### ###### #####",
        "4############",
        "5###.####.####.####",
        "4###/####/####/####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N###########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N# #### ####",
        "0N ## ## ## ##",
    ),
    "ssn": ("N##-##-####",),
    "secret": (
        "AKIA#" + "U" * 15,
        "#" + "H" * 39,
        "#" + "H" * 31,
        "key_#" + "M" * 30,
        "#" + "M" * 39,
        "AKIA" + "C" * 16,
        "key_" + "L" * 30,
        "L" * 24,
        "L" * 40,
        "S" * 32,
    ),
}
NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "19##",
    "#####",
    "#.#",
    "#.##.#",
    "v#.#",
    "##%",
    "$###.##",
    "#,###,###",
    "(##)",
    "[#]",
    "#.",
    "20##-0N-1#",
    "1#/0N/20##",
    "1#.0N.20##",
    "1#:3#",
    "19##-20##",
    "###-###",
    "## ## ##",
    "### ###",
    "# + # = ##",
    "978-#-####-####-#",
    "########",
    "################",
    "N##.9##.#.####",
    "W#",
    "W-##",
    "#W",
    "@W",
    "W dot W",
    "at ##",
    "HHHHHHH#-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
    "W.com/W/####",
    "+##",
    "-#.####",
    "W-W-W-W",
    "W_W_W",
    "W at W.com",
    "[W]",
)

# Templates for the context that typically precedes each PII kind, or a non-PII value (None).
CONTEXT_TEMPLATES = {
    "email": ("write to {}", "email: {}", "<{}>"),
    "ip": ("from host {}", "ip {}", "{}:8080"),
    "card": ("card number {}", "paid with {}"),
    "phone": ("call {}", "tel: {}", "phone {}", "reach me at {}"),
    "ssn": ("ssn {}", "social security number {}"),
    "secret": ('token = "{}"', "api key: {}", "password={}", "secret '{}'"),
    None: ("version {}", "order {}", "on page {}", "in {}", "total: {}", 'id = "{}"'),
}

# Values that are PII only in context, and hard negatives with the same keywords, as (kind, templates, formats).
CONTEXT_DEPENDENT_FORMATS = (
    (
        "secret",
        ("password: {}", "password={}", "pwd={}", "passphrase = '{}'", "api_key={}"),
        ("W", "L" * 12, "W-W-W"),
    ),
    (
        "secret",
        ('token = "{}"', "secret: '{}'", 'password: "{}"', "passwd: {}"),
        ("W", "L" * 12, "W-W-W"),
    ),
    (
        "secret",
        ("my password is {}", "token: {}", "api key: {}", "secret={}", "Bearer {}"),
        ("L" * 14, "SSSSSSSS-W-W"),
    ),
    (
        None,
        (
            "the password {}",
            "password is {}",
            "a token {}",
            "the key {}",
            "key: {}",
            "secret, {}",
        ),
        ("W",),
    ),
    (
        None,
        (
            "password. {}",
            "the secret {}",
            "key to {}",
            "token of {}",
            "password {}",
            "key {}",
        ),
        ("W", "S" * 13),
    ),
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_format(value_format: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "N": "23456789",
        "O": range(256),
        "H": "0123456789abcdef",
        "U": string.ascii_uppercase + string.digits,
        "M": string.ascii_letters + string.digits,
        "L": string.ascii_letters,
        "C": string.ascii_uppercase,
        "S": string.ascii_lowercase,
    }

    def fill_placeholder(match: re.Match) -> str:
        return match[1] or (
            _random_word(rng)
            if match[0] == "W"
            else str(rng.choice(alphabets[match[0]]))
        )

    return re.sub(r"\\(.)|[#NOHUMLCSW]", fill_placeholder, value_format)


def _value(kind: str | None, rng: random.Random) -> str:
    value_format = rng.choice(PII_FORMATS.get(kind, NON_PII_FORMATS))
    while True:
        value = _fill_format(value_format, rng)
        if is_card(extract_digits(value)) == (kind == "card"):
            return value


def _generate_mention(
    kind: str | None, rng: random.Random
) -> tuple[str | None, str, str]:
    """Return (kind, context template, value), occasionally drawing all three from ``CONTEXT_DEPENDENT_FORMATS``."""
    if rng.random() < 0.15:
        kind, templates, formats = rng.choice(CONTEXT_DEPENDENT_FORMATS)
        return kind, rng.choice(templates), _fill_format(rng.choice(formats), rng)
    return (
        kind,
        rng.choice(CONTEXT_TEMPLATES[kind]) if rng.random() < 0.4 else "{}",
        _value(kind, rng),
    )


def generate_synthetic_texts(num_texts: int, seed: int = 0) -> Iterator[LabelledText]:
    """Yield short texts containing one or two values among random words, each with its labelled PII spans."""
    rng = random.Random(seed)
    weighted_kinds = [
        kind for kind, formats in PII_FORMATS.items() for _ in range(len(formats) + 2)
    ] + [None] * 40
    for _ in range(num_texts):
        text, spans = "", []
        for sampled_kind in rng.choices(weighted_kinds, k=rng.choice((1, 1, 2))):
            kind, template, value = _generate_mention(sampled_kind, rng)
            prefix, suffix = template.split("{}")
            text += "".join(
                _random_word(rng) + rng.choice((" ", " ", ", ", ". "))
                for _ in range(rng.randint(0, 2))
            )
            start = len(text) + len(prefix)
            text += prefix + value + suffix + rng.choice((" ", " ", ", ", ". "))
            if kind:
                spans.append(Span(kind, start, start + len(value)))
        yield text + " ".join(
            _random_word(rng) for _ in range(rng.randint(0, 3))
        ), spans
