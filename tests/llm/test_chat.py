"""Test templates and chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm.chat import (
    INSTRUCT,
    ChatFormat,
    format_conversations,
    parse_conversations,
)
from changefold.llm.template_compiler import Part, compile_template
from changefold.llm.template_syntax import Block, Constant, Emit, TemplateError
from changefold.session import create_local_df
from tests.comparing import assert_rows

SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
]
NUMBERED_TEMPLATE = """
    {%- set greeting = messages[0].content | trim %}{{ greeting }}
    {%- for m in messages %}|{{ loop.index }}/{{ messages | length }} {{ greeting }}
    {%- generation %}{{ m.content }}{% endgeneration %}{{ '!' if loop.last }}{% endfor %}."""


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {{- ' b ' -}} c {# note #}{ d }", "a b c { d }"),
        ("{{ 1 + 7 % 4 - -2 }} {{ 'x' ~ 1 ~ none }} {{ '}}\\n' }}", "6 x1 }}\n"),
        (
            "{{ 'a' + ' b ' | trim | upper }} {{ missing | default('-') }} {{ [1, 2] | join('+') }}",
            "aB - 1+2",
        ),
        (
            "{{ not 1 == 2 and 'b' not in ['a'] }} {{ x or 'else' }} {{ 0 and raise_exception('x') }}",
            "True else 0",
        ),
        (
            "{% for m in messages %}{% if loop.first %}S{% elif m['role'] == 'user' %}U{% endif %}{% endfor %}",
            "SU",
        ),
        (
            "{% set x = 1 %}{% for n in [5, 6] %}{% set x = x + n %}{{ x }}{% endfor %}{{ x }}",
            "671",
        ),
        ("{{ messages[0].keys }}{{ 'text'.upper }}", ""),
    ],
)
def test_templates_render(source, expected):
    assert compile_template(source).render(Part.whole(MESSAGES))[0] == expected


def test_constant_folding_produces_single_literal():
    source = "{{ bos | upper }}-{% if tools and x %}{{ raise_exception('no') }}{% else %}{{ 2 + 3 }}{% endif %}"
    assert compile_template(source, bos="<s>", tools=False).tree == Block(
        (Emit(Constant("<S>-5")),)
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{{ open('x') }}",
        "{{ x | attr('y') }}",
        "{% include 'x' %}",
        "{% if x %}",
        "{% endif %}",
        "{{ 1 + }}",
        "{{ 'open }}",
        "{{ x",
        "{# x",
        "{% set messages = 1 %}",
        "{{ messages[1] }}",
        "{% for a in messages %}{% for b in messages %}{% endfor %}{% endfor %}",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_template_can_reject_conversation():
    template = compile_template(
        "{% if messages[0].role != 'user' %}{{ raise_exception('user first') }}{% endif %}"
    )
    assert template.render(Part.whole(MESSAGES[1:])) == ("", [])
    with pytest.raises(TemplateError, match="user first"):
        template.render(Part.whole(MESSAGES))


ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCT.control_strings, *"\\[<]>/ \né", "s>", "/INST]"])
).map("".join)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection_and_preserves_loss_mask(turns):
    messages = [
        {"role": INSTRUCT.escape(role), "content": INSTRUCT.escape(text)}
        for role, text in turns
    ]
    assert not any(
        control in message["content"]
        for message in messages
        for control in INSTRUCT.control_strings
    )
    text, spans = INSTRUCT.template.render(Part.whole(messages))
    assert list(INSTRUCT.turns_of(text)) == turns
    loss_texts = [INSTRUCT.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [
        content for role, content in turns if role == "assistant" and content
    ]


def test_concatenated_parts_match_full_conversation(any_size):
    rows = [(1, turn, "user", f"t{turn}") for turn in range(50)]
    template = compile_template(NUMBERED_TEMPLATE)
    turns_df = create_local_df(any_size, rows[::-1], SCHEMA)
    parts = (
        format_conversations(turns_df, ChatFormat(template, (), ""), part_turns=8)
        .orderBy("part")
        .collect()
    )
    full_text, _ = template.render(
        Part.whole([{"role": role, "content": text} for *_, role, text in rows])
    )
    assert len(parts) == 7 and "".join(part.text for part in parts) == full_text
    assert [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ] == [row[3] for row in rows]


def test_edge_case_conversations_round_trip(spark):
    def make_expected_row(conv_id, *turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    long_text = "\U0001f600</s>" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 5, None, None),
    ]
    rows += [
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
        (None, 0, "assistant", ""),
    ]
    turns_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 as part", "2 as content"
    )
    expected = [
        make_expected_row(1, ("user", "a"), ("user", "b"), ("", ""), ("user", "last")),
        make_expected_row(2, ("assistant", long_text), ("assistant", long_text)),
        make_expected_row(None, ("assistant", "")),
    ]
    assert_rows(
        parse_conversations(format_conversations(turns_df, part_turns=3)).drop(
            "formatted_chars"
        ),
        expected,
    )
    assert parse_conversations(format_conversations(turns_df.limit(0))).collect() == []
