"""Format conversations for training with a compiled chat template, and parse the formatted text."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from changefold.llm.staging import map_rows
from changefold.llm.template_compiler import Part, Template, compile_template
from changefold.llm.windows import SPANS_TYPE
from changefold.operators import ordered


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its reserved control strings, and a regex that matches one formatted turn.

    The regex must capture ``content`` and either ``role`` or an empty group named after the role.
    """

    template: Template
    control_strings: tuple[str, ...]
    turn_pattern: str

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each control string."""
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.sub("|".join((r"\\", *prefix_patterns)), r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the escaping added by ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def turns_of(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and content of each turn in a formatted part."""
        for turn in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            groups = {
                name: value
                for name, value in turn.groupdict().items()
                if value is not None
            }
            content = groups.pop("content")
            yield self.unescape(groups.get("role", min(groups))), self.unescape(content)


INSTRUCT = ChatFormat(
    compile_template(
        """
        {{- bos_token }}
        {%- for message in messages %}
            {%- if message.role == 'user' %}
                {{- '[INST] ' ~ message.content ~ ' [/INST]' }}
            {%- elif message.role == 'assistant' %}
                {{- '[REPLY] ' }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else %}
                {{- '[ROLE]' ~ message.role ~ '[/ROLE] ' ~ message.content ~ ' [/TURN]' }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[REPLY] {% endif -%}
        """,
        bos_token="<s>",
        eos_token="</s>",
        add_generation_prompt=False,
    ),
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
    turn_pattern=(
        r"(?:\[INST\](?P<user>)|\[REPLY\](?P<assistant>)|\[ROLE\](?P<role>.*?)\[/ROLE\])"
        r" (?P<content>.*?)(?: \[/INST\]|</s>| \[/TURN\])"
    ),
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    part_turns: int = 256,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render conversations in parts of at most ``part_turns`` turns, so no task holds a long conversation in full.

    Returns ``conv_id``, ``part`` (zero-based), ``text`` and ``loss_spans``, the code point ranges of ``text`` that
    contribute to the training loss. Concatenating a conversation's parts in order gives its full formatted text.

    Turns are sorted by turn number (nulls last), then by role and text. Null roles and texts are treated as empty.
    Duplicate rows are kept as separate turns. All rows with a null id form a single conversation.
    """
    template = chat_format.template
    normalized = turns.select(
        col(id_column).cast("long").alias("conv_id"),
        col(turn_column).isNull().alias("unnumbered"),
        col(turn_column).alias("turn"),
        coalesce(col(role_column).cast("string"), lit("")).alias("role"),
        coalesce(col(text_column).cast("string"), lit("")).alias("content"),
    )
    sort_keys = ["unnumbered", "turn", "role", "content"]
    without_content = normalized.withColumn("content", lit(""))
    numbered = ordered.build_window(
        normalized, ["conv_id"], sort_keys, like=without_content
    ).calculate(
        position=ordered.row_number(),
        total=ordered.total(lit(1), ordered.UNBOUNDED_FRAME),
        opening=ordered.first("role", "content"),
    )
    part = floor((col("position") - 1) / part_turns).alias("part")
    parts = numbered.rows().groupBy("conv_id", part, "total")
    parts = parts.agg(
        sort_array(collect_list(struct("position", "role", "content"))).alias(
            "messages"
        ),
        first(when(lit(template.reads_opening), col("opening"))).alias("opening"),
    )

    def escape(message: dict | None) -> dict | None:
        return message and {
            name: chat_format.escape(message[name]) for name in ("role", "content")
        }

    def render(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            messages = [escape(message) for message in row["messages"]]
            rendered = template.render(
                Part(
                    messages,
                    row["part"] * part_turns,
                    row["total"],
                    escape(row["opening"]),
                )
            )
            yield row["conv_id"], row["part"], *rendered

    return map_rows(
        parts, render, f"conv_id long, part long, text string, loss_spans {SPANS_TYPE}"
    )


def parse_conversations(
    parts: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Parse the output of ``format_conversations`` to verify that it is lossless. Returns one row per conversation.

    ``n_turns`` and ``turns_sha256`` cover the parsed turns, serialized as role, newline, text, newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. ``formatted_chars`` is the formatted text length.
    Parts are parsed independently, but hashing is sequential, so one task streams all parts of a conversation.
    """

    def parse(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            text = row["text"]
            turns = [
                f"{role}\n{content}\n" for role, content in chat_format.turns_of(text)
            ]
            loss_text = "".join(
                chat_format.unescape(text[span["start"] : span["end"]])
                for span in row["loss_spans"]
            )
            yield row["conv_id"], row["part"], len(turns), "".join(
                turns
            ), loss_text, len(text)

    def compute_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for row in conv_rows:
                turns_hash.update(row["turns"].encode())
                loss_hash.update(row["loss"].encode())
                n_turns += row["n_turns"]
                loss_chars += len(row["loss"])
                formatted_chars += row["chars"]
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parsed = map_rows(
        parts,
        parse,
        "conv_id long, part long, n_turns long, turns string, loss string, chars long",
    )
    return map_rows(
        parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        compute_digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
