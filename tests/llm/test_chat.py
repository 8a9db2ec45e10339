"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from airledger.llm.chat import (
    DEFAULT_MARKS,
    ChatFormat,
    audit_conversations,
    format_conversations,
)
from airledger.llm.chat_template import (
    Block,
    Constant,
    Field,
    Output,
    Template,
    TemplateError,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import make_df, disable_partition_coalescing, read_table, to_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKER_INJECTION_TEXTS = st.lists(
    st.sampled_from([*"\\#<>/;012\n😀", "turn", "### ", "<turn>", "</turn>", "\\0;"])
).map("".join)


def looping(body, before="", after=""):
    return f"{before}{{% for message in messages %}}{body}{{% endfor %}}{after}"


def test_default_format_masks_only_assistant_text():
    text, spans = ChatFormat().render(
        [("user", "a </turn> \\"), ("assistant", "b")], 0, 2
    )
    assert text == "### user<turn>a \\2; \\\\</turn>\n### assistant<turn>b</turn>\n"
    assert [text[start:end] for start, end in spans] == ["b"]


@given(st.lists(st.tuples(MARKER_INJECTION_TEXTS, MARKER_INJECTION_TEXTS | st.text())))
def test_text_and_role_cannot_inject_turn_markers(turns):
    chat_format = ChatFormat()
    text, _ = chat_format.render(turns, 0, len(turns))
    assert chat_format.read_turns(text) == turns
    assert all(text.count(marker) == len(turns) for marker in DEFAULT_MARKS.values())


def test_template_renders_all_supported_syntax():
    body = """
        {#- a comment -#}
        {%- if message.role in ('system', 'tool') and not loop.last -%} [{{ upper(message.text) }}]
        {%- elif loop.index0 % 2 == 1 or length(message.text) > 99 -%} {{ capitalize(message.role) + '?' }}
        {%- else -%} {% generation %}{{ trim(message.text) or 'nothing' }}{{ '.' if loop.last else ',' }}
        {%- endgeneration %}{% endif -%}
    """
    template = Template(
        looping(body, "{{ bos }}", "{% if prompt %}>{% endif %}"),
        {"bos": "^", "prompt": True},
    )
    turns = [
        ("system", "s"),
        ("user", "u"),
        ("assistant", " a "),
        ("user", "u"),
        ("assistant", " "),
    ]
    assert template.render(turns, 0, 5) == (
        "^[S]User?a,User?nothing.>",
        [(9, 11), (16, 24)],
    )


def test_folds_constants_and_eliminates_dead_branches():
    body = "a{{ upper(x + 'c') }}{% if n % 2 == 0 and message.role %}no{% else %}{{ n }}{% endif %}{{ message.text }}"
    trees = Template(looping(body), {"x": "b", "n": 3}).trees
    assert trees == (
        Block(),
        Block((Output(Constant("aBC3")), Output(Field("text")))),
        Block(),
    )


@pytest.mark.parametrize(
    "source",
    [
        *(
            looping(f"{{{{ {expression} }}}}")
            for expression in (
                *(
                    "message.__class__",
                    "message.text.upper()",
                    "__import__('os')",
                    "open('f')",
                    "unknown",
                    "message",
                ),
                *(
                    "'a' * 9",
                    "9 ** 9",
                    "'%9s' % message.text",
                    "[x for x in 'a']",
                    "lambda: 1",
                    "f'{1}'",
                    "1 +",
                    "",
                ),
                *("message.text + 1", "1 % 0"),
            )
        ),
        *map(
            looping,
            [
                "{% if 1 %}",
                "{% endif %}",
                "{% include 'a' %}",
                "{{ 1",
                "{{ 1 %}",
                "{% %}",
                looping(""),
            ],
        ),
        looping("", after="{{ message.text }}"),
        "no loop",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_long_conversation_parts_concatenate_to_full_text(spark):
    chat_format = ChatFormat(
        looping("{{ loop.index0 }}/{{ loop.length }}={{ message.text }};", "<", ">")
    )
    rows = [(1, -i, "user", str(i)) for i in range(1000)]
    with disable_partition_coalescing(spark):
        parts = sorted(
            to_tuples(
                format_conversations(
                    make_df(spark, TURNS_SCHEMA, rows), chat_format, part_turns=64
                ),
                "part",
                "text",
            )
        )
    assert len(parts) == 16
    assert (
        "".join(text for _, text in parts)
        == "<" + "".join(f"{i}/1000={999 - i};" for i in range(1000)) + ">"
    )


def test_audit_digests_match_input_turns(spark, small_dir):
    roles = ["user", "assistant", None, "assistant"]
    edge_cases = [
        (conv, i // 2 or None, roles[i % 4], text)
        for conv in (-1, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *read_table(small_dir, "conversations"),
        *edge_cases,
        *edge_cases[:8],
        (-2, 0, "assistant", "\\### a: </turn>"),
    ]

    expected = set()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for conv, turn, role, text in rows
            if conv == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        expected.add(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(assistant_text),
                assistant_digest,
            )
        )

    chat_format = ChatFormat()
    turns_df = add_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "part", "length", "turns"
    )
    audit_df = audit_conversations(
        format_conversations(turns_df, chat_format, part_turns=3), chat_format
    ).drop("formatted_chars")
    assert sorted(to_tuples(audit_df), key=str) == sorted(expected, key=str)


def test_empty_input_yields_no_conversations(spark):
    turns_df = make_df(spark, "conv_id bigint, turn int, role string, text string", [])
    assert audit_conversations(
        format_conversations(turns_df, ChatFormat()), ChatFormat()
    ).isEmpty()
