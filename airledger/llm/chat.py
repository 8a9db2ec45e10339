"""Format conversations as training text, with the spans used to compute the loss."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.chat_template import Template
from airledger.operators.joins import join_on
from airledger.operators.ranking import with_row_number

PART_TURNS = 256

DEFAULT_TEMPLATE = """
{%- for message in messages -%}
    {{ role_mark + ' ' + message.role + turn_start }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text }}{% endgeneration %}
    {%- else -%}
        {{ message.text }}
    {%- endif -%}
    {{ turn_end + '\\n' }}
{%- endfor -%}
"""
DEFAULT_MARKS = {"role_mark": "###", "turn_start": "<turn>", "turn_end": "</turn>"}
DEFAULT_TURN_PATTERN = r"### (?P<role>.*?)<turn>(?P<text>.*?)</turn>\n"

_BATCH_ROWS = 500


class ChatFormat:
    """A chat template, its reserved control markers, and a regex for parsing a rendered turn.

    ``markers`` and ``options`` are exposed as template variables. Roles and texts are escaped before rendering to
    prevent turn injection: backslashes are doubled and each marker becomes ``\\n;``, where n is its index.
    """

    def __init__(
        self,
        template: str = DEFAULT_TEMPLATE,
        markers: Mapping[str, str] = DEFAULT_MARKS,
        turn_pattern: str = DEFAULT_TURN_PATTERN,
        options: Mapping[str, str | int | bool] | None = None,
    ):
        if not all(
            re.fullmatch(r"[^\d;\\][^\\]*", marker) for marker in markers.values()
        ):
            raise ValueError(
                "A mark can't be empty, hold a backslash, or begin with a digit or a semicolon"
            )
        self._template = Template(template, {**markers, **(options or {})})
        self._turn = re.compile(turn_pattern, re.DOTALL)
        self._codes = {"\\": "\\\\"} | {
            marker: f"\\{index};" for index, marker in enumerate(markers.values())
        }
        self._meanings = {code: marker for marker, code in self._codes.items()}
        self._any_mark, self._any_code = map(
            _compile_alternation, (self._codes, self._meanings)
        )

    def escape(self, text: str) -> str:
        return self._any_mark.sub(lambda match: self._codes[match[0]], text)

    def unescape(self, text: str) -> str:
        return self._any_code.sub(lambda match: self._meanings[match[0]], text)

    def render(
        self, turns: Sequence[tuple[str, str]], start: int, total_turns: int
    ) -> tuple[str, list[tuple[int, int]]]:
        return self._template.render(
            [tuple(map(self.escape, turn)) for turn in turns], start, total_turns
        )

    def read_turns(self, formatted_text: str) -> list[tuple[str, str]]:
        return [
            (self.unescape(turn["role"]), self.unescape(turn["text"]))
            for turn in self._turn.finditer(formatted_text)
        ]


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, part_turns: int = PART_TURNS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Each conversation is split into ordered parts of up to ``part_turns`` turns, so long conversations are distributed
    across tasks. A span holds the ``start`` and ``end`` of a generation block as code point offsets within its part.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and then text, and duplicate
    rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored, and empty
    input gives empty output.
    """
    turns = turns.selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    numbered_turns = with_row_number(
        turns, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"], "position"
    )
    parts = numbered_turns.groupBy(
        "conv_id", F.expr(f"position DIV {part_turns}").alias("part")
    ).agg(F.expr("sort_array(collect_list(struct(position, role, text))) AS turns"))
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    schema = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            messages = list(map(itemgetter("role", "text"), row["turns"]))
            yield row["conv_id"], row["part"], *chat_format.render(
                messages, row["part"] * part_turns, row["length"]
            )

    return _map_partitions_in_arrow(
        join_on(parts, turn_counts, ["conv_id"]), render_partition, schema
    )


def audit_conversations(parts: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Parse formatted parts and compute per-conversation checksums for reconciliation with the input.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text within the spans. SHA-256 must be computed sequentially, so a conversation's parts are
    streamed in order through a single task, which holds only one batch in memory at a time.
    """
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )

    def compute_checksums(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for text, spans in map(itemgetter("text", "loss_spans"), conv_parts):
                parsed_turns = chat_format.read_turns(text)
                loss_text = "".join(
                    chat_format.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in parsed_turns
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(parsed_turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return _map_partitions_in_arrow(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        compute_checksums,
        schema,
    )


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, sorted(strings, key=len, reverse=True))))


def _map_partitions_in_arrow(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], result_ddl: str
) -> DataFrame:
    """Apply a generator function to each partition's rows, using Arrow batches for input and output."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(result_ddl)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch[start : start + _BATCH_ROWS]
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        results = func(
            row for batch_slice in batch_slices for row in batch_slice.to_pylist()
        )
        while output_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(apply, result_ddl)
