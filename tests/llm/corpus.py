"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = (
    "ba be di do fa fe gi go ka ke li lo ma me ni no ra re si so ta te vi vo".split()
)
_WORDS = [
    first + second + end
    for end in ("", "n", "s")
    for first in _SYLLABLES
    for second in _SYLLABLES
]
_WEIGHTS = [1 / (rank + 20) for rank in range(len(_WORDS))]


def generate_prose(rng, n_words):
    return " ".join(rng.choices(_WORDS, _WEIGHTS, k=n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "one two",
    " one\t\ntwo ",
    "one two three",
    "École ÉCOLE école İstanbul ΟΔΟΣ ß ǅ e\u0301 😀😀 漢字",
    "no\u00a0break\u2028line\u0085next\u3000wide \x1c\x1f \x00 nul",
    "a a a a a a a a a a a a",
    "same line\nsame line\n\n \nsame line\r\n# * $ % & | < >",
    "x" * 30_000,
    generate_prose(random.Random(0), 40_000),
]


def generate_fuzz_texts(count):
    """Generate short random texts from fragments that tend to break tokenizers and text splitters."""
    rng = random.Random(2)
    fragments = [
        *"     \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aZ7.'éàЖР漢😀\u0301\u200d",
        "word",
        "'s",
        "'ll",
    ]
    fragments = [
        *fragments,
        *fragments,
        *fragments,
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "\u2581",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


def make_document_rows(texts, sources=("a", "b", None)):
    return [
        (i, text, None, sources[i % len(sources)], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]


def documents(spark, texts):
    return make_df(spark, DOCUMENTS_SCHEMA, make_document_rows(texts))


def add_conflicting_columns(docs, *names):
    """Add columns that collide with an operator's internal names, plus a dotted name and a nested type."""
    common_names = (
        "row",
        "row_key",
        "size",
        "position",
        "serial",
        "run",
        "count",
        "`odd.name`",
    )
    return docs.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in {*common_names, *names}),
        "map(1, array(2)) AS nested",
    )


def write_corpus(folder, rows=(), labels=(), vectors=()):
    embeddings_schema = pa.schema(
        [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
    )
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, rows),
        "labels": make_arrow_table("doc_id bigint, toxic int", labels),
        "embeddings": pa.Table.from_pylist(
            [dict(zip(embeddings_schema.names, row)) for row in vectors],
            embeddings_schema,
        ),
        "pages": make_arrow_table("page_id bigint, url string, html string", []),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def connect_corpus_duckdb(folder):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.from_arrow(pq.read_table(Path(folder, f"{name}.parquet"))).create(
            name
        )
    return connection
