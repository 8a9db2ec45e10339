"""Tests for search response parsing, using Python's JSON parser as the reference."""

import json
from collections import Counter
from datetime import datetime
from itertools import product

from airledger.operators.lookups import parse_latest_responses, parse_responses
from airledger.plans.catalogue import (
    DEAD_LETTERS,
    merge_into_catalogue,
    parse_and_quarantine,
    read_catalogue,
)
from tests.support import (
    make_response_body,
    to_multiset,
    connect_duckdb,
    make_df,
    read_table,
    query_multiset,
    to_tuples,
)

NOON = datetime(2025, 12, 15, 12)

# Synthetic response bodies, most of them intentionally malformed.
BODIES = [
    *(
        None,
        "",
        " ",
        "<html>",
        "null",
        "[]",
        "7",
        '"event"',
        "{}",
        "1,2",
        "{'event':[]}",
        '{"event":[],}',
        '{"event":NaN}',
    ),
    *(
        '{"event":[]} trailing',
        '{"event":[]}]',
        '{"event":[]}{}',
        '\ufeff{"event":[]}',
        ' {"event":[]}\n',
        '{"event":[01]}',
    ),
    *(
        '{"event":null}',
        '{"event":"[]"}',
        '{"event":{}}',
        '{"Event":[]}',
        '{"a":{"event":[]}}',
        '[{"event":[]}]',
    ),
    *(
        '{"event":[],"event":null}',
        '{"ev\\u0065nt":[{"idEvent":"1","strPostponed":"y\\u0065s"}]}',
        '{"event":["\t"]}',
    ),
]
IDS = [
    '"a"',
    '""',
    "7",
    "-7",
    "1.0",
    "1e2",
    "true",
    "null",
    "[1]",
    "{}",
    "123456789012345678901234567890",
]
IDS += [
    "9" * 39,
    "-" + "1234567" * 20,
    str(2**63),
    "12345678901234567890.0",
    "1" * 20 + "e0",
    "0" + "1" * 20,
]
IDS += [
    f'": {"1" * 20},"',
    f'"\\":{"1" * 20}}}"',
    f"[0,{'1' * 20}]",
    f'{"1" * 20} , "idEvent" : {"2" * 40}',
]
FLAGS = ['"yes"', '"Yes"', '"no"', "null", "true", '["yes"]', '{"a":"yes"}']
ENTRIES = [
    *(
        "null",
        "3",
        '"x"',
        "[]",
        "{}",
        '{"idEvent":"1"}',
        '{"strPostponed":"yes"}',
        '{"strPostponed":"no"}',
    ),
    '{"idEvent":"1","strPostponed":"yes","strPostponed":"no","idEvent":2}',
    '{"notes":{"idEvent":"1","strPostponed":"no"}}',
    '{"idEvent":"9","strPostponed":"no"}',
]


def parse_response_in_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return [(None, "error", None, "J")]
    if isinstance(document, dict) and "event" not in document:
        return [(None, "error", None, "K")]
    if not isinstance(document, dict) or not isinstance(document["event"], list):
        return [(None, "error", None, "T")]
    rows = []
    for pos, entry in enumerate(document["event"]):
        if not isinstance(entry, dict):
            return [*rows, (pos, "error", None, "T")]
        fixture_id = (
            str(entry["idEvent"]) if type(entry.get("idEvent")) in (str, int) else None
        )
        if entry.get("strPostponed") == "yes":
            rows.append((pos, "postponed", fixture_id, None))
        elif not {"strPostponed", "idEvent"} <= entry.keys():
            return [*rows, (pos, "error", None, "K")]
        elif fixture_id is None:
            return [*rows, (pos, "error", None, "T")]
        else:
            rows.append((pos, "live", fixture_id, None))
    return rows


def test_parse_responses_matches_python_parser(spark):
    bodies = [
        *BODIES,
        *(
            f'{{"event":[{{"idEvent":{fixture_id},"strPostponed":{flag}}}]}}'
            for fixture_id, flag in product(IDS, FLAGS)
        ),
        *(
            f'{{"event":[{first},{second}]}}'
            for first, second in product(ENTRIES, repeat=2)
        ),
    ]
    parsed_df = parse_responses(
        make_df(spark, "body string", [(body,) for body in bodies])
    )
    assert to_multiset(parsed_df) == Counter(
        (body, *row) for body in bodies for row in parse_response_in_python(body)
    )


def test_latest_response_is_used_even_when_empty(spark):
    responses = [
        (1, "tie", NOON, make_response_body(("old", "no"))),
        (2, "tie", NOON, make_response_body(("new", "no"))),
        (4, "emptied", datetime(2025, 12, 14), make_response_body(("gone", "no"))),
        (3, "emptied", NOON, make_response_body()),
    ]
    assert to_tuples(
        parse_latest_responses(make_df(spark, "lookup_responses", responses * 2)),
        "fixture_id",
    ) == [("new",)]


def test_dead_letters_retain_body_and_are_deduplicated(spark, store):
    responses_df = make_df(
        spark,
        "lookup_responses",
        [
            (1, "a", NOON, "<html>"),
            (1, "a", NOON, "<html>"),
            (2, "b", NOON, make_response_body()),
        ],
    )
    for _ in range(2):
        parse_and_quarantine(store, responses_df)
    assert to_tuples(
        store[DEAD_LETTERS].read(), "response_id", "error_code", "body"
    ) == [(1, "J", "<html>")]


def test_catalogue_merge_is_order_independent_and_idempotent(spark, store, awkward_dir):
    newest_first = sorted(
        read_table(awkward_dir, "lookup_responses"),
        key=lambda row: row[2],
        reverse=True,
    )
    newer_batch = newest_first[:100]
    older_batch = newest_first[100:]
    for batch in (newer_batch, older_batch, older_batch):
        merge_into_catalogue(store, make_df(spark, "lookup_responses", batch))
    assert to_multiset(read_catalogue(store)) == query_multiset(
        connect_duckdb(awkward_dir), "upsert_fixture_catalogue"
    )
