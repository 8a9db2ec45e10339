"""Helpers for building small test inputs and collecting results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from airledger.operators.aliases import Aliases
from airledger.plain_sql import load_plain_sql
from airledger.schemas import INPUT_TABLES
from airledger.sources.files import FileSystem

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NORTH = "Football North"


def december(day):
    return date(2025, 12, day)


def make_arrow_table(schema, rows):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_TABLES.get(schema, schema), rows)
    )


def write_inputs(folder, **tables):
    """Append one Parquet file to each given table in ``folder``. Other missing input tables are created empty."""
    for name, schema in INPUT_TABLES.items():
        path = Path(folder, f"{name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                path / f"{len(list(path.iterdir()))}.parquet",
            )
    return str(folder)


def read_table(folder, name):
    return to_tuples(pq.read_table(Path(folder, f"{name}.parquet")))


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def to_tuples(table, *columns):
    table = (
        table
        if isinstance(table, pa.Table)
        else table.select(*columns or "*").toArrow()
    )
    return [
        _to_hashable(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def to_multiset(table, *columns):
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(to_tuples(table, *columns))


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.from_arrow(pq.read_table(Path(folder, f"{name}.parquet"))).create(
            name
        )
    return connection


def query_multiset(connection, query_name):
    return Counter(
        map(_to_hashable, connection.sql(load_plain_sql(query_name)).fetchall())
    )


def make_listing(
    seq,
    day=15,
    heading="20 December",
    clock="7:30PM",
    sport="Football",
    teams="Otters - Herons",
    comp="Cup",
    channel="one",
):
    return (
        seq,
        december(day),
        heading,
        clock,
        sport,
        teams,
        comp,
        channel,
        datetime.combine(december(day), time(3)),
    )


def make_snapshot_row(
    day, home="A", airs=20, clock="19:30", grp=NORTH, comp=None, away="B"
):
    """Build a resolved snapshot row."""
    return (
        grp,
        december(day),
        day,
        december(airs),
        clock,
        "Football",
        "One",
        comp,
        home,
        away,
    )


def make_alias_tables(grp=NORTH, channels=(), comps=(), teams=()):
    """Build alias rows that resolve the default ``make_listing`` row, plus the given (source, target) pairs."""
    return {
        "channel_aliases": [("one", "One"), *channels],
        "comp_aliases": [(grp, *pair) for pair in [("Cup", "Coast Cup"), *comps]],
        "team_aliases": [
            (grp, *pair)
            for pair in [("Otters", "Bay Otters"), ("Herons", "Lake Herons"), *teams]
        ],
    }


def aliases(spark, **kwargs):
    return Aliases(
        *(
            make_df(spark, name, rows)
            for name, rows in make_alias_tables(**kwargs).items()
        )
    )


def make_response_body(*fixtures):
    """Build a JSON search response from (fixture ID, postponed flag) pairs."""
    return json.dumps(
        {
            "event": [
                {"idEvent": fixture_id, "strPostponed": flag}
                for fixture_id, flag in fixtures
            ]
        }
    )


def make_guide_html(*sections):
    """Build a guide page from (heading, item, item, ...) sections, where each item is a sequence of tokens."""
    body = "".join(
        f'<div class="dateSeparator"><span>{heading}</span></div>'
        + "".join(
            "<a>" + "".join(f"<b>{token}</b>" for token in item) + "</a>"
            for item in items
        )
        for heading, *items in sections
    )
    return f"<html><body>{body}</body></html>"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_partition_coalescing(spark):
    """Prevent AQE from coalescing a small test's shuffle partitions into one."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_before(monkeypatch, path_part):
    """Raise ``SimulatedCrash`` just before a write is committed to a path containing ``path_part``."""
    original_move = FileSystem.move

    def failing_move(self, source, target):
        if path_part in target:
            raise SimulatedCrash(target)
        original_move(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "move", failing_move)
        yield
