"""Tests for incremental discovery of landed Parquet and HTML files without rereading processed files."""

import codecs
import csv
import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from airledger.cli import main
from airledger.functions.charsets import decode_page
from airledger.plans.daily import daily_run
from airledger.plans.ingest import RAW_SNAPSHOTS
from airledger.plans.page_folder import ingest_page_folder
from airledger.plans.submission import pending_batches
from airledger.schemas import INPUT_TABLES
from airledger.sources.inputs import InputTables
from airledger.sources.landing import LandedTable
from airledger.sources.page_files import PageFolder, build_page_file_path
from tests.page_tree import compute_pending_listings
from tests.support import (
    SimulatedCrash,
    make_alias_tables,
    make_response_body,
    make_arrow_table,
    to_multiset,
    december,
    make_guide_html,
    make_listing,
    read_table,
    stop_before,
    to_tuples,
    write_inputs,
)

NOON = datetime(2025, 12, 15, 12)


def page(day, teams):
    return (
        day,
        december(day),
        "one",
        NOON,
        make_guide_html(("20 December", ("19:30", "Football", "Live", teams, "Cup"))),
    )


def corrupt_file(path):
    """Zero out a file, preserving its size and mtime so that file listings show no change."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize(
    "layout", ["{day} [a*b] 100%.parquet", "snapshot_date={day}/0.parquet"]
)
def test_incremental_run_skips_files_older_than_lookback_window(
    spark, store, tmp_path, layout
):
    def write_input_file(table_name, row):
        path = tmp_path / f"in/{table_name}.parquet" / layout.format(day=row[1])
        path.parent.mkdir(parents=True, exist_ok=True)
        table = make_arrow_table(INPUT_TABLES[table_name], [row])
        pq.write_table(
            table.drop_columns(["snapshot_date"] if "=" in layout else []), path
        )
        return path

    def run_daily_job(**options):
        counts_df = daily_run(spark, input_dir, store.root, **options)
        return sorted(to_tuples(counts_df.selectExpr("day(run_date)", "delta_rows")))

    old_paths = [
        write_input_file("raw_listings", make_listing(day, day=day))
        for day in (11, 12, 13)
    ]
    old_paths += [
        write_input_file("guide_pages", page(day, "Otters - Herons"))
        for day in (12, 15)
    ]
    write_input_file("raw_listings", make_listing(14, day=14))
    input_dir = write_inputs(tmp_path / "in", **make_alias_tables())
    assert run_daily_job() == [(15, 0)]

    for path in old_paths:
        corrupt_file(path)
    write_input_file("guide_pages", page(16, "Herons - Otters"))
    assert run_daily_job() == [(15, 0), (16, 1)]
    assert run_daily_job(run_dates=[december(16)], redo=True) == [(16, 1)]


def test_landed_table_tracks_replaced_added_and_removed_files(spark, store, tmp_path):
    def discover_days():
        table = LandedTable(store, InputTables(spark, input_dir), "raw_listings")
        table.remember()
        return [day.day for day in table.days()]

    input_dir = write_inputs(
        tmp_path / "in", raw_listings=[make_listing(1, day=1), make_listing(2, day=2)]
    )
    first_file = tmp_path / "in/raw_listings.parquet/0.parquet"
    assert discover_days() == [1, 2]
    pq.write_table(
        make_arrow_table(INPUT_TABLES["raw_listings"], [make_listing(3, day=3)]),
        first_file,
    )
    write_inputs(input_dir, raw_listings=[make_listing(4, day=4)])
    assert discover_days() == [3, 4]
    first_file.unlink()
    assert discover_days() == [4]


# Synthetic test data, including the invalid bytes and incorrect charset declarations.
@pytest.mark.parametrize(
    "data, ending, encoding",
    [
        (b"", "", "utf-8"),
        ("é😀".encode(), "é😀", "utf-8"),
        (b"a\xff\xc3", "a��", "utf-8"),
        (codecs.BOM_UTF8 + "<meta charset=koi8-r>é".encode(), "r>é", "utf-8"),
        (codecs.BOM_UTF16_LE + "Ж😀".encode("utf-16le") + b"\x00", "Ж😀�", "utf-16le"),
        (codecs.BOM_UTF16_BE + "Ж".encode("utf-16be"), "Ж", "utf-16be"),
        (
            b"<META Charset = 'Windows-1252'><meta charset=utf-8>\x80\xe9\x81",
            "€é�",
            "windows-1252",
        ),
        (
            b"<meta http-equiv=content-type content='text/html; charset=ISO-8859-1'>\x80",
            "€",
            "windows-1252",
        ),
        (b" " * 5000 + b"<meta charset=cp1251>\xc6", "Ж", "windows-1251"),
        (
            b"<!-- <meta charset=cp1251> --><script>'<meta charset=cp1251>'</script>\xc3\xa9",
            "é",
            "utf-8",
        ),
        (b"<meta name=topic content='charset=cp1251'>\xc3\xa9", "é", "utf-8"),
        (
            b"<meta charset=hex><meta charset='\x00\xff'><meta charset=utf-16>\xc3\xa9",
            "é",
            "utf-8",
        ),
    ],
)
def test_decode_page_detects_encoding_from_bytes(data, ending, encoding):
    text, detected_encoding = decode_page(data)
    assert (
        text.endswith(ending)
        and not text.startswith("﻿")
        and detected_encoding == encoding
    )


def land_file(pages_dir, day, channel, page_id, data):
    path = pages_dir / build_page_file_path(day, channel, page_id)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_channel_keys_round_trip_through_file_paths(spark, tmp_path):
    channels = [
        "",
        "%",
        ".hidden",
        "_a/b=/c+d e.5.html",
        "Вороны😀*[",
        "2025-12-01",
        "." * 450,
        "é" * 200,
    ]
    for page_id, channel in enumerate(channels, -3):
        land_file(tmp_path, december(23), channel, page_id, b"x")
    (tmp_path / "2025-12-23/notes.html").write_text("no page")
    (tmp_path / "2025-12-24").mkdir()
    page_folder = PageFolder(spark, tmp_path)
    assert page_folder.days() == [december(23)]
    assert sorted(
        to_tuples(page_folder.read(page_folder.days()), "page_id", "channel")
    ) == list(enumerate(channels, -3))


def test_page_files_produce_same_listings_as_page_table(
    spark, store, awkward_dir, tmp_path, monkeypatch
):
    encodings = {}
    loaded_dfs = []
    original_read = PageFolder.read
    for index, (page_id, day, channel, _, html) in enumerate(
        read_table(awkward_dir, "guide_pages")
    ):
        encodings[page_id] = ("utf-8", "utf-16le", "windows-1252")[index % 3]
        prefix = "﻿" if index % 3 == 1 else f"<meta charset={encodings[page_id]}>"
        land_file(
            tmp_path / "pages",
            day,
            channel,
            page_id,
            f"{prefix}{html or ''}".encode(encodings[page_id]),
        )
    monkeypatch.setattr(
        PageFolder,
        "read",
        lambda self, days: loaded_dfs.append(original_read(self, days))
        or loaded_dfs[-1],
    )

    def ingest():
        return ingest_page_folder(
            store, InputTables(spark, awkward_dir), tmp_path / "pages"
        )

    with stop_before(monkeypatch, "scraped_2025_12_22"), pytest.raises(SimulatedCrash):
        ingest()
    main(["ingest", awkward_dir, store.root, str(tmp_path / "pages")])
    expected = sorted(compute_pending_listings(awkward_dir))
    assert to_multiset(ingest()) == Counter(
        (*row, encodings[row[0]]) for row in expected
    )
    (pages_df,) = loaded_dfs
    assert {url.split("/")[-2] for url in pages_df.inputFiles()} == {
        "2025-12-21",
        "2025-12-22",
        "2025-12-25",
    }
    for day in store[RAW_SNAPSHOTS].partitions():
        with open(
            f"{store.root}/_logs/scraped_{day:%Y_%m_%d}.csv",
            encoding="utf-8",
            newline="",
        ) as file:
            header, *records = csv.reader(file)
        assert header == ["date", "time", "sport", "teams", "comp", "channel"]
        assert records == [
            [text or "" for text in row[3:]] for row in expected if row[2] == day
        ]


def test_daily_run_builds_batch_from_pages_with_unclosed_tags_and_free_form_dates(
    spark, store, tmp_path
):
    template = "<li><b>7 p.m.</b><b>Football</b><b>Live</b><b>{} - Herons</b><b>Cup</b>"
    html = "<ul><li class=dateSeparator><span>Sat 20th of December</span>" + "".join(
        map(template.format, ["Ötters", "?"])
    )
    land_file(tmp_path / "pages", december(15), "one", 1, html.encode("utf-16"))
    input_dir = write_inputs(
        tmp_path / "in",
        lookup_responses=[
            (
                1,
                "Coast Cup_2025-12-20_Bay Otters_vs_Lake Herons",
                NOON,
                make_response_body(("7", "no")),
            )
        ],
        **make_alias_tables(teams=[("Ötters", "Bay Otters")]),
    )
    main(
        [
            "run",
            input_dir,
            store.root,
            "--page-folder",
            str(tmp_path / "pages"),
            "--repair",
            "--free-dates",
        ]
    )
    assert to_tuples(pending_batches(store), "run_date", "batch_links") == [
        (december(15), 1)
    ]
