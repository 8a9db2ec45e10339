"""Tests for the Arrow batch size limit on HTML sent to Python workers. All pages and responses are synthetic."""

from datetime import datetime

import pytest

from airledger.catalog import all_queries
from airledger.functions import markup
from airledger.session import ARROW_BATCH_BYTES_CONF, use_small_batches
from tests.support import (
    make_alias_tables,
    make_response_body,
    december,
    make_guide_html,
    settings,
    to_tuples,
    write_inputs,
)

QUERIES = all_queries()
NOON = datetime(2025, 12, 16, 12)


@pytest.fixture
def page_count(spark):
    return 40 * spark.sparkContext.defaultParallelism


@pytest.fixture
def bulky_pages(spark, page_count, tmp_path, monkeypatch):
    """Write input tables with 8 MB of pages per core and patch the parser to fail on batches over 3 MiB."""
    original_read_in_runs = markup.read_in_runs

    def read_with_size_check(read, pages, list_type):
        if pages.nbytes > 3 * 2**20:
            raise ValueError(f"A batch of {pages.nbytes} bytes")
        return original_read_in_runs(read, pages, list_type)

    monkeypatch.setattr(markup, "read_in_runs", read_with_size_check)
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    item = ("19:30", "Football", "Live", "Otters - Herons", "Cup")
    html = f"<!--{'x' * 200_000}-->" + make_guide_html(("20 December", item))
    return write_inputs(
        tmp_path / "in",
        guide_pages=[
            (page_id, december(16), "one", NOON, html) for page_id in range(page_count)
        ],
        lookup_responses=[
            (
                1,
                "Coast Cup_2025-12-20_Bay Otters_vs_Lake Herons",
                NOON,
                make_response_body(("7", "no")),
            )
        ],
        **make_alias_tables(),
    )


def test_link_handover_parses_pages_in_small_batches(spark, bulky_pages):
    links_df = QUERIES["hand_over_new_links"](spark, bulky_pages)
    assert to_tuples(links_df, "job", "fixture_id", "channel") == [
        ("daily_run", "7", "One")
    ]


def test_existing_session_batch_limit_is_preserved(spark):
    with settings(spark, {ARROW_BATCH_BYTES_CONF: "12345678"}):
        use_small_batches(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "12345678"


@pytest.mark.parametrize(
    "name", ["ingest_guide_pages", "extract_listing_items", "page_health_report"]
)
def test_every_page_is_read_in_small_batches(spark, bulky_pages, page_count, name):
    assert sorted(to_tuples(QUERIES[name](spark, bulky_pages), "page_id")) == [
        (page_id,) for page_id in range(page_count)
    ]


def test_layout_salvage_reads_pages_in_small_batches(spark, bulky_pages):
    assert QUERIES["salvage_changed_layouts"](spark, bulky_pages).isEmpty()
