import re
import time
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.functions.markup import read_items
from airledger.plans.ingest import (
    RAW_SNAPSHOTS,
    extract_listing_items,
    ingest_days,
    ingest_guide_pages,
    page_listings,
)
from airledger.reports.scrapes import page_health_report
from tests.page_tree import parse_html_items, compute_pending_listings
from tests.support import (
    SimulatedCrash,
    aliases,
    to_multiset,
    december,
    make_df,
    make_guide_html,
    read_table,
    stop_before,
    to_tuples,
)

FETCHED_AT = datetime(2025, 12, 23, 2)

PAGE = """
<script>var blank = '<div class="dateSeparator"><span>1 May</span></div><a>x</a>';</script>
<div class="dateSeparatorHint"><span>Times are local</span></div><p>Pick a day</p>
<section>
  <div class="wide dateSeparator"><img src="day.png"><p><span> 15 <em>January</em>&nbsp;</span></p>
    <span>all day</span></div>
  <a title="a > b"><div>6:25PM</div><div>Football</div><i>Live</i><b>Otters - Herons</b><br>
    <b>Coast Cup</b><b>HD</b></a>
  <a>19:00<!-- icon -->Football<script>seen(1<2)</script><i>Live</i><b>Coast Cup: Final: Kites vs. Rooks &amp; Co</a>
  <hr>
  <a><b>9:00PM</b><b>Football</b><b>1 < 2</b></a>
  <div class="advert">Advert</div>
  <a><b>10:00PM</b><b>Football</b><i>Live</i><b>Rooks - Kites</b><b>Coast Cup</b></a>
  <div class=dateSeparator>No span</div><a>1<br>2<br>3<br>cut off
"""

FRAGMENTS = [
    *(
        '<div class="dateSeparator">',
        "<h3 class='x dateSeparator'>",
        "<br class=dateSeparator>",
        "<span class>",
    ),
    *(
        "<div>",
        "</div>",
        "</h3>",
        "<span>",
        "</span>",
        "<a>",
        "</a>",
        "<br>",
        "<i/>",
        "<!--c-->",
        "<style>s</style>",
    ),
    *(
        "<A HREF=/x/>",
        "</A >",
        "<a title='<b>' CLASS = dateSeparator>",
        '<a title=" class=dateSeparator ">',
        "<?x?>",
    ),
    *("<SCRIPT a='>'>1<2</b></script >", "<!DOCTYPE html>", "<b x />", "<3"),
    *("text", " ", "&nbsp;", "&amp;", "< "),
]


def test_read_items_parses_malformed_page():
    assert list(read_items(PAGE)) == [
        (
            "15 January",
            ["6:25PM", "Football", "Live", "Otters - Herons", "Coast Cup", "HD"],
        ),
        (
            "15 January",
            ["19:00", "Football", "Live", "Coast Cup: Final: Kites vs. Rooks & Co"],
        ),
        ("15 January", []),
        ("15 January", ["9:00PM", "Football", "1 < 2"]),
        (None, ["1", "2", "3", "cut off"]),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_read_items_matches_tree_parser_on_arbitrary_markup(html):
    assert [
        (heading, tuple(tokens)) for heading, tokens in read_items(html)
    ] == parse_html_items(html)


@pytest.mark.parametrize(
    "markup",
    ['<b title="a > b">', "</a>", "<!-- <b>x</b> -->", "<!-->", "<script>1<2</script>"],
)
def test_truncated_markup_is_not_parsed_as_text(markup):
    for length in range(3, len(markup) + 1):
        assert list(
            read_items(f"<hr class=dateSeparator><a>text{markup[:length]}")
        ) == [(None, ["text"])]


def test_page_listings_converts_tokens_to_listings(spark):
    pages_df = make_df(
        spark,
        "channel string, html string",
        [("one", PAGE), ("unlisted", PAGE), ("one", None)],
    )
    listings_df = page_listings(
        pages_df, aliases(spark, channels=[("one", "One HD")]).channels
    )
    assert sorted(
        to_tuples(listings_df, "item_no", "date_text", "time_text", "teams", "comp")
    ) == [
        (0, "15 January", "6:25PM", "Otters - Herons", "Coast Cup"),
        (1, "15 January", "19:00", " Kites vs. Rooks & Co", "Coast Cup"),
        (4, None, "1", "cut off", "cut off"),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_extraction_and_ingestion_match_tree_parser(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    pages = read_table(input_dir, "guide_pages")
    expected = Counter(
        (page[0], item_no, *item)
        for page in pages
        for item_no, item in enumerate(parse_html_items(page[-1]))
    )
    assert to_multiset(extract_listing_items(spark, input_dir)) == expected
    assert to_multiset(ingest_guide_pages(spark, input_dir)) == Counter(
        compute_pending_listings(input_dir)
    )


def test_ingest_days_is_idempotent_and_atomic(spark, store, monkeypatch):
    html = make_guide_html(
        ("24 December", ["19:30", "Football", "Live", "A - B", "Cup"])
    )
    pages_df = make_df(
        spark,
        "guide_pages",
        [
            (1, december(23), "one", FETCHED_AT, html),
            (2, december(24), "one", FETCHED_AT, None),
        ],
    )
    days = [december(23), december(24)]
    channels_df = aliases(spark).channels

    with stop_before(monkeypatch, "/index/"), pytest.raises(SimulatedCrash):
        ingest_days(store, pages_df, channels_df, days)
    assert store[RAW_SNAPSHOTS].missing(days) == days

    for _ in range(2):
        ingest_days(store, pages_df, channels_df, days)
    assert {
        day: partition.version
        for day, partition in store[RAW_SNAPSHOTS].partitions().items()
    } == dict.fromkeys(days, 1)
    assert to_tuples(store[RAW_SNAPSHOTS].read(), "page_id", "item_no") == [(1, 0)]


def test_page_health_report_matches_brute_force(spark, awkward_dir):
    pages = read_table(awkward_dir, "guide_pages")
    expected = Counter()
    for page_id, day, channel, _, html in pages:
        items = parse_html_items(html)
        headings = [heading for heading, tokens in items if len(tokens) >= 4]
        identical_pages = [
            other for other in pages if (other[2], other[4]) == (channel, html)
        ]
        checks = {
            "no_html": not html,
            "truncated": "</html>" not in (html or "").lower(),
            "no_listings": not headings,
            "stale": any(other[1] < day for other in identical_pages),
            "duplicate": any(
                other[1] == day and other[0] < page_id for other in identical_pages
            ),
            "ok": True,
        }
        health = next(name for name, applies in checks.items() if applies)
        expected[
            page_id,
            day,
            channel,
            len(items),
            len(headings),
            headings.count(None),
            health,
        ] += 1
    assert {row[-1] for row in expected} == checks.keys()
    assert to_multiset(page_health_report(spark, awkward_dir)) == expected


def test_large_page_with_unbalanced_tags_parses_in_linear_time():
    # Synthetic page, intentionally malformed.
    page = make_guide_html(("15 January", ["first"])).replace(
        "</body>", "<i>" * 60_000 + "</u>" * 60_000 + "last"
    )
    start_time = time.process_time()
    assert list(read_items(page)) == [
        ("15 January", ["first"]),
        ("15 January", ["last"]),
    ]
    assert time.process_time() - start_time < 5


SEPARATOR = "class=dateSeparator><span>15 January</span>"

# Braces mark end tags that are optional in the HTML standard.
OPTIONAL_END_TAG_CASES = [
    f"<ul><li {SEPARATOR}"
    + "{</li>}<li>a<ol><li>b{</li>}<li>c{</li>}</ol>d{</li>}<li><div><p>e{</p>}</div></ul>",
    f"<div><p {SEPARATOR}"
    + "{</p>}<p>a<button><p>b</p></button><b>c</b>d{</p>}<h2>e</h2></div>",
    f"<p {SEPARATOR}"
    + "{</p>}<p>a<br>b<i>c</i>d{</p>}<p>e{</p>}<div>advert</div><p>no item",
    f"<dl><dt {SEPARATOR}"
    + "{</dt>}<dd>a<dl><dt>b{</dt>}<dd>c{</dd>}</dl>d{</dd>}<dt><p>e{</p>}{</dt>}</dl>",
    f"<table><tbody><tr {SEPARATOR}"
    + "{</tr>}<tr><th>a{</th>}<td><table><tr><td>b{</td></tr>}<tr><td>c</table>d{</td></tr>}"
    + "<tr><td><p>e{</p></td></tr></tbody>}<tfoot><tr><td>no item</table>",
    f"<select><option {SEPARATOR}"
    + "{</option>}<option>a<br>b<br>c<br>d{</option>}<optgroup><option>e</select>",
]
ITEMS = [("15 January", ["a", "b", "c", "d"]), ("15 January", ["e"])]


@pytest.mark.parametrize("page", OPTIONAL_END_TAG_CASES)
def test_repair_infers_omitted_optional_end_tags(page):
    closed_html = re.sub("[{}]", "", page)
    unclosed_html = re.sub("{.*?}", "", page)
    assert (
        list(read_items(closed_html))
        == list(read_items(closed_html, repair=True))
        == ITEMS
    )
    assert (
        list(read_items(unclosed_html, repair=True))
        == ITEMS
        != list(read_items(unclosed_html))
    )


def test_extra_end_tag_in_nested_list_or_table_does_not_close_parent_item():
    for nested in (
        "<ul><li>b<li>c</li></li></ul>",
        "<table><tr><td>b</li><td>c</td></td></tr></tr></table>",
    ):
        assert (
            list(
                read_items(
                    f"<ul><li {SEPARATOR}<li>a{nested}d<li><b>e</ul>", repair=True
                )
            )
            == ITEMS
        )


def test_repair_of_large_deeply_nested_page_takes_linear_time():
    page = (
        f"<ul><li {SEPARATOR}<li><ul>"
        + "<i>" * 40_000
        + "<dd>x</li>" * 40_000
        + "</ul>"
        + "<li>y" * 40_000
    )
    start_time = time.process_time()
    assert [len(tokens) for _, tokens in read_items(page, repair=True)] == [40_000] + [
        1
    ] * 40_000
    assert time.process_time() - start_time < 5
