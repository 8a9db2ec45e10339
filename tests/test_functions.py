"""Table-driven tests for the column expressions."""

from datetime import date, datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airledger.functions.dates import (
    air_time,
    nearest_date,
    snapshot_label,
    whole_minutes,
)
from airledger.functions.keys import SEARCH_URL, lookup_key, search_url
from airledger.functions.messages import message_fields, parse_stamp
from airledger.functions.names import accepts_sport, fold_name, sides, split_comp_prefix
from airledger.plans.resolve import with_air_times
from airledger.reports.dates import parse_mixed_format_dates
from tests.support import december, make_df, settings, to_tuples


def evaluate_cases(spark, schema, cases, expression):
    """Evaluate the expression for each input in ``cases`` and return an input-to-result mapping."""
    df = make_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    columns = expression(*(F.col(name) for name in df.columns))
    if isinstance(columns, dict | tuple):
        return dict(
            zip(
                cases,
                to_tuples(
                    df, *(columns.values() if isinstance(columns, dict) else columns)
                ),
            )
        )
    return {case: value for case, (value,) in zip(cases, to_tuples(df, columns))}


def test_air_time(spark):
    cases = {
        ("15 December", "7:30PM"): datetime(2025, 12, 15, 19, 30),
        ("Mon, 5 dec", "07:30am"): datetime(2025, 12, 5, 7, 30),
        ("SATURDAY MAY 01", "19:30"): datetime(2025, 5, 1, 19, 30),
        ("Sunday, Mar 2", "12:00AM"): datetime(2025, 3, 2),
        ("2 January", "12:59PM"): datetime(2025, 1, 2, 12, 59),
        ("2 January", "0:05"): datetime(2025, 1, 2, 0, 5),
        **{
            (heading, "19:30"): None
            for heading in (
                None,
                "",
                "29 February",
                "0 May",
                "1 Sept",
                "1  May",
                "1 May\n",
                "١ May",
            )
        },
        **{
            ("1 May", time_text): None
            for time_text in (
                None,
                "24:00",
                "0:30AM",
                "13:00PM",
                "7:5",
                "7:30 PM",
                " 7:30",
                "7:30\n",
            )
        },
    }
    assert (
        evaluate_cases(spark, "heading string, clock string", cases, air_time) == cases
    )


def test_air_time_uses_given_year_and_ignores_session_time_zone(spark):
    cases = {
        ("29 February", "1:00"): datetime(2024, 2, 29, 1),
        ("10 March", "2:30"): datetime(2024, 3, 10, 2, 30),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate_cases(
                spark,
                "heading string, clock string",
                cases,
                lambda *cols: air_time(*cols, 2024),
            )
            == cases
        )


def test_strict_air_times_raise_on_invalid_text_but_allow_nulls(spark):
    schema = "date_text string, time_text string"
    assert to_tuples(
        with_air_times(make_df(spark, schema, [(None, "TBC")]), strict=True), "status"
    ) == [("missing",)]
    with pytest.raises(PySparkException, match="TBA"):
        with_air_times(
            make_df(spark, schema, [("TBA", "19:30")]), strict=True
        ).collect()


def test_nearest_date(spark):
    cases = {
        (1, 2, december(30)): date(2026, 1, 2),
        (12, 30, date(2026, 1, 2)): december(30),
        (1, 1, date(2024, 7, 2)): date(2025, 1, 1),
        (2, 29, date(2025, 3, 1)): date(2024, 2, 29),
        (2, 30, december(1)): None,
    }
    assert (
        evaluate_cases(spark, "month int, day int, anchor date", cases, nearest_date)
        == cases
    )


def test_whole_minutes_round_down(spark):
    cases = {
        (datetime(2025, 1, 1, 0, 0, 0, 1), datetime(2025, 1, 2)): 1439,
        (datetime(2025, 1, 1), datetime(2025, 1, 1)): 0,
    }
    assert (
        evaluate_cases(spark, "a timestamp_ntz, b timestamp_ntz", cases, whole_minutes)
        == cases
    )


def test_snapshot_labels_are_zero_padded(spark):
    cases = {date(2026, 1, 1): "2026_01_01", december(31): "2025_12_31"}
    assert evaluate_cases(spark, "day date", cases, snapshot_label) == cases


def test_sides_splits_home_and_away_teams(spark):
    cases = {
        "A - B": ("A", "B"),
        "A vs. B vs. C": ("A", "B - C"),
        " A -  B": (" A", " B"),
        " - ": ("", ""),
        "A v B": ("A v B", None),
        "A vs B": ("A vs B", None),
        "A-B": ("A-B", None),
        None: (None, None),
    }
    assert evaluate_cases(spark, "teams string", cases, sides) == cases


def test_split_comp_prefix_preserves_whitespace_unless_trimmed(spark):
    cases = {
        "Cup: Final: A - B": ("Cup", " A - B"),
        "A - B": ("A - B", "A - B"),
        ":": ("", ""),
    }
    assert evaluate_cases(spark, "title string", cases, split_comp_prefix) == cases
    assert evaluate_cases(
        spark, "title string", ["Cup: A"], lambda title: split_comp_prefix(title, True)
    ) == {"Cup: A": ("Cup", "A")}


def test_accepts_sport(spark):
    cases = {
        ("Football North", "Am. Football"): True,
        ("Am. Football", "Football"): True,
        ("Volleyball", "Beach Volleyball"): True,
        ("Volleyball", "volleyball"): False,
        ("Rugby.Union", "Rugby Union"): False,
        ("Golf", None): None,
    }
    assert (
        evaluate_cases(spark, "grp string, sport string", cases, accepts_sport) == cases
    )


def test_fold_name(spark):
    cases = {
        "  Émus\xa0\tFC ": "emus fc",
        "ＳＣ ﬁords": "sc fiords",
        "Øst": "øst",
        "ЙОД": "иод",
        None: None,
    }
    assert evaluate_cases(spark, "name string", cases, fold_name) == cases


def test_lookup_keys_and_search_urls(spark):
    cases = {
        ("Cup", december(5), "A & B", " é~*"): "Cup_2025-12-05_A & B_vs_ é~*",
        (None, december(5), "", "B"): "nan_2025-12-05__vs_B",
    }
    assert (
        evaluate_cases(
            spark, "comp string, day date, home string, away string", cases, lookup_key
        )
        == cases
    )
    urls = evaluate_cases(spark, "key string", list(cases.values()), search_url)
    assert SEARCH_URL + "Cup_2025-12-05_A+%26+B_vs_+%C3%A9%7E*" in urls.values()
    assert all(
        unquote_plus(url.removeprefix(SEARCH_URL)) == key for key, url in urls.items()
    )


def test_audit_messages_split_at_first_vs_and_last_on(spark):
    cases = {
        "*** A vs B vs C on Sea on TV added.": ("A", "B vs C on Sea", "TV", None),
        "*** A\n vs B on  cannot be found. Error Code: K ***": ("A\n", "B", "", "K"),
    }
    assert evaluate_cases(spark, "message string", cases, message_fields) == cases


def test_parse_stamp_requires_exact_timestamp_format(spark):
    cases = {
        "2025-12-01 06:00:00": datetime(2025, 12, 1, 6),
        "2025-12-01T06:00:00": None,
        "2025-12-01 06:00:60": None,
    }
    assert evaluate_cases(spark, "stamp string", cases, parse_stamp) == cases


def parse_free_form_dates(spark, date_time_pairs, *columns):
    df = make_df(
        spark,
        "snapshot_date date, date_text string, time_text string",
        [(december(10), *pair) for pair in date_time_pairs],
    )
    return {
        text: tuple(rest)
        for text, *rest in to_tuples(parse_mixed_format_dates(df), *columns)
    }


def test_free_form_dates(spark):
    cases = {
        "Tues. the 16th of Dec": ("day_month", december(16)),
        " 2\xa0JANUARY ": ("day_month", date(2026, 1, 2)),
        "Sept. 3, 2024": ("month_day", date(2024, 9, 3)),
        "2026-01-05": ("year_first", date(2026, 1, 5)),
        "11.12.": ("dotted", december(11)),
        "1.2.26": ("dotted", date(2026, 2, 1)),
        "12/11": ("numeric", december(11)),
        "11/12": ("numeric", december(11)),
        "25/12/2025": ("numeric", december(25)),
        "Tomorrow": ("relative", december(11)),
        "Wed": ("weekday", december(10)),
        "Tuesday": ("weekday", december(16)),
        "31 February": ("day_month", None),
        "29 February": ("day_month", None),
        "Later this week": (None, None),
    }
    assert (
        parse_free_form_dates(
            spark,
            [(text, "19:30") for text in cases],
            "date_text",
            "date_form",
            "air_date",
        )
        == cases
    )


def test_free_form_times(spark):
    times = {
        "7 pm": (19, 0),
        "12.05 a.m.": (0, 5),
        "19h30": (19, 30),
        "20h": (20, 0),
        "08:15:59": (8, 15),
        "Noon": (12, 0),
    }
    cases = {
        text: ("ok", datetime(2025, 12, 10, *hour_minute))
        for text, hour_minute in times.items()
    }
    cases |= dict.fromkeys(["25:10", "TBC", "7", None], ("date_only", None))
    assert (
        parse_free_form_dates(
            spark, [("Today", text) for text in cases], "time_text", "status", "air_at"
        )
        == cases
    )
