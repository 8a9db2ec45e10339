"""Tests for reports that have no exact plain SQL equivalent."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import product

import pytest

from airledger.plain_sql import load_plain_sql
from airledger.reports.dates import (
    LEAD_QUANTILES,
    approx_lead_time_quantiles,
    parse_free_form_dates,
)
from airledger.reports.resolution import lenient_name_recovery
from airledger.reports.schedule import competition_channel_cover
from airledger.reports.sketches import (
    DAILY_SUMMARIES,
    approx_window_broadcasts,
    estimate_range_counts,
    write_daily_summaries,
)
from tests.brute_force import compute_greedy_cover
from tests.support import to_multiset, december, connect_duckdb, read_table, to_tuples


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(folder, statement):
    """Run SQL in DuckDB, expanding each ``{name}`` placeholder into that plain SQL statement as a subquery."""
    return (
        connect_duckdb(folder)
        .sql(
            re.sub(
                r"\{(\w+)}", lambda match: f"({load_plain_sql(match[1])})", statement
            )
        )
        .fetchall()
    )


def test_lenient_recovery_matches_normalized_names(spark, folder):
    def normalize_name(name):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFKD", name)
            if unicodedata.category(c) != "Mn"
        )
        return re.sub(r"\s+", " ", unaccented.lower(), flags=re.ASCII).strip(" ")

    targets = defaultdict(set)
    for grp, source, target in read_table(folder, "team_aliases"):
        if None not in (source, target):
            targets[grp, normalize_name(source)].add(target)
    rejected_rows = select(
        folder,
        "SELECT grp, seq, snapshot_date, home_name, away_name FROM {route_listings}"
        " JOIN {rejected_listings} USING (grp, seq, snapshot_date) WHERE reason IN ('unknown_home', 'unknown_away')",
    )
    expected = Counter(
        (*row, *pair)
        for row in rejected_rows
        for pair in product(
            *(targets[row[0], normalize_name(team)] for team in row[3:])
        )
    )
    assert to_multiset(lenient_name_recovery(spark, folder)) == expected != Counter()


def test_channel_cover_matches_greedy_set_cover(spark, folder):
    rows = select(
        folder,
        "SELECT grp, comp, channel, air_date, home, away FROM {resolve_snapshots} WHERE comp IS NOT NULL",
    )
    expected_cover = compute_greedy_cover((row[:2], row[2], row[3:]) for row in rows)
    assert to_multiset(competition_channel_cover(spark, folder)) == Counter(
        (*group_key, *rest) for group_key, *rest in expected_cover
    )


def test_window_estimates_approximate_exact_counts(spark, folder):
    exact_rows = select(
        folder,
        """
        SELECT run_date, grp, count(*), count(DISTINCT (air_date, channel, comp, home, away)),
            count(DISTINCT (air_date, comp, home, away)), count(DISTINCT channel)
        FROM {resolve_snapshots}
        JOIN (SELECT DISTINCT snapshot_date AS run_date FROM raw_listings) ON run_date - snapshot_date BETWEEN 0 AND 2
        GROUP BY ALL
        """,
    )
    for estimated, exact in zip(
        sorted(to_tuples(approx_window_broadcasts(spark, folder))),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_estimates_large_cardinalities_from_compact_sketches(spark, store):
    snapshots_df = spark.range(300_000).selectExpr(
        "'Golf' AS grp",
        "DATE'2025-12-01' + int(id / 100000) AS snapshot_date",
        "DATE'2025-12-20' AS air_date",
        "string(id % 3) AS channel",
        "string(NULL) AS comp",
        "string(id % 50000) AS home",
        "'B' AS away",
    )
    write_daily_summaries(
        store, snapshots_df, [(december(day), "Golf") for day in (1, 2, 3)]
    )
    ((_, *counts),) = to_tuples(estimate_range_counts(store, december(2), december(3)))
    assert counts == pytest.approx([200_000, 150_000, 50_000, 3], rel=0.05)
    assert (
        max(
            len(sketch)
            for (sketch,) in to_tuples(store[DAILY_SUMMARIES].read(), "broadcasts")
        )
        < 17_000
    )


def test_lead_time_quantiles_are_within_rank_tolerance(spark, folder):
    lead_times = dict(
        select(
            folder,
            """
            SELECT sport, list(lead) FROM (
                SELECT sport, date_sub('minute', min(landed_at), air_at) AS lead
                FROM raw_listings JOIN {parse_air_times} USING (seq) WHERE sport IS NOT NULL
                GROUP BY sport, channel, comp, teams, air_at HAVING min(landed_at) <= air_at
            ) GROUP BY sport
            """,
        )
    )
    rows = to_tuples(approx_lead_time_quantiles(spark, folder))
    assert sorted((row[0], row[1], row[-1]) for row in rows) == sorted(
        (sport, len(values), max(values)) for sport, values in lead_times.items()
    )
    for sport, airing_count, *estimates, _ in rows:
        for quantile, estimate in zip(LEAD_QUANTILES.values(), estimates):
            assert estimate in lead_times[sport]
            assert (
                sum(lead_time < estimate for lead_time in lead_times[sport])
                <= (quantile + 0.01) * airing_count
            )
            assert (
                sum(lead_time <= estimate for lead_time in lead_times[sport])
                >= (quantile - 0.01) * airing_count
            )


def test_free_form_parsing_is_superset_of_strict_parsing(spark, folder):
    strict = dict(select(folder, "SELECT seq, air_at FROM {parse_air_times}"))
    lenient = dict(to_tuples(parse_free_form_dates(spark, folder), "seq", "air_at"))
    assert lenient.keys() == strict.keys()
    assert all(
        lenient[seq].replace(year=2025) == air_at
        for seq, air_at in strict.items()
        if air_at
    )
    assert sum(map(bool, lenient.values())) > sum(map(bool, strict.values()))
