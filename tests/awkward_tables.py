"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the garbled and malformed text.
"""

import csv
import io
import random
from datetime import datetime, time, timedelta
from html import escape
from itertools import product

from tests.support import make_response_body, december, make_guide_html

PATH_UNSAFE_GROUP = "_Hand/ball: 100% é+"
GROUPS = [
    "Football North",
    "Am. Football",
    "Rugby Union",
    "Rugby League",
    PATH_UNSAFE_GROUP,
    "007",
    "",
]
SPORTS = [
    *["Football", "Rugby Union"] * 2,
    "Am. Football",
    "Rugby League",
    f"{PATH_UNSAFE_GROUP} 007",
]
TEAMS = [
    "Otters",
    "Herons",
    "Kites",
    "Rooks & Co",
    "Old - Town",
    "Émus",
    'The "A", B',
    "NA",
    "",
    "Two\nLines",
]
TYPOS = [
    " Otters",
    "otters",
    "Oters",
    "Hreons",
    "Emus",
    "Kites\xa0",
    "Strangers",
    "Nomads",
]
TARGETS = [
    "A",
    "1A",
    "B",
    "Bay_Otters",
    "Ｚ wide",
    "😀 wide",
    "",
    " x  y",
    "Вороны",
    "Ã©mus",
    'q"u,o\\te',
    "a on b vs c",
    "~*",
]
COMPS = ["Cup", "League", "Cup: Final", "", "null"]
CHANNELS = ["one", "two", "three", "one-hd", "", "unlisted"]
DAYS = [december(day) for day in (14, 15, 16, 18, 19, 20)]
BAD_HEADINGS = [
    None,
    "",
    "TBA",
    "29 February",
    " 20 December",
    "20 December\n",
    "Dec 20,",
    "2 January",
    "MON, dec 21",
]
TIME_TEXTS = [
    "7:30PM",
    "19:30",
    "8:00pm",
    "8:29PM",
    "11:45PM",
    "12:15AM",
    "0:15",
    "12:00PM",
]
BAD_TIME_TEXTS = [None, "", "24:00", "0:30AM", "7:30 PM", "13:00PM", "7:60"]
BAD_BODIES = [
    *(
        None,
        "",
        "<html>",
        "null",
        "[]",
        "{}",
        '{"event":null}',
        '{"event":[]}',
        '{"event":"none"}',
    ),
    '{"event":[{"idEvent":',
    '{"event":[{"idEvent":"1"}]}',
    '{"event":[{"strPostponed":"yes"}]}',
    '{"event":[{"idEvent":1.5,"strPostponed":0}]}',
    '{"event":[{"idEvent":"2","strPostponed":"no"},null,{"idEvent":"3","strPostponed":"no"}]}',
]
CHANNEL_ALIASES = [
    *(
        ("one", "TV"),
        ("one-hd", "TV"),
        ("two", "TV1"),
        ("two", "Two"),
        ("three", ""),
        ("three", None),
    ),
    *(("", "Blank"), (None, "TV"), (None, None), ("unused", "Unused")),
]


class RandomTableGenerator(random.Random):
    """Random row generator with a method for each input table."""

    def mostly(self, default, edge_cases):
        return default if self.random() < 0.9 else self.choice(edge_cases)

    def moment(self, day, hours):
        """Return midnight on ``day`` plus a random offset from ``hours``, with up to a microsecond of jitter."""
        offset = timedelta(
            hours=self.choice(hours), microseconds=self.choice([0, 0, -1, 1])
        )
        return datetime.combine(day, time()) + offset

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 6)

    def listing_fields(self, day):
        home, away = (self.mostly(self.choice(TEAMS), TYPOS) for _ in range(2))
        teams = home + self.mostly(" - ", [" vs. ", " v "]) + away
        return (
            self.mostly(f"{day.day + self.randint(-3, 4)} December", BAD_HEADINGS),
            self.mostly(self.choice(TIME_TEXTS), BAD_TIME_TEXTS),
            self.mostly(self.choice(SPORTS), [None, "football", "Golf", ""]),
            self.mostly(
                teams, [None, "", "Day 1", "Strangers - Nomads", "Nomads - Far"]
            ),
            self.mostly(self.choice(COMPS), [None, "Friendly"]),
        )

    def raw_listings(self):
        rows = [
            (day, *self.listing_fields(day), "sporadic", self.moment(day, [3, 15]))
            for day in DAYS[::2]
        ]
        for _ in range(260):
            start_idx, channel = self.randrange(len(DAYS)), self.choice(CHANNELS)
            heading, time_text, *rest = self.listing_fields(DAYS[start_idx])
            for day in DAYS[start_idx : start_idx + self.randint(1, 4)]:
                if self.random() < 0.85 and (channel, day) != ("two", DAYS[-2]):
                    row = (
                        day,
                        self.mostly(heading, ["21 Dec"]),
                        self.mostly(time_text, TIME_TEXTS),
                        *rest,
                    )
                    extra_feeds = (
                        ["three-east", "three-west"]
                        if channel == "three"
                        else self.mostly([], [[channel]])
                    )
                    rows += [
                        (*row, feed, self.moment(day, [3, 3, 3, 6, 30, 66]))
                        for feed in [channel, *extra_feeds]
                    ]
        self.shuffle(rows)
        return [(3 * seq - 20, *row) for seq, row in enumerate(rows)]

    def guide_pages(self):
        pages = []
        for day in map(december, (20, 21, 22, 25)):
            for channel in self.choices(CHANNELS, k=9):
                html = make_guide_html(*(self.section(day) for _ in range(8)))
                html = self.choice([html] * 6 + [None, "", html[:300], "<HTML></HTML>"])
                scrape_dates = [day, *self.choice([[], [], [day], [december(22)]])]
                pages += [
                    (scrape_date, channel, self.moment(scrape_date, [2]), html)
                    for scrape_date in scrape_dates
                ]
        self.shuffle(pages)
        return [((page_id - 20) * 2**57, *page) for page_id, page in enumerate(pages)]

    def section(self, day):
        heading, time_text, sport, teams, comp = (
            escape(text or "") for text in self.listing_fields(day)
        )
        return heading, [
            time_text,
            sport,
            "Live",
            *self.mostly([teams, comp], [[f"{comp}:{teams}"]]),
        ]

    def comp_aliases(self):
        sources = product(GROUPS, [*COMPS, "Cup", None])
        rows = [
            (*source, self.mostly(self.choice(["C", "D"]), [None, "nan"]))
            for source in sources
        ]
        return [*rows, ("Football", "Cup", "C")]

    def team_aliases(self):
        sources = product(GROUPS, [*TEAMS, *TARGETS[:9], "Otters", None])
        return [
            (*source, self.mostly(self.choice(TARGETS), [None])) for source in sources
        ]

    def alias_edit(self, edit_id, aliases_by_kind):
        kind = self.choice(["channel", "comp", "team", "team", "team"])
        *grp, source, target = self.choice(aliases_by_kind[kind])
        return (
            edit_id,
            self.moment(self.choice(DAYS), [0, 9]),
            self.mostly(kind, ["venue"]),
            self.mostly(grp[0] if grp else None, [None, "Golf"]),
            self.mostly(self.choice(["add", "remove"]), ["Add"]),
            source,
            self.mostly(target, TARGETS),
        )

    def lookup_response(self, response_id):
        comp = self.choice(["C", "D", "nan"])
        home = self.choice(TARGETS)
        away = self.choice(TARGETS)
        key = f"{comp}_{december(self.randint(16, 24))}_{home}_vs_{away}"
        ids = [
            self.choice([str, int])(self.randint(1, 90))
            for _ in range(self.mostly(1, [3]))
        ]
        valid_body = make_response_body(
            *(
                (fixture_id, self.mostly("no", ["yes", "Yes", None]))
                for fixture_id in ids
            )
        )
        body = valid_body if self.random() < 0.75 else self.choice(BAD_BODIES)
        return response_id, key, self.moment(self.choice(DAYS), [3, 6, 6.25, 24]), body

    def broadcast_link(self):
        return str(self.randint(1, 99)), self.choice(["TV", "tv", "Two", "", None])

    def snapshot_files(self):
        files = [
            (f"north/x/logs/scraped_{label}_df.csv", "a,b\n")
            for label in ("2025_13_01", "copy")
        ]
        for desk, grp, day in product(
            ("north", "south"), GROUPS, map(december, (12, 13, 14, 17))
        ):
            header = self.mostly("date,time,sport,channel,comp,ht,at", [""])
            lines = [header, *(self.csv_line(day) for _ in range(self.mostly(9, [0])))]
            text = self.choice(["\n", "\r\n"]).join(lines)
            if self.random() < 0.85:
                files.append((f"{desk}/{grp}/logs/scraped_{day:%Y_%m_%d}_df.csv", text))
        return files

    def csv_line(self, day):
        air_date = self.mostly(
            str(day + timedelta(self.randint(0, 2))), ["2025-02-30", "2025-1-1", ""]
        )
        names = (
            self.mostly("TV", ["Gone"]),
            self.mostly("C", [""]),
            "A",
            self.choice(TARGETS),
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            [air_date, "7:30PM", "Football", *names]
        )
        line = buffer.getvalue()
        return self.mostly(
            line,
            [
                "",
                line[:20],
                f"{line},extra",
                f'{line[:-1]},"open',
                line.replace("Foot", 'Fo"ot'),
            ],
        )

    def audit_entry(self):
        body = f"{self.choice(TARGETS)} vs {self.choice(TARGETS)} on {self.choice(['TV', 'on TV', 'x vs y', ''])}"
        suffix = self.choice(
            ["added.", *(f"cannot be found. Error Code: {code} ***" for code in "TKJt")]
        )
        message = f"*** {body} {suffix}"
        timestamp = f"{december(self.randint(1, 4))} 06:00:00"
        return (
            self.choice(["added", "error"]),
            self.mostly(timestamp, [None, "2025-12-01 24:00:00", "2025-12-1 6:00:00"]),
            self.mostly(message, [None, f"{message}\n", "*** A on B added."]),
        )


def generate_edge_case_tables(seed=7):
    generator = RandomTableGenerator(seed)
    aliases = {
        "channel": CHANNEL_ALIASES,
        "comp": generator.comp_aliases(),
        "team": generator.team_aliases(),
    }
    tables_allowing_duplicates = {
        **{f"{kind}_aliases": rows for kind, rows in aliases.items()},
        "alias_edits": [
            generator.alias_edit(edit_id, aliases) for edit_id in range(120)
        ],
        "legacy_watchlist": [
            (comp,) for comp in ("Cup", "Cup", "League", "", "null", "Friendly")
        ],
        "lookup_responses": [
            generator.lookup_response(response_id) for response_id in range(-5, 4000)
        ],
        "broadcast_links": [generator.broadcast_link() for _ in range(200)],
        "audit_entries": [generator.audit_entry() for _ in range(200)],
    }
    return {
        "raw_listings": generator.raw_listings(),
        "guide_pages": generator.guide_pages(),
        "snapshot_files": generator.snapshot_files(),
        **{
            name: generator.with_repeats(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
    }
