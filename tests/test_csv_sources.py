import csv
import random

import pytest
from pyspark.errors import SparkRuntimeException

from airledger.errors import MissingSnapshotError, WriteConflictError
from airledger.plans.late_pages import reingest_late_pages
from airledger.plans.resolve import SNAPSHOTS, export_snapshots, store_snapshots
from airledger.schemas import CANONICAL_COLUMNS
from airledger.sources import csv_files
from airledger.sources.alias_folders import (
    read_alias_folders,
    report_groups_without_teams,
    write_alias_folders,
)
from airledger.sources.archive import (
    ARCHIVED_ROWS,
    DAMAGED_LINES,
    IGNORED_FILES,
    filter_snapshot_files,
    parse_archived_broadcasts,
    import_archive,
    parse_lines,
    read_archive_folder,
)
from airledger.sources.csv_records import read_csv_by_position, read_lines
from airledger.sources.files import FileSystem
from airledger.sources.inputs import InputTables
from airledger.sources.snapshot_csv import (
    RAW_FIELDS,
    read_raw_csv,
    read_resolved_csv,
    write_raw_csv,
)
from tests.support import (
    NORTH,
    SimulatedCrash,
    aliases,
    to_multiset,
    december,
    make_df,
    make_listing,
    disable_partition_coalescing,
    settings,
    make_snapshot_row,
    stop_before,
    to_tuples,
)

HEADER = "date,time,sport,channel,comp,ht,at"


def generate_csv_edge_cases(count):
    """Generate synthetic strings from characters that CSV readers and writers often mishandle."""
    rng = random.Random(1)
    tokens = [
        *" ,\"\\\n\r\t#'\x00\x01\x1a\x85\u2028\ufeffaé😀",
        "\r\n",
        '""',
        "NA",
        "null",
    ]
    return [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(count)),
        "long " * 20_000,
    ]


def read_csv_column(path, column):
    return [row[column] for row in csv.DictReader(path.read_text().splitlines())]


def read_csv_records(path):
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


@pytest.fixture
def part_counts(monkeypatch):
    """Record the part count of each output file staged as multiple part files."""
    counts, splice = [], FileSystem.splice
    monkeypatch.setattr(
        FileSystem,
        "splice",
        lambda fs, parts: counts.append(len(parts)) or splice(fs, parts),
    )
    return counts


@pytest.mark.parametrize("can_splice", [False, True])
def test_raw_csv_round_trip_preserves_text_and_order_across_part_files(
    spark, tmp_path, monkeypatch, part_counts, can_splice
):
    monkeypatch.setattr(csv_files, "_RECORDS_PER_PART", 200)
    if can_splice:
        # The raw local file system (no checksums) supports concat, as HDFS does.
        locate = FileSystem.locate
        raw_fs = locate(FileSystem(spark), str(tmp_path))[0].getRawFileSystem()
        monkeypatch.setattr(
            FileSystem, "locate", lambda fs, path: (raw_fs, locate(fs, path)[1])
        )
        monkeypatch.setattr(csv_files, "_LINES", "(never copied)")
    texts = generate_csv_edge_cases(4000)
    rows = [
        (seq * 7 % len(texts) * 10_000 + seq, december(15 + seq % 2), *[text] * 6, None)
        for seq, text in enumerate(texts)
    ]
    rows.append(
        (-1, december(15), "date", "time", "sport", "teams", "comp", "channel", None)
    )
    with disable_partition_coalescing(spark):
        write_raw_csv(make_df(spark, "raw_listings", rows), str(tmp_path))
    assert len(part_counts) == 2 and min(part_counts) > 10

    expected = [
        (day, row_no, *(text or None for text in row[2:8]))
        for day in (december(15), december(16))
        for row_no, row in enumerate(sorted(row for row in rows if row[1] == day))
    ]
    for day in (15, 16):
        records = [
            [text or "" for text in row[2:]]
            for row in expected
            if row[0] == december(day)
        ]
        assert read_csv_records(tmp_path / f"scraped_2025_12_{day}.csv") == [
            list(RAW_FIELDS),
            *records,
        ]
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "128m" if can_splice else "3001"}
    ):
        assert (
            can_splice or read_lines(spark, [str(tmp_path)]).rdd.getNumPartitions() > 50
        )
        assert sorted(to_tuples(read_raw_csv(spark, str(tmp_path)))) == expected


def test_parallel_reingest_writes_one_ordered_file_per_snapshot(
    spark, awkward_dir, tmp_path, part_counts
):
    def reingest_and_read(output_dir):
        reingest_late_pages(spark, awkward_dir, str(output_dir))
        current_paths = (
            path
            for path in output_dir.glob("**/scraped_*")
            if "_replaced" not in path.parts
        )
        return {
            path.relative_to(output_dir): read_csv_records(path)
            for path in current_paths
        }

    single_task_output = reingest_and_read(tmp_path / "one")
    assert not part_counts
    with disable_partition_coalescing(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "23"}
    ):
        assert reingest_and_read(tmp_path / "many") == single_task_output
    assert len(part_counts) > 10
    for header, *records in single_task_output.values():
        assert header in (list(RAW_FIELDS), HEADER.split(",")) and header not in records


def test_reader_accepts_crlf_and_blank_lines_but_rejects_unescaped_quote(
    spark, tmp_path
):
    path = tmp_path / "a.csv"
    path.write_bytes('\ufeffa,b\r\n\r\n1,"x\r\n\r\ny"\r\n\n2\r\n3,4,5'.encode())
    rows = to_tuples(
        read_csv_by_position(spark, [str(path)], "ab", header="ab"), "row_no", "a", "b"
    )
    assert sorted(rows) == [(0, "1", "x\r\n\r\ny"), (1, "2", None), (2, "3", "4")]
    path.write_text('a,b\n1,5" tall\n2,short\n')
    with pytest.raises(SparkRuntimeException, match="isn't quoted"):
        read_csv_by_position(spark, [str(path)], "ab").collect()


def test_write_raw_csv_overwrites_only_requested_dates(spark, tmp_path):
    root = str(tmp_path)
    write_raw_csv(
        make_df(
            spark, "raw_listings", [make_listing(seq, day=14 + seq) for seq in range(3)]
        ),
        root,
    )
    write_raw_csv(
        make_df(spark, "raw_listings", [make_listing(9, channel="two")]),
        root,
        [december(15), december(16)],
    )
    assert sorted(to_tuples(read_raw_csv(spark, root), "snapshot_date", "channel")) == [
        (december(14), "one"),
        (december(15), "two"),
    ]
    assert read_csv_column(tmp_path / "scraped_2025_12_15.csv", "channel") == ["two"]
    assert read_raw_csv(spark, root, [december(16)]).isEmpty()
    with pytest.raises(MissingSnapshotError, match="2025-12-17"):
        read_raw_csv(spark, root, [december(17)])


def test_header_mismatch_fails_unless_reading_by_position(spark, tmp_path):
    path = tmp_path / "scraped_2025_12_15.csv"
    path.write_text("time,date,sport,teams,comp,channel\n1,2,3,4,5,6\n")
    with pytest.raises(SparkRuntimeException, match="header"):
        read_raw_csv(spark, str(tmp_path))
    assert to_tuples(read_csv_by_position(spark, [str(path)], "abcdef"), "a") == [
        ("1",)
    ]
    assert to_tuples(
        read_csv_by_position(spark, [str(path)], "abcdef", keep_header=True), "a"
    ) == [("time",), ("1",)]


def test_missing_resolved_file_is_skipped_unless_strict(spark, tmp_path):
    (tmp_path / NORTH / "logs").mkdir(parents=True)
    (tmp_path / NORTH / "logs/scraped_2025_12_15_df.csv").write_text(
        f"{HEADER}\n2025-12-20,t,s,c,,h,a\n"
    )
    partitions = [(december(14), NORTH), (december(15), NORTH)]
    rows = to_tuples(read_resolved_csv(spark, str(tmp_path), partitions))
    assert rows == [
        (NORTH, december(15), 0, december(20), "t", "s", "c", None, "h", "a")
    ]
    with pytest.raises(MissingSnapshotError, match="2025_12_14"):
        read_resolved_csv(spark, str(tmp_path), partitions, strict=True)


def test_alias_folder_round_trip_preserves_special_characters(spark, tmp_path):
    texts = generate_csv_edge_cases(500)
    alias_tables = aliases(
        spark,
        grp="Am. Football [A+B] 50%",
        teams=[(None, None), *zip(texts, reversed(texts))],
    )
    write_alias_folders(alias_tables, str(tmp_path))
    expected_df = alias_tables.rows().replace("", None)
    assert to_multiset(read_alias_folders(spark, str(tmp_path)).rows()) == to_multiset(
        expected_df
    )


def test_alias_folders_support_manual_edits_and_are_not_overwritten(spark, tmp_path):
    write_alias_folders(aliases(spark), str(tmp_path))
    (tmp_path / NORTH / "teams.csv").write_bytes(
        "\ufeffsource_name,target_name\r\nKites,Red Kites\r\nRooks,\r\n".encode()
    )
    (tmp_path / NORTH / "comps2.csv").write_text("unrelated\n")
    (tmp_path / "100% Golf").mkdir()
    (tmp_path / "100% Golf" / "comps.csv").write_text(
        "source_name,target_name\nOpen,The Open\n"
    )
    with pytest.raises(WriteConflictError):
        write_alias_folders(aliases(spark), str(tmp_path))

    loaded_aliases = read_alias_folders(spark, str(tmp_path))
    assert to_tuples(loaded_aliases.teams) == [
        (NORTH, "Kites", "Red Kites"),
        (NORTH, "Rooks", None),
    ]
    assert report_groups_without_teams(loaded_aliases) == ["100% Golf"]


def test_parses_valid_archive_lines_and_flags_malformed_ones(spark):
    # Synthetic lines, most of them deliberately malformed.
    cases = {
        '2025-12-01,,s, c ,"x,""y""",5" tall,""': (
            "ok",
            " c ",
            'x,"y"',
            '5" tall',
            None,
        ),
        f'"2025-12-01",t,s,c,x,h,"{"long, " * 20_000}"': (
            "ok",
            "c",
            "x",
            "h",
            "long, " * 20_000,
        ),
        '2025-12-01,t,s,c,x,h,"never closed': ("bad_fields", None, None, None, None),
        '2025-12-01,t,s,c,x,h,"almost""': ("bad_fields", None, None, None, None),
        "2025-12-01,t,s,c,x,h": ("bad_fields", None, None, None, None),
        "2025-12-01,t,s,c,x,h,a,": ("bad_fields", None, None, None, None),
        "2025-02-30,t,s,c,x,h,a": ("bad_date", None, None, None, None),
        HEADER: ("bad_date", None, None, None, None),
    }
    df = make_df(
        spark,
        "snapshot_files",
        [("d/g/logs/scraped_2025_12_01_df.csv", "\r\n".join([HEADER, "", *cases]))],
    )
    lines = to_tuples(
        parse_lines(filter_snapshot_files(df)),
        "line_no",
        "status",
        "channel",
        "comp",
        "home",
        "away",
    )
    assert lines == [
        (line_no, *expected) for line_no, expected in enumerate(cases.values(), start=3)
    ]


def test_archive_reimport_adds_only_new_files(spark, store, monkeypatch):
    valid_csv = f"{HEADER}\n2025-12-02,t,s,c,x,h,a\n"
    initial_files = [
        ("north/Golf/logs/scraped_2025_12_01_df.csv", f"{valid_csv}cut\n"),
        ("north/Golf/logs/scraped_2025_12_02_df.csv", HEADER),
        ("north/Golf/logs/scraped_2025_12_03_df (copy).csv", valid_csv),
    ]
    all_files_df = make_df(
        spark,
        "snapshot_files",
        [*initial_files, ("south/Golf/logs/scraped_2025_12_01_df.csv", valid_csv)],
    )
    import_archive(store, make_df(spark, "snapshot_files", initial_files))
    with stop_before(monkeypatch, "/imported_files/"), pytest.raises(SimulatedCrash):
        import_archive(store, all_files_df)
    for _ in range(2):
        import_archive(store, all_files_df)

    assert sorted(
        path[:5] for (path,) in to_tuples(store[ARCHIVED_ROWS].read(), "file_path")
    ) == ["north", "south"]
    assert to_tuples(store[DAMAGED_LINES].read(), "line_no", "line") == [(3, "cut")]
    assert set(store[ARCHIVED_ROWS].partitions()) == {
        (december(1), "Golf"),
        (december(2), "Golf"),
    }
    assert to_tuples(store[IGNORED_FILES].read()) == [(initial_files[2][0],)]


def test_exported_snapshots_round_trip_through_archive_reader(
    spark, store, small_dir, tmp_path
):
    inputs = InputTables(spark, small_dir)
    store_snapshots(store, inputs.listings(), inputs.aliases())
    with disable_partition_coalescing(spark):
        export_snapshots(store, f"{tmp_path}/archive/desk")
    columns = ("grp", "snapshot_date", *CANONICAL_COLUMNS)
    archived_df = parse_archived_broadcasts(
        read_archive_folder(spark, f"{tmp_path}/archive")
    )
    assert to_multiset(archived_df, *columns) == to_multiset(
        store[SNAPSHOTS].read(), *columns
    )


def test_reexport_overwrites_only_requested_partitions(spark, store, tmp_path):
    partitions = [(december(15), NORTH), (december(16), NORTH), (december(16), "Golf")]
    for home, export_partitions in (("old", partitions), ("new", partitions[1:2])):
        rows = [make_snapshot_row(day.day, home, grp=grp) for day, grp in partitions]
        store[SNAPSHOTS].replace(make_df(spark, SNAPSHOTS.schema, rows), partitions)
        export_snapshots(store, str(tmp_path / "desk"), export_partitions)
    paths = [
        tmp_path / f"desk/{grp}/logs/scraped_2025_12_{day.day}_df.csv"
        for day, grp in partitions
    ]
    assert [read_csv_column(path, "ht") for path in paths] == [
        ["old"],
        ["new"],
        ["old"],
    ]
    assert [
        read_csv_column(path, "ht") for path in tmp_path.glob("desk/_replaced/**/*.csv")
    ] == [["old"]]


def test_line_numbers_are_contiguous_across_file_splits(
    spark, store, tmp_path, part_counts
):
    rows = [make_snapshot_row(15, f"{n:04d}") for n in range(2, 500)]
    store[SNAPSHOTS].replace(
        make_df(spark, SNAPSHOTS.schema, rows), [(december(15), NORTH)]
    )
    with disable_partition_coalescing(spark):
        export_snapshots(store, f"{tmp_path}/archive/desk")
    assert part_counts
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3001"}):
        lines_df = parse_archived_broadcasts(
            read_archive_folder(spark, f"{tmp_path}/archive")
        )
    assert sorted(to_tuples(lines_df, "line_no", "home")) == [
        (n, f"{n:04d}") for n in range(2, 500)
    ]
