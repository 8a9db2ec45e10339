import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airledger.errors import WriteConflictError
from airledger.session import run_concurrently
from airledger.sources import batches
from airledger.sources.batches import BatchTable, build_batch_spec
from airledger.sources.files import FileSystem
from airledger.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from airledger.sources.store import TableSpec
from tests.support import (
    SimulatedCrash,
    december,
    make_df,
    disable_partition_coalescing,
    stop_before,
    to_tuples,
)

SPEC = TableSpec("numbers", "grp string, day date, n bigint", ("day", "grp"))
FIRST, SECOND = december(1), december(2)


@pytest.fixture
def table(spark, store):
    rows = [("a", FIRST, 1), ("", FIRST, 2), ("a", SECOND, 3), ("x/y=é", SECOND, 4)]
    store[SPEC].replace(
        make_df(spark, SPEC.schema, rows), [(day, grp) for grp, day, _ in rows]
    )
    return store[SPEC]


def numbers(df):
    return sorted(n for (n,) in to_tuples(df, "n"))


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert store[SPEC].read().dtypes == [
        ("grp", "string"),
        ("day", "date"),
        ("n", "bigint"),
    ]
    assert store[SPEC].read().isEmpty()


def test_read_prunes_partitions_by_day(table):
    assert numbers(table.read([(FIRST, ""), (SECOND, "a"), (december(9), "a")])) == [
        2,
        3,
    ]
    assert all(
        "day=2025-12-02" in path
        for path in table.read([(SECOND, "x/y=é")]).inputFiles()
    )


def test_replace_overwrites_or_empties_only_specified_partitions(spark, table):
    before_df = table.read()
    table.replace(
        make_df(spark, SPEC.schema, [("a", FIRST, 10), ("a", SECOND, 99)]),
        [(FIRST, "a"), (SECOND, "x/y=é")],
    )
    assert numbers(table.read()) == [2, 3, 10]
    assert table.missing([(SECOND, "x/y=é"), (SECOND, "")]) == [(SECOND, "")]
    assert numbers(before_df) == [1, 2, 3, 4]


def test_interrupted_write_preserves_table_and_leaves_orphan_folder(
    spark, table, monkeypatch
):
    assert table.unused_folders() == []
    with stop_before(monkeypatch, "/index/"), pytest.raises(SimulatedCrash):
        table.replace(make_df(spark, SPEC.schema, [("a", FIRST, 10)]), [(FIRST, "a")])
    assert numbers(table.read()) == [1, 2, 3, 4]
    assert len(table.unused_folders()) == 1


def test_ordered_write_is_globally_sorted_across_files(spark, store):
    df = spark.range(5000).selectExpr(
        "'a' AS grp", "DATE'2025-12-01' AS day", "xxhash64(id) AS n"
    )
    with disable_partition_coalescing(spark):
        store[SPEC].replace(df, [(FIRST, "a")], order=["n"])
    paths = sorted(store[SPEC].read().inputFiles())
    assert len(paths) > 1
    assert [
        n for path in paths for (n,) in to_tuples(spark.read.parquet(path), "n")
    ] == numbers(df)


def test_write_text_refuses_to_overwrite_existing_file(spark, tmp_path):
    fs = FileSystem(spark)
    fs.write_text(f"{tmp_path}/index.json", "first")
    with pytest.raises(WriteConflictError):
        fs.write_text(f"{tmp_path}/index.json", "second")
    assert fs.read_text(f"{tmp_path}/index.json") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(map(FileSystem(spark).exists, scoped_folders))
    assert list(
        filter(FileSystem(spark).exists, [unscoped_folder, *scoped_folders])
    ) == [unscoped_folder]


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///warehouse/scratch"


def test_latest_version_is_found_in_logarithmic_number_of_probes(
    store, tmp_path, monkeypatch
):
    index_dir = tmp_path / "store/numbers/index"
    probed_paths = []
    original_exists = FileSystem.exists
    index_dir.mkdir(parents=True)
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: probed_paths.append(path) or original_exists(fs, path),
    )
    for version in range(1, 300):
        entry = {
            "values": ["2025-12-01", "a"],
            "write": f"{version}-x",
            "label": "",
            "has_rows": False,
        }
        (index_dir / f"{version:09d}.json").write_text(json.dumps([entry]))
        if version < 10 or version > 254:
            probed_paths.clear()
            assert store[SPEC].partitions()[FIRST, "a"].version == version
            assert len(probed_paths) <= 2 * version.bit_length()


def test_small_upserts_do_not_rewrite_base_files_until_compaction(spark, store):
    table = store[build_batch_spec("latest", "key bigint, n bigint")]
    batch_table = BatchTable(
        table, lambda df: df.groupBy("key").agg(F.max("n").alias("n"))
    )
    batch_table.append(
        spark.range(1000).selectExpr("id AS key", "0L AS n"),
        batch_table.next_batch_id(),
    )
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 17):
        batch_table.append(
            make_df(spark, "key bigint, n bigint", [(batch_id % 3, batch_id)]),
            batch_table.next_batch_id(),
        )
    assert base_files < set(table.read().inputFiles())
    assert numbers(batch_table.read()) == [0] * 997 + [14, 15, 16]

    batch_table.compact(before=batch_table.next_batch_id())
    assert list(table.partitions()) == [16]
    assert numbers(table.read()) == [0] * 997 + [14, 15, 16]


def test_compaction_bounds_partition_count_with_replayed_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 4)
    table = store[build_batch_spec("seen", "day date, n bigint", "day")]
    batch_table = BatchTable(table)
    for batch_id in sorted([*range(14), 3, 4]):
        days = [FIRST] if batch_id % 5 else [FIRST, SECOND]
        batch_table.append(
            make_df(spark, "day date, n bigint", [(day, batch_id) for day in days]),
            batch_id,
            days,
        )
    assert len(table.partitions()) <= 6
    assert numbers(batch_table.before(13, [FIRST])) == list(range(13))
    assert numbers(batch_table.of(13, [FIRST, SECOND])) == [13]
    assert numbers(batch_table.read([SECOND])) == [0, 5, 10]
    assert numbers(batch_table.read()) == sorted([*range(14), 0, 5, 10])
