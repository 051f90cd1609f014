import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import collect_tables, plan_of, rows
from tillhouse.operators.keyed import batch_range_filter
from tillhouse.sources import snapshots
from tillhouse.sources.snapshots import Append, Patch, Replace, Snapshot


@pytest.fixture
def pairs(spark):
    return lambda *records: spark.createDataFrame(records, "k int, v string")


@pytest.fixture
def first(spark, tmp_path, pairs):
    return (
        Snapshot.latest(spark, str(tmp_path / "store"))
        .stage({"t": Replace(pairs((1, "a"), (2, "b")))})
        .publish()
    )


def test_staged_writes_are_invisible_until_published(spark, first, pairs):
    staged = first.stage({"t": Replace(pairs((3, "c"))), "u": Append(pairs((4, "d")))})
    assert collect_tables(Snapshot.latest(spark, first.store)) == {
        "t": [(1, "a"), (2, "b")]
    }
    staged.publish()
    assert collect_tables(Snapshot.latest(spark, first.store)) == {
        "t": [(3, "c")],
        "u": [(4, "d")],
    }
    assert collect_tables(first) == {"t": [(1, "a"), (2, "b")]}


def test_store_is_relocatable_and_tracks_referenced_directories(
    spark, first, pairs, tmp_path
):
    first.stage({"t": Replace(pairs((3, "c")))}).publish()
    moved = Snapshot.latest(spark, str((tmp_path / "store").rename(tmp_path / "moved")))
    assert collect_tables(moved) == {"t": [(3, "c")]}
    assert moved.folders_in_use() == {
        str(max((tmp_path / "moved" / "tables" / "t").iterdir()))
    }


def test_failed_write_leaves_all_tables_unchanged(spark, first, pairs):
    failing_df = spark.range(1).select(
        raise_error("executor lost").cast("int").alias("k")
    )
    with pytest.raises(Exception, match="executor lost"):
        first.stage({"t": Replace(pairs((3, "c"))), "u": Replace(failing_df)}).publish()
    assert collect_tables(Snapshot.latest(spark, first.store)) == collect_tables(first)


def test_rejects_conflicting_publish(first, pairs):
    first.stage({"t": Append(pairs((3, "c")))}).publish()
    with pytest.raises(FileExistsError):
        first.stage({"t": Append(pairs((4, "d")))}).publish()


def test_patches_apply_in_order_and_are_compacted_past_limit(
    spark, first, pairs, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_PATCHES", 3)
    steps = [
        (
            Patch(pairs((2, "B"), (2, "BB"), (3, "c")), ["k"]),
            [(1, "a"), (2, "B"), (2, "BB"), (3, "c")],
        ),
        (Patch.deleting(pairs((1, None), (2, None), (9, None)), ["k"]), [(3, "c")]),
        (Patch(pairs((1, "back")), ["k"]), [(1, "back"), (3, "c")]),
        (Append(pairs((2, "new"))), [(1, "back"), (2, "new"), (3, "c")]),
    ]
    for write, expected in steps:
        Snapshot.latest(spark, first.store).stage({"t": write}).publish()
        latest = Snapshot.latest(spark, first.store)
        assert rows(latest.table("t")) == expected
    assert not latest.tables["t"].patches
    assert rows(latest.last_written("t")) == [(2, "new")]


@pytest.mark.parametrize(
    "folding_share, files_rewritten", [(snapshots.FOLDING_SHARE, 0), (0.01, 1)]
)
def test_small_batches_do_not_rewrite_unaffected_files(
    spark, tmp_path, monkeypatch, folding_share, files_rewritten
):
    monkeypatch.setattr(snapshots, "FOLDING_SHARE", folding_share)
    monkeypatch.setattr(snapshots, "MAX_APPENDS", 8)
    base_df = spark.range(0, 80_000, 1, 4).select(
        col("id").alias("k"), col("id").alias("v")
    )
    snapshot = Snapshot.latest(spark, str(tmp_path)).stage(
        {"t": Replace(base_df), "log": Replace(base_df)}
    )
    original_files = {
        name: set(snapshot.table(name).inputFiles()) for name in snapshot.tables
    }
    expected = dict(rows(base_df))
    for n in range(40):
        batch_df = spark.sql(f"SELECT {n * n % 23}L AS k, {-n}L AS v")
        snapshot = snapshot.stage(
            {
                "t": (
                    Patch(batch_df, ["k"]) if n % 3 else Patch.deleting(batch_df, ["k"])
                ),
                "log": Append(batch_df),
            }
        )
        expected[n * n % 23] = -n if n % 3 else None

    assert rows(snapshot.table("t")) == [
        (k, v) for k, v in expected.items() if v is not None
    ]
    assert snapshot.table("log").count() == 80_040
    assert all(
        paths <= set(snapshot.table(name).inputFiles())
        for name, paths in original_files.items()
    )
    assert len(snapshot.tables["t"].dropped) == files_rewritten
    assert (
        len(snapshot.tables["t"].patches) <= snapshots.MAX_PATCHES
        and len(snapshot.tables["log"].base) <= 8
    )


def test_appended_directories_are_compacted_past_limit(first, pairs, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_APPENDS", 2)
    appended = first.stage({"t": Append(pairs((3, "c")))}).stage(
        {"t": Append(pairs((3, "d")))}
    )
    assert rows(appended.table("t")) == [(1, "a"), (2, "b"), (3, "c"), (3, "d")]
    assert len(appended.folders_in_use()) == 2


def test_batch_range_filter_is_pushed_down_to_every_scan_of_patched_table(first, pairs):
    patched = first.stage({"t": Patch(pairs((2, "B")), ["k"])}).stage(
        {"t": Patch(pairs((9, "i")), ["k"])}
    )
    filtered_df = patched.table("t").filter(
        batch_range_filter(pairs((2, None), (5, None)), "k")
    )
    scans = [
        line for line in plan_of(filtered_df).splitlines() if "PushedFilters" in line
    ]
    assert scans and all(
        "GreaterThanOrEqual(k,2)" in scan and "LessThanOrEqual(k,5)" in scan
        for scan in scans
    )
    assert rows(filtered_df) == [(2, "B")]


def test_stage_together_merges_tables_and_progress_from_all_steps(first, pairs):
    combined = first.having_reached("n", 1).stage_together(
        lambda snapshot: snapshot.stage({"t": Append(pairs((3, "c")))}).having_reached(
            "n", 2
        ),
        lambda snapshot: snapshot.stage({"u": Replace(pairs((4, "d")))}),
    )
    assert collect_tables(combined) == {
        "t": [(1, "a"), (2, "b"), (3, "c")],
        "u": [(4, "d")],
    }
    assert combined.progress == {"n": 2}


def test_quarantines_rows_with_rejection_reason(first, pairs):
    def build_validated_append(*records):
        return Append(
            pairs(*records).withColumn("reason", when(col("k") < 0, "negative")),
            quarantine="bad",
        )

    valid_snapshot = first.stage({"t": build_validated_append((3, "c"))})
    assert rows(valid_snapshot.table("bad")) == []
    assert collect_tables(
        valid_snapshot.stage({"t": build_validated_append((-1, "x"))})
    ) == {
        "t": [(1, "a"), (2, "b"), (3, "c")],
        "bad": [(-1, "x", "negative")],
    }


def test_sequential_ids_compress_to_under_one_bit_per_row(spark, tmp_path):
    Snapshot(spark, str(tmp_path)).stage(
        {"ids": Replace(spark.range(0, 200_000, 1, 1))}
    )
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 200_000 / 8
    )
