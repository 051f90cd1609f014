from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, sha2

from tillhouse.concurrency import run_concurrently
from tillhouse.workspace import Files, materialize, scratch_scope, get_shared_folder


def test_scratch_tables_are_written_to_checkpoint_directory(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_scratch_scope_removes_only_its_tables_including_those_from_worker_threads(
    spark,
):
    fs = Files(spark)
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        paths = run_concurrently(
            spark, lambda n: materialize(spark.range(n)).inputFiles()[0], [1, 2]
        )
        assert all(map(fs.exists, paths))
    assert not any(map(fs.exists, paths))
    assert unscoped_df.count() == 3


def test_rejects_cluster_without_shared_directory():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_staging_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "keep").write_text("kept")
    with pytest.raises(ZeroDivisionError), Files(spark).staging_beside(
        str(tmp_path / "keep")
    ) as staging_dir:
        Files(spark).write_text(f"{staging_dir}/draft", "draft")
        raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_concatenation_uses_one_task_per_output_file(spark, tmp_path):
    fs = Files(spark)
    sc = spark.sparkContext
    output_dir = tmp_path / "é 100%"
    contents = {"one": ["c,", "", "é," * 100_000, "a\n"], "two": ["z,", "y\n"]}
    with fs.staging_beside(str(output_dir / "one")) as staging_dir:
        parts_by_target = {str(output_dir / name): [] for name in contents}
        for name, texts in contents.items():
            for index, text in enumerate(texts):
                fs.write_text(path := f"{staging_dir}/{name}-{9 - index}", text)
                parts_by_target[str(output_dir / name)].append(path)
        sc.setLocalProperty("spark.jobGroup.id", "joining")
        try:
            fs.concatenate_all(parts_by_target)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    concatenated = {path.name: fs.read_text(str(path)) for path in output_dir.iterdir()}
    assert concatenated == {name: "".join(texts) for name, texts in contents.items()}
    tracker = sc.statusTracker()
    [job_id] = tracker.getJobIdsForGroup("joining")
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ] == [2]


def test_concurrent_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), [1, 2]
        ) == [
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        sc.setLocalProperty("owner", None)


def test_scratch_tables_compress_text_close_to_its_entropy(spark):
    hashes_df = materialize(
        spark.range(0, 20_000, 1, 1).select(
            sha2(col("id").cast("string"), 256).alias("text")
        )
    )
    (path,) = hashes_df.inputFiles()
    assert sum(Files(spark).sizes(path).values()) < 20_000 * 64 * 0.6
