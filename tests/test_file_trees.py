"""Tests for the cost of listing a file tree with many directories."""

from gazelake.sources.file_trees import FileTree


def test_listing_task_count_does_not_grow_with_directory_count(spark, tmp_path):
    sc = spark.sparkContext
    num_dirs = 40 + 4 * sc.defaultParallelism
    for i in range(num_dirs):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "notes.txt").write_text("")
    sc.addJobTag("listing")
    try:
        files = FileTree(spark, str(tmp_path)).files()
    finally:
        sc.removeJobTag("listing")
    assert files.count() == num_dirs
    tracker = sc.statusTracker()
    (job_id,) = sc._jsc.sc().statusTracker().getJobIdsForTag("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= 2 * sc.defaultParallelism
