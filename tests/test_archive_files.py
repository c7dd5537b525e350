"""The archive on files: scans of both layouts, line numbers across splits, compaction."""

from __future__ import annotations

import fcntl
import os
import tempfile

import pytest

from feedlane import session
from feedlane.operators.archive import with_batch_ms


def write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_folders_are_listed_by_few_tasks(spark, tmp_path):
    session.prepare(spark)
    folders = 5 * spark.sparkContext.defaultParallelism + 40
    spark.range(folders).selectExpr("id AS batch_ms", "'x' AS value").coalesce(1).write.partitionBy("batch_ms").text(str(tmp_path / "many"))
    spark.sparkContext.setJobGroup("listing", "")
    try:
        spark.read.text(str(tmp_path / "many"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [i for job in tracker.getJobIdsForGroup("listing") for i in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(i).numTasks for i in stages) <= 4 * spark.sparkContext.defaultParallelism
