"""Intermediate tables of long jobs."""

from __future__ import annotations

import time
from pathlib import Path

from lakestats.session import write_stored


def shuffle_files(spark) -> set[Path]:
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file for disk in disks for file in Path(disk.getPath()).rglob("shuffle_*.data")}


def test_stored_table_leaves_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffle_files(spark), spark.conf.get(key)
    stored = write_stored(spark.range(10_000).repartition(7, "id"), "numbers")
    assert stored.count() == 10_000 and spark.conf.get(key) == setting
    stored.repartition(7, "id").write.format("noop").mode("overwrite").save()
    kept = shuffle_files(spark) - before
    assert kept  # other jobs keep theirs, so the ones of the stored table can be told apart
    stored = write_stored(spark.range(10_000).repartition(7, "id"), "numbers")
    for _ in range(50):
        left = shuffle_files(spark) - before - kept
        if not left:
            break
        time.sleep(0.2)
    assert not left
