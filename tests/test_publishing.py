"""Publishing: runs that overlap or fail lose nothing of each other's results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from staffwise.sources import storage


def publish(spark, root: str, *names: str) -> None:
    with storage.publishing(spark, root, names) as folder:
        for name in names:
            spark.range(1).write.parquet(f"{folder}/{name}")


def readable(spark, root: str) -> set[str]:
    return {name for name, place in storage.published(spark, root).items() if spark.read.parquet(place).count() == 1}


def test_short_runs_inside_a_slow_one(spark, tmp_path):
    root = str(tmp_path)
    with storage.publishing(spark, root, ["slow", "shared"]) as folder:
        publish(spark, root, "first")
        publish(spark, root, "second", "shared")
        for name in ("slow", "shared"):
            spark.range(1).write.parquet(f"{folder}/{name}")
    assert readable(spark, root) == {"slow", "first", "second", "shared"}
    assert storage.published(spark, root)["shared"] == f"{folder}/shared"


def test_a_number_taken_meanwhile_is_not_overwritten(spark, tmp_path, monkeypatch):
    root, lists = str(tmp_path), storage._lists
    publish(spark, root, "a")
    stale = [lists(spark, root)]
    publish(spark, root, "b")
    monkeypatch.setattr(storage, "_lists", lambda *args: stale.pop() if stale else lists(*args))
    publish(spark, root, "c")
    assert readable(spark, root) == {"a", "b", "c"}
    assert len(os.listdir(tmp_path / "versions")) == 3


def test_many_runs_at_once(spark, tmp_path):
    names = [f"report{i}" for i in range(12)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda name: publish(spark, str(tmp_path), name), names))
    assert readable(spark, str(tmp_path)) == set(names)


def test_a_failed_run_leaves_no_trace(spark, tmp_path):
    root = str(tmp_path)
    publish(spark, root, "a")
    with pytest.raises(ValueError), storage.publishing(spark, root, ["a", "b"]) as folder:
        spark.range(5).write.parquet(f"{folder}/a")
        raise ValueError
    assert readable(spark, root) == {"a"} and not os.path.exists(folder)
