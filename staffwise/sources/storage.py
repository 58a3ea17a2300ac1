"""Writing tables and reports: shared work folders, and publishing that is all or nothing.

Work that later steps read goes to the folder the cluster names in `spark.checkpoint.dir`, so that a
lost executor never takes a machine-local file with it.

Results are published by reference. A run writes its tables or reports to new folders under
`<root>/versions/` and then adds one small list of where everything is to `<root>/_published/`. Adding
that file is the single step that switches readers over: before it they find all the old results,
after it all the new ones. Nothing is renamed or overwritten, so a run that stops midway changes
nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for `path` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def shared_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which the driver and all executors share."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/staffwise/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run created (never a caller's path)."""
    fs, hpath = hadoop_path(spark, path)
    fs.delete(hpath, True)


@contextmanager
def work_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder in shared storage for one run, removed at the end, also after a failure."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        remove_own(spark, folder)


def _lists(spark: SparkSession, root: str) -> list[str]:
    """Names of the published lists under `root`, oldest first."""
    fs, folder = hadoop_path(spark, f"{root.rstrip('/')}/_published")
    if not fs.exists(folder):
        return []
    return sorted(n for f in fs.listStatus(folder) if (n := f.getPath().getName()).endswith(".json"))


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each table or report last published under `root` is; empty if none ever was."""
    root = root.rstrip("/")
    names = _lists(spark, root)
    if not names:
        return {}
    fs, path = hadoop_path(spark, f"{root}/_published/{names[-1]}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return {name: f"{root}/{place}" for name, place in json.loads(text).items()}


# Local file systems look for an existing name and rename in two steps, which threads must not mix.
_renaming = Lock()


def _publish(spark: SparkSession, root: str, new: dict[str, str]) -> None:
    """Add a list of what is published under `root`, with `new` in place of former results of the same names.

    Lists are numbered. If another run takes the next number first, its results are merged in and the one
    after it is tried, so that runs which overlap lose nothing of each other's.
    """
    jvm = spark.sparkContext._jvm
    fs, draft = hadoop_path(spark, f"{root}/_published/.{uuid.uuid4().hex}")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    refuse_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    while True:
        before = _lists(spark, root)
        number = int(before[-1][:9]) + 1 if before else 1
        old = {name: place.removeprefix(f"{root}/") for name, place in published(spark, root).items()}
        # The list is complete before it gets the name that readers look for.
        stream = fs.create(draft, True)
        stream.write(bytearray(json.dumps(old | new, indent=1).encode()))
        stream.close()
        try:
            with _renaming:
                files.rename(draft, hadoop_path(spark, f"{root}/_published/{number:09d}.json")[1], refuse_existing)
            return
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise


@contextmanager
def publishing(spark: SparkSession, root: str, names: Iterable[str] | Callable[[str], Iterable[str]]) -> Iterator[str]:
    """A new folder to write `names` to, each to a folder of its own; they may depend on the new folder.

    Leaving the block without an error publishes them together; what else was published under `root`,
    also meanwhile, stays as it is. After an error the new folder is removed and readers notice nothing.
    Results of earlier runs stay on disk, unused, for the operator's retention policy.
    """
    root = root.rstrip("/")
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    folder = f"{root}/versions/{version}"
    try:
        yield folder
        written = names(folder) if callable(names) else names
        _publish(spark, root, {name: f"versions/{version}/{name}" for name in written})
    except BaseException:
        remove_own(spark, folder)
        raise


def write_counted(df: DataFrame, path: str) -> int:
    """Write `df` as Parquet to a new folder and return its number of rows, counted on the way."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return seen.get["rows"]
