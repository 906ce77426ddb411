"""Small file-system helpers over Hadoop's FileSystem, so paths may be local,
HDFS or object storage alike, and the shared work folder of the session."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs keep their streaming checkpoints, snapshots and merged tables
    below it. It must be a folder every executor can reach, so it is never
    guessed: the session has to set ``spark.checkpoint.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the work root; ``fresh`` appends a unique run id."""
    pieces = list(parts) + ([uuid.uuid4().hex] if fresh else [])
    return posixpath.join(work_root(spark), "ledgerlens", *pieces)


def source_key(path: str) -> str:
    """A short folder name for results that belong to one source path."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this run has just written (never a path from the caller or the data)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def join_files(spark: SparkSession, folders: list[str], target: str) -> None:
    """Join the part files of written folders, in order, to the one file ``target``.

    The file appears under its name once it is whole. Its bytes stream through the
    driver without being held there. The part folders are this run's own and are removed.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, path = _fs_and_path(spark, target)
    growing = jvm.org.apache.hadoop.fs.Path(f"{target}.{uuid.uuid4().hex}.part")
    out = fs.create(growing, False)
    try:
        for folder in folders:
            for name in list_children(spark, folder):
                if name.startswith("part-"):
                    source, part = _fs_and_path(spark, posixpath.join(folder, name))
                    data = source.open(part)
                    try:
                        jvm.org.apache.hadoop.io.IOUtils.copyBytes(data, out, conf, False)
                    finally:
                        data.close()
    finally:
        out.close()
    if fs.exists(path) or not fs.rename(growing, path):
        fs.delete(growing, False)
        raise FileExistsError(target)
    for folder in folders:
        remove_own_output(spark, folder)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared work root if nothing is set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = posixpath.join(work_root(spark), "ledgerlens", "rdd-checkpoints")
    sc.setCheckpointDir(target)
    return target


class Scratch:
    """Intermediate tables of one run, as Parquet in the shared work folder.

    A written table cuts the lineage: a lost executor costs the tasks that
    read it, not the work behind it. ``drop`` removes a table this object
    wrote once nothing reads it any more; what a returned result still reads
    stays until the work folder itself is cleaned.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = work_dir(spark, "scratch", name, fresh=True)
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = posixpath.join(self._folder, str(len(self._written)))
        df.write.parquet(path)
        written = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((written, path))
        return written

    def drop(self, *frames: DataFrame) -> None:
        for written, path in self._written:
            if any(written is df for df in frames):
                remove_own_output(self._spark, path)
