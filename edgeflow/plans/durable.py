"""Durable storage for iterative jobs and job outputs.

Iterative operators (PageRank, breadth-first search, connected components)
write every finished round as a Parquet table under a shared folder.  Reading
the round back cuts the logical plan, so plans do not grow with the number of
rounds, and a stopped run resumes from the last round whose write committed
(Spark writes ``_SUCCESS`` only when the whole job commits).

The shared folder is the session's ``spark.checkpoint.dir``.  Only when it is
unset and the session runs in local mode (one machine, so a local folder is
visible to every task) is a fresh temporary folder created and registered.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and round tables.

    The configured ``spark.checkpoint.dir`` comes first because it is stable
    across driver restarts, which is what lets a rerun find earlier rounds.
    Otherwise the context's checkpoint folder (set with ``setCheckpointDir``).
    """
    root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="edgeflow-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Identity of input files: path, length and modification time of each file."""
    parts = []
    for p in paths:
        if not path_exists(spark, p):
            parts.append(f"{p}:missing")
            continue
        # Spark lists the files, in parallel when there are many, and reads no content
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts.append(f"{p}:{files.agg(F.count('*'), F.sum(each)).first()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def job_key(name: str, **params) -> str:
    """A folder name that identifies a job by its name and parameters."""
    blob = json.dumps(params, sort_keys=True, default=str)
    return f"{name}-{hashlib.sha256(blob.encode()).hexdigest()[:16]}"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one job's output."""
    return f"{checkpoint_root(spark)}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back: computed once, with its lineage cut."""
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class WorkTables:
    """Intermediate tables of one computation, in a new shared folder that it deletes when it is done.

    Use it as a context.  What is returned from within must be stored outside, as with :func:`save_table`.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, fresh_output_dir(spark, name), 0

    def save(self, df: DataFrame) -> DataFrame:
        """Compute a table once and cut its lineage."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *failure) -> None:
        fs, path = _fs_and_path(self.spark, self.folder)
        fs.delete(path, True)


class RoundStore:
    """Keeps the rounds of one iterative job as committed Parquet tables.

    ``folder`` holds ``round=00000``, ``round=00001`` ... sub-folders, each with
    one folder per attempt.  An attempt counts only when its ``_SUCCESS`` marker
    exists, so a write cut short by a lost executor or a killed driver is simply
    redone, and sessions that work on the same rounds never touch each other's files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, name: str, **params) -> RoundStore:
        return cls(spark, f"{checkpoint_root(spark)}/rounds/{job_key(name, **params)}")

    def _attempt(self, n: int) -> str | None:
        """Folder of the first committed attempt at a round, by name."""
        folder = f"{self.folder}/round={n:05d}"
        for name in sorted(list_dirs(self.spark, folder)):
            if path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                return f"{folder}/{name}"
        return None

    def finished(self, n: int) -> bool:
        return self._attempt(n) is not None

    def last_finished(self) -> int | None:
        rounds = [int(name.split("=", 1)[1]) for name in list_dirs(self.spark, self.folder) if name.startswith("round=")]
        return next((n for n in sorted(rounds, reverse=True) if self.finished(n)), None)

    def save(self, n: int, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/round={n:05d}/attempt={uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def load(self, n: int) -> DataFrame:
        return self.spark.read.parquet(self._attempt(n))

    def load_all(self, upto: int) -> DataFrame:
        """Rounds 0..upto as one table, with the round number in column ``round``."""
        paths = [self._attempt(i) for i in range(upto + 1)]
        return self.spark.read.option("basePath", self.folder).parquet(*paths).drop("attempt")
