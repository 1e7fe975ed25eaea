"""Incremental, exactly-once ingestion of raw edge files into a typed edge table.

State lives in one folder:

* ``edges/batch=N``      - valid lines of batch ``N``: ``path, line_no, src, dst``;
* ``quarantine/batch=N`` - malformed lines of batch ``N`` with their ``value``;
* ``files/batch=N``      - the files batch ``N`` took, written last.

A batch is committed when ``files/batch=N/_SUCCESS`` exists.  A run picks the
files available by ``as_of`` (by ``arrived_at``) that no committed batch took,
writes them as the next batch (overwriting any half-written attempt with the
same number) and commits it.  Readers only see committed batches, so stopping
a run at any point and running again gives every valid line exactly once.
Late files are simply picked up by the next run.  File selection is a
distributed anti-join; no file list passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.plans.durable import list_dirs, path_exists
from edgeflow.sources.edge_files import classify_lines


class EdgeIngest:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _committed(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, f"{self.folder}/files"):
            if name.startswith("batch="):
                n = int(name.split("=", 1)[1])
                if path_exists(self.spark, f"{self.folder}/files/{name}/_SUCCESS"):
                    out.append(n)
        return sorted(out)

    def _read(self, part: str, batches: list[int]) -> DataFrame | None:
        if not batches:
            return None
        paths = [f"{self.folder}/{part}/batch={n}" for n in batches]
        return self.spark.read.option("basePath", f"{self.folder}/{part}").parquet(*paths)

    def run(self, lines: DataFrame, as_of: Column | None = None) -> int | None:
        """Ingests every file arrived by ``as_of`` and not yet taken; returns the batch number, or None."""
        committed = self._committed()
        files = lines.select("path", "arrived_at").distinct()
        if as_of is not None:
            files = files.where(F.col("arrived_at") <= as_of)
        done = self._read("files", committed)
        if done is not None:
            files = files.join(done.select("path"), "path", "left_anti")
        if files.limit(1).count() == 0:
            return None
        n = (committed[-1] + 1) if committed else 0
        pending = files.select("path")
        c = classify_lines(lines.join(pending, "path", "left_semi"), csv=True)
        c.where(F.col("kind") == "edge").select("path", "line_no", "src", "dst").write.mode("overwrite").parquet(
            f"{self.folder}/edges/batch={n}"
        )
        c.where(F.col("kind") == "malformed").select("path", "line_no", "value").write.mode("overwrite").parquet(
            f"{self.folder}/quarantine/batch={n}"
        )
        files.write.mode("overwrite").parquet(f"{self.folder}/files/batch={n}")
        return n

    def edges(self) -> DataFrame:
        """The committed edge table: ``path, line_no, src, dst``."""
        t = self._read("edges", self._committed())
        if t is None:
            return self.spark.createDataFrame([], "path string, line_no bigint, src bigint, dst bigint")
        return t.select("path", "line_no", "src", "dst")

    def quarantine(self) -> DataFrame:
        t = self._read("quarantine", self._committed())
        if t is None:
            return self.spark.createDataFrame([], "path string, line_no bigint, value string")
        return t.select("path", "line_no", "value")

    def file_report(self, lines: DataFrame) -> DataFrame:
        """Valid, blank and malformed lines of every ingested file.

        Blank lines are stored nowhere; they are what the file holds besides the other two.
        """
        files = self._read("files", self._committed())
        if files is None:
            return self.spark.createDataFrame([], "path string, valid_lines bigint, blank_lines bigint, malformed_lines bigint")
        zero = F.lit(0)
        kinds = self.edges().select("path", zero.alias("all"), F.lit(1).alias("valid"), zero.alias("bad"))
        kinds = kinds.union(self.quarantine().select("path", zero, zero, F.lit(1)))
        kinds = kinds.union(lines.join(files.select("path"), "path", "left_semi").select("path", F.lit(1), zero, zero))
        sums = kinds.groupBy("path").agg(*[F.sum(c).alias(c) for c in ("all", "valid", "bad")])
        return sums.select(
            "path", F.col("valid").alias("valid_lines"), (F.col("all") - F.col("valid") - F.col("bad")).alias("blank_lines"), F.col("bad").alias("malformed_lines")
        )
