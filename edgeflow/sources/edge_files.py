"""Raw edge files: parsing, quarantine of malformed lines, and writers.

Raw lines arrive either as a table of lines (``path``, ``line_no``,
``value``) or as text files on storage.  Both go through the same column
expressions from :mod:`edgeflow.functions.parsing`, so parsing stays inside
whole-stage code generation and never touches Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.functions.parsing import is_blank, parsed_edge

MALFORMED_MODES = ("drop", "fail")


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, got {on_malformed!r}")


def classify_lines(lines: DataFrame, csv: bool = True, line_col: str = "value") -> DataFrame:
    """Adds ``src``, ``dst`` and ``kind`` ('edge', 'blank' or 'malformed') to every line."""
    line = F.col(line_col)
    src, dst = parsed_edge(line, csv)
    return (
        lines.withColumn("src", src)
        .withColumn("dst", dst)
        .withColumn(
            "kind",
            F.when(is_blank(line), F.lit("blank"))
            .when(F.col("src").isNotNull() & F.col("dst").isNotNull(), F.lit("edge"))
            .otherwise(F.lit("malformed")),
        )
    )


def parse_lines(
    lines: DataFrame,
    csv: bool = True,
    on_malformed: str = "drop",
    keep: tuple[str, ...] = ("path", "line_no"),
    line_col: str = "value",
) -> DataFrame:
    """Typed edges from raw lines: one row per valid line with ``keep`` columns, ``src``, ``dst``.

    ``on_malformed='drop'`` leaves malformed lines out (see :func:`malformed_lines`);
    ``'fail'`` makes the job stop with an error at the first malformed line it meets.
    Blank lines are skipped in both modes.
    """
    _check_mode(on_malformed)
    c = classify_lines(lines, csv, line_col)
    if on_malformed == "fail":
        where = F.concat_ws(":", *[F.col(k).cast("string") for k in keep]) if keep else F.lit("")
        c = c.withColumn(
            "kind",
            F.when(
                F.col("kind") == "malformed",
                F.raise_error(F.concat(F.lit("malformed edge line "), where, F.lit(": "), F.col(line_col))),
            ).otherwise(F.col("kind")),
        )
    return c.where(F.col("kind") == "edge").select(*keep, "src", "dst")


def malformed_lines(lines: DataFrame, csv: bool = True, keep: tuple[str, ...] = ("path", "line_no"),
                    line_col: str = "value") -> DataFrame:
    """Quarantine rows: every line that is neither blank nor a valid edge, value untouched."""
    return classify_lines(lines, csv, line_col).where(F.col("kind") == "malformed").select(*keep, line_col)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``path`` (the file), ``value``.

    Line numbers are not recoverable from a distributed text scan, so callers
    that need ``line_no`` should land files as line tables first.
    """
    return spark.read.text(path).select(F.input_file_name().alias("path"), "value")


def read_edges_text(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Edges ``(src, dst)`` from headerless ``follower,followed`` text files (plain rule)."""
    return parse_lines(read_text_lines(spark, path), csv=False, on_malformed=on_malformed, keep=())


def read_edges_csv(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Edges ``(src, dst)`` from headerless two-column CSV files (quotes allowed)."""
    return parse_lines(read_text_lines(spark, path), csv=True, on_malformed=on_malformed, keep=())


def write_tuple_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Writes one ``(key,value)`` text line per row."""
    df.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_scalar_text(df: DataFrame, column: str, path: str) -> None:
    """Writes a one-row result as one bare text line."""
    df.select(F.col(column).cast("string").alias("value")).coalesce(1).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes headerless CSV."""
    df.write.mode("overwrite").csv(path, header=False)


def edge_text_lines(edges: DataFrame) -> DataFrame:
    """``value`` = ``src,dst`` in plain decimal, one line per edge."""
    return edges.select(F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))


def write_edges_text(edges: DataFrame, path: str) -> None:
    """Exports edges as headerless ``follower,followed`` text files, replacing the folder."""
    edge_text_lines(edges).write.mode("overwrite").text(path)


def read_tuple_text(
    spark: SparkSession, path: str, key: str, value: str, key_type: str = "bigint", value_type: str = "bigint"
) -> DataFrame:
    """Reads ``(key,value)`` lines written by :func:`write_tuple_text`."""
    body = F.regexp_extract(F.col("value"), r"^\((.*)\)$", 1)
    return spark.read.text(path).select(
        F.substring_index(body, ",", 1).cast(key_type).alias(key),
        F.substring_index(body, ",", -1).cast(value_type).alias(value),
    )
