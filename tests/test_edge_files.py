import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from edgeflow.sources import edge_files as EF
from edgeflow.sources.ingest import EdgeIngest

from helpers import assert_same_bag

# Made-up raw lines covering the dirty cases of landed edge files.
LINES = [
    ("a.csv", 1, "follower,followed"),
    ("a.csv", 2, "1,2"),
    ("a.csv", 3, "01,2"),
    ("a.csv", 4, "6,2,9"),
    ("a.csv", 5, "3000000000,2"),
    ("a.csv", 6, "4,"),
    ("a.csv", 7, "5"),
    ("a.csv", 8, "x,2"),
    ("a.csv", 9, ""),
    ("a.csv", 10, "  \t\r"),
    ("a.csv", 11, ' "12","34" '),
    ("a.csv", 12, " 7 ,\t8\r"),
    ("a.csv", 13, "12;34"),
    ("a.csv", 14, "1.5,2"),
    ("a.csv", 15, "99999999999999999999,1"),
    ("a.csv", 16, "+3,-4"),
    ("a.csv", 17, "١,2"),
    ("a.csv", 18, '"",2'),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "path string, line_no bigint, value string")


def test_csv_rule(spark, lines):
    got = EF.parse_lines(lines, csv=True)
    assert_same_bag(got, [("a.csv", 2, 1, 2), ("a.csv", 3, 1, 2), ("a.csv", 4, 6, 2), ("a.csv", 5, 3000000000, 2),
                          ("a.csv", 11, 12, 34), ("a.csv", 12, 7, 8), ("a.csv", 16, 3, -4)])
    bad = [r["line_no"] for r in EF.malformed_lines(lines, csv=True).collect()]
    assert sorted(bad) == [1, 6, 7, 8, 13, 14, 15, 17, 18]


def test_text_rule_keeps_quotes(spark, lines):
    got = {r["line_no"] for r in EF.parse_lines(lines, csv=False).collect()}
    assert 11 not in got and {2, 3, 4, 5, 12, 16} <= got


def test_fail_mode_raises(spark, lines):
    with pytest.raises(PySparkException):
        EF.parse_lines(lines, csv=True, on_malformed="fail").collect()
    clean = lines.where(F.col("line_no").isin(2, 3, 9))
    assert EF.parse_lines(clean, csv=True, on_malformed="fail").count() == 2


def test_text_round_trip(spark, scratch_dir):
    e = spark.createDataFrame([(1, 2), (1, 2), (30, 4), (5, 5)], "src bigint, dst bigint")
    EF.write_edges_text(e, scratch_dir + "/edges")
    assert_same_bag(EF.read_edges_text(spark, scratch_dir + "/edges"), [(1, 2), (1, 2), (30, 4), (5, 5)])
    EF.write_tuple_text(e.groupBy("dst").count(), "dst", "count", scratch_dir + "/counts")
    assert_same_bag(EF.read_tuple_text(spark, scratch_dir + "/counts", "dst", "count"), [(2, 2), (4, 1), (5, 1)])


def test_ingest_resumes_without_duplicates(spark, scratch_dir):
    rows = [(f"f{i}.txt", j, f"{i},{j}", i) for i in range(6) for j in range(1, 4)] + [("f2.txt", 4, "bad", 2)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, value string, day int").select(
        "path", "line_no", "value",
        F.make_timestamp_ntz(F.lit(2026), F.lit(12), F.col("day") + 1, F.lit(0), F.lit(0), F.lit(0)).alias("arrived_at"),
    )
    ing = EdgeIngest(spark, scratch_dir + "/ingest")
    cut = F.make_timestamp_ntz(F.lit(2026), F.lit(12), F.lit(3), F.lit(0), F.lit(0), F.lit(0))
    assert ing.run(lines, as_of=cut) == 0
    assert ing.run(lines, as_of=cut) is None
    # A batch whose files were never committed is invisible and gets redone.
    lines.where("path = 'f5.txt'").select("path", "line_no", F.lit(0).cast("bigint").alias("src"),
                                          F.lit(0).cast("bigint").alias("dst")).write.parquet(scratch_dir + "/ingest/edges/batch=1")
    assert ing.edges().count() == 9
    assert ing.run(lines) == 1
    got = ing.edges()
    assert got.count() == 18 and got.select("path", "line_no").distinct().count() == 18
    assert ing.quarantine().count() == 1
