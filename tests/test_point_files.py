"""Point-file parsing, validation, numbering and the text round trip, on lines built here."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from centrik.sources import point_files as pf

# Made-up lines for the test, several deliberately malformed.
LINES = [
    # (file_name, line_no, line)
    ("a.dat", 0, "1,2,x"),
    ("a.dat", 1, ""),
    ("a.dat", 2, "3,4,y"),
    ("a.dat", 3, "   "),
    ("a.dat", 4, "1,2,0"),
    ("a.dat", 5, "1,x,a"),
    ("a.dat", 6, "1,,a"),
    ("a.dat", 7, "nan,1,a"),
    ("a.dat", 8, "1,2,3,a"),
    ("a.dat", 9, " 5 ,\t6\r, lbl \r"),
    ("a.dat", 10, "1;2;a"),
    ("a.dat", 11, "-INF,2,a"),
    ("a.dat", 12, None),
    ("a.dat", 13, "1.2.3,4,a"),
    ("a.dat", 14, "1e3,-2.5E-2,z"),
    ("g.csv/part-00001", 0, "7,8,1"),
    ("g.csv/part-00000", 0, "5,6,0"),
    ("g.csv/part-00000", 1, "5,6,0"),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, f, n, line) for i, (f, n, line) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_reasons_and_labels(lines):
    classified = {r["line_id"]: r for r in pf.classify_lines(lines).collect()}
    reason = {i: classified[i]["reason"] for i in classified}
    assert reason[0] is None and reason[2] is None and reason[4] is None
    assert classified[1]["skipped"] and classified[12]["skipped"] and reason[1] is None
    assert reason[3] == "featureless" and reason[10] == "featureless"
    assert reason[5] == "not_a_number" and reason[6] == "not_a_number" and reason[13] == "not_a_number"
    assert reason[7] == "not_finite" and reason[11] == "not_finite"
    assert reason[8] == "ragged"
    assert classified[4]["features"] == [1.0, 2.0] and classified[4]["label"] == "0"
    assert classified[9]["features"] == [5.0, 6.0] and classified[9]["label"] == "lbl"
    assert classified[14]["features"] == [1000.0, -0.025]


def test_points_are_numbered_in_file_order(lines):
    pts = {r["line_id"]: r for r in pf.valid_points(pf.classify_lines(lines)).collect()}
    a = sorted((r["point_index"], i) for i, r in pts.items() if r["dataset"] == "a.dat")
    assert [i for _, i in a] == [0, 2, 4, 9, 14] and [p for p, _ in a] == [0, 1, 2, 3, 4]
    g = sorted((r["point_index"], i) for i, r in pts.items() if r["dataset"] == "g.csv")
    assert [i for _, i in g] == [16, 17, 15]


def test_rejects_and_points_partition_non_blank_lines(lines):
    classified = pf.classify_lines(lines)
    n_points = pf.valid_points(classified).count()
    n_rejects = pf.rejected_lines(classified).count()
    non_blank = lines.where(F.col("line").isNotNull() & (F.col("line") != "")).count()
    assert n_points + n_rejects == non_blank


def test_profile_counts(lines):
    prof = {r["dataset"]: r for r in pf.dataset_profile(pf.classify_lines(lines)).collect()}
    a = prof["a.dat"]
    assert (a["lines"], a["skipped"], a["valid"], a["rejected"], a["dim"]) == (15, 2, 5, 8, 2)
    assert prof["g.csv"]["files"] == 2 and prof["g.csv"]["distinct_vectors"] == 2


def test_consecutive_index_spans_blocks(spark):
    df = spark.range(0, 1000).select(
        F.lit("f").alias("file_name"), F.col("id").cast("int").alias("line_no")
    ).repartition(7)
    out = pf.consecutive_index(df, [], ["file_name", "line_no"], "idx", F.floor(F.col("line_no") / 37))
    rows = out.collect()
    assert sorted(r["idx"] for r in rows) == list(range(1000))
    assert all(r["idx"] == r["line_no"] for r in rows)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_read_points_from_text_files(spark):
    folder = tempfile.mkdtemp(prefix="centrik-points-")
    _write(folder, "part-00000", "1,2,a\n\n3,4,b\n")
    _write(folder, "part-00001", "5,6,c\n")
    rows = pf.read_points(spark, folder).orderBy("id").collect()
    assert [(r["id"], r["features"], r["label"]) for r in rows] == [
        (0, [1.0, 2.0], "a"),
        (1, [3.0, 4.0], "b"),
        (2, [5.0, 6.0], "c"),
    ]


# made-up malformed lines
@pytest.mark.parametrize("bad", ["1,x,a", "1,,a", "nan,1,a", "   ", "1,2,3,a"])
def test_strict_read_fails_on_bad_rows(spark, bad):
    folder = tempfile.mkdtemp(prefix="centrik-points-")
    _write(folder, "part-00000", f"1,2,a\n3,4,b\n{bad}\n")
    with pytest.raises(pf.MalformedPointFile):
        pf.read_points(spark, folder)


def test_two_level_index_over_files_and_blocks(spark):
    df = spark.range(0, 900).select(
        F.concat(F.lit("f"), (F.col("id") % 3).cast("string")).alias("file_name"),
        (F.col("id") / 3).cast("int").alias("line_no"),
    ).repartition(5)
    block = F.struct(F.col("file_name"), F.floor(F.col("line_no") / 41))
    out = pf.consecutive_index(df, [], ["file_name", "line_no"], "idx", block, "file_name").collect()
    expected = {(r["file_name"], r["line_no"]): i for i, r in enumerate(sorted(out, key=lambda r: (r["file_name"], r["line_no"])))}
    assert all(r["idx"] == expected[(r["file_name"], r["line_no"])] for r in out)
