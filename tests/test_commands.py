"""The commands that start from files and arguments."""

import os

import pytest
from pyspark.sql import functions as F

from centrik import cli
from centrik.operators import kmeans as km
from centrik.plans.generated import generate_set
from centrik.plans.text_files import cluster_path
from centrik.plans.traffic_classifier import classify_csv_traffic
from centrik.sources.connections import FIELD_NAMES, read_connections
from centrik.sources.point_files import MalformedPointFile, read_points


@pytest.fixture
def run(spark, monkeypatch):
    """Runs a command on the tests' session."""
    monkeypatch.setattr(cli, "build_session", lambda master=None: spark)
    return lambda *args: cli.main([str(a) for a in args])


def test_generate_then_cluster(spark, run, tmp_path):
    run("generate-set", "--name", "set", "--n", 300, "--k", 3, "--dim", 2, "--std", 0.5, "--out", tmp_path)
    points = read_points(spark, f"{tmp_path}/set.csv")
    assert points.count() == 300 and {r["label"] for r in points.collect()} <= {"0", "1", "2"}
    with pytest.raises(FileExistsError):
        generate_set(spark, "set", 300, 3, 2, 0.5, str(tmp_path))
    run("cluster-files", "--path", f"{tmp_path}/set.csv", "--k", 3, "--out", tmp_path / "fit")
    assert spark.read.parquet(f"{tmp_path}/fit/assignments").count() == 300
    run("experiments", "--path", f"{tmp_path}/set.csv", "--k", 2, "--out", tmp_path / "studies")


def test_cluster_path_takes_matching_files_of_all_folders(spark, tmp_path):
    # made-up point files; the third name does not match
    for name, text in {"a/set_1.dat": "1,1,x\n1,2,x\n\n", "b/c/set_22.dat": "9,9,y\nbad,9,y\n", "b/other.dat": "5,5,z\n"}.items():
        os.makedirs((tmp_path / "in" / name).parent, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    out = str(tmp_path / "out")
    rows = cluster_path(spark, str(tmp_path / "in"), 5, 10, "set_*.dat", out_dir=out).collect()
    assert sorted(r["start"] for r in rows) == [[1.0, 1.0], [1.0, 2.0], [9.0, 9.0]]
    assert sum(r["size"] for r in rows) == 3
    assert [r["reason"] for r in spark.read.parquet(f"{out}/rejects").collect()] == ["not_a_number"]
    fit = km.fit_kmeans(spark.read.parquet(f"{out}/points"), {r["cluster"]: r["start"] for r in rows}, 10)
    assert fit.score == rows[0]["score"] and fit.iterations == rows[0]["iterations"]
    with pytest.raises(ValueError, match="no valid point"):
        cluster_path(spark, str(tmp_path / "in"), 5, 10, "none_*.dat")
    with pytest.raises(ValueError, match="max_iter"):
        cluster_path(spark, str(tmp_path / "in"), 5, 0)


def test_traffic_classifier_from_csv(spark, sf001, tmp_path):
    records = read_connections(spark, sf001).dropDuplicates(["conn_id"])
    train, test = records.where(F.col("conn_id") % 2 == 0), records.where(F.col("conn_id") % 2 == 1)
    train.select(*FIELD_NAMES).write.csv(f"{tmp_path}/train")
    test.select(*FIELD_NAMES).write.csv(f"{tmp_path}/test")
    rows = classify_csv_traffic(spark, f"{tmp_path}/train", f"{tmp_path}/test", str(tmp_path / "out")).collect()
    assert sum(r["n"] for r in rows) == test.count()
    judged = [r for r in rows if r["prediction"] is not None and r["class"] is not None]
    right = sum(r["n"] for r in judged if (r["class"] == "normal.") == (r["prediction"] == 1.0))
    assert right > 0.9 * sum(r["n"] for r in judged)
    assert spark.read.parquet(f"{tmp_path}/out/coefficients").count() == 42


def test_strict_read_still_rejects(spark, tmp_path):
    (tmp_path / "p.dat").write_text("1,2,a\n1,nan,a\n")
    with pytest.raises(MalformedPointFile):
        read_points(spark, str(tmp_path / "p.dat"))
