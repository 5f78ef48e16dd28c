"""Fits of many data sets at once, and recovery of generated clusters."""

import numpy as np
import pytest
from centrik.plans import generated
from centrik.session import new_run_dir


def test_clusters_without_spread_are_recovered(spark):
    folder = new_run_dir(spark, "recovery-test")
    schema = "spec_id long, name string, n_points long, n_clusters int, dim int, std double, noise_ratio double, seed long"
    spark.createDataFrame([(1, "flat", 400, 4, 3, 0.0, 0.0, 5), (2, "other", 50, 2, 2, 1.0, 0.0, 6)], schema).write.parquet(f"{folder}/gen_specs.parquet")
    rows = generated.generated_cluster_recovery(spark, folder, spec_ids=(1,)).collect()
    assert len(rows) == 4 and {r["label"] for r in rows} == {"0", "1", "2", "3"}
    assert sum(r["size"] for r in rows) == 400
    assert all((r["spec_id"], r["n"], r["pct"], r["purity"]) == (1, r["size"], 100.0, 100.0) for r in rows)
    assert all(r["score"] == pytest.approx(0, abs=1e-9) for r in rows)
