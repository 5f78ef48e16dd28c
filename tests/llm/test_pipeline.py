"""The whole corpus pipeline on a small made-up table."""

import random

import corpus_pipeline
from centrik.session import new_run_dir


def test_stages_keep_what_is_clean(spark):
    rng = random.Random(7)

    def text():
        return "\n".join(" ".join("".join(rng.choice("abcdefghijkl") for _ in range(5)) for _ in range(12)) for _ in range(8))

    clean = [text() for _ in range(60)]
    toxic = [text() + " grolvak zintuph" for _ in range(30)]  # invented insults
    rows = [(i, t, "xx", "s", len(t)) for i, t in enumerate(clean + toxic)]
    rows += [(900, clean[0], "xx", None, None), (901, "12 34", None, "s", 5), (902, None, "xx", "s", 0)]
    near = clean[1].replace("\n", " ").split()
    rows.append((903, " ".join(near[:95] + ["changed"]), "xx", "s", 1))
    folder = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 60)) for i in range(90)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert kept == set(range(60))


def test_near_duplicates_go_by_row(spark):
    """Made-up rows: repeated ones, two texts under one id, copies without id."""
    a, b, c = ("".join(f"{x}{i} " for i in range(30)) for x in "abc")
    rows = [(None, a), (3, a), (2, a), (2, a), (3, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept)) == [(0, c), (2, a), (3, b)]
