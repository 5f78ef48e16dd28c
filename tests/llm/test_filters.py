"""Language identification and toxicity on made-up texts."""

import random

import numpy as np
import pyarrow as pa

from centrik.llm import language, line_dedup, ngram_join, packing, toxicity
from centrik.llm.batches import text_slices

PARTS = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["sch", "ung", "ver", "ein", "keit"], "cc": ["eau", "ção", "ñi", "oux", "lle"]}


def sentences(rng, parts, n):
    return [" ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(4, 40))) for _ in range(n)]


def test_languages(spark):
    rng = random.Random(5)
    known = [(i, t, lang) for lang, parts in PARTS.items() for i, t in enumerate(sentences(rng, parts, 60))]
    trees = language.learn_languages(spark.createDataFrame([*known, (1, None, "aa"), (None, "x", None)], "doc_id long, text string, lang string"))
    new = [(lang, t) for lang, parts in PARTS.items() for t in sentences(rng, parts, 40)] + [("und", None), ("und", ""), ("und", "12 !?"), ("aa", "KATO MIRU " * 3000)]
    rows = language.identify(spark.createDataFrame(new, "lang string, text string"), trees).collect()
    assert len(rows) == len(new)
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in rows)


def test_code_lengths_follow_the_counts():
    """'abab' teaches that b follows a: then 2 of 3 parts say b, 1 escapes."""
    trees = language.train({"x": ["abab"]})
    bits = language.text_bits(trees, pa.array(["", "abab", "zz"]))[:, 0]
    assert bits[0] == 0 < bits[1] < bits[2]
    key = np.array([(ord("a") << 8) | ord("b")])
    assert np.isclose(trees.bits[1][np.searchsorted(trees.symbols[1], key), 0], -np.log2(2 / 3))


def test_no_documents_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    rows = language.identify(spark.createDataFrame([("some text",)], "text string"), language.learn_languages(none)).collect()
    assert rows[0]["lang_pred"] == "und"


def test_insults_with_gaps_and_new_endings(spark):
    """The insults are invented; held-out texts hold forms never seen."""
    rng = random.Random(6)
    stems = ["grolvak", "zintuph"]
    clean = sentences(rng, PARTS["aa"] + PARTS["bb"], 400)
    toxic = [t + " " + rng.choice(stems) + rng.choice(["", "o", "en", "is"]) for t in sentences(rng, PARTS["aa"] + PARTS["bb"], 200)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 400)) for i in range(600)] + [(3, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    new = [(1, t + " " + w) for t in sentences(rng, PARTS["aa"] + PARTS["bb"], 10) for w in ("grolvaks", "GROL-VAK!", "grolxvak", "z i n t u p h", "zintuuph")]
    new += [(0, t) for t in sentences(rng, PARTS["aa"] + PARTS["bb"], 50)] + [(0, None), (0, "")]
    rows = toxicity.score_toxicity(spark.createDataFrame([(*r, 9) for r in new], "want int, text string, SCORE int"), model).collect()
    assert len(rows) == len(new) and all(0 <= r["score"] <= 1 for r in rows)
    assert min(r["score"] for r in rows if r["want"]) > 2 * max(r["score"] for r in rows if not r["want"])
    assert np.mean([r["want"] == r["predicted"] for r in rows]) >= 0.9


def test_labels_of_one_kind_give_a_constant(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()} == {0}


def test_text_is_taken_a_megabyte_at_once():
    texts = pa.array(["x" * 1000] * 5000)
    for sizes in ([], [line_dedup.SLICE_BYTES], [ngram_join.SLICE_BYTES], [packing.SLICE_BYTES]):
        slices = list(text_slices(texts, *sizes))
        assert [a for a, _ in slices] == [0, *(b for _, b in slices[:-1])] and slices[-1][1] == len(texts)
        assert max(b - a for a, b in slices) * 1000 <= 1 << 20
