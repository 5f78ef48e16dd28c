"""Mixes of made-up sources: amounts, repeats and the texts themselves."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from centrik.llm import source_mix

SCHEMA = "doc_id long, source string, text string, size int, shard string"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text))


def plain_targets(sizes):
    """Shares by weight, at most twice a source's size."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        more = {s for s in names if s not in full and rest * weights[s] / weight > 2 * sizes[s]}
        if not more:
            return {s: 2 * sizes[s] if s in full else rest * weights[s] / weight for s in names}
        full |= more


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "abcdé"[i % 7 % 5], " ".join(f"d{i}w{n}" for n in range(i * 37 % 400)), 0, "") for i in range(600)]
    rows += [(1000, None, "z " * 30_000, 0, ""), (1001, None, None, 0, ""), (1002, "", "  \t one", 0, ""), (1003, "none", " ", 0, "")]
    rows += [(2000, "copies", "same text here", 0, "")] * 50 + [(2000, "copies", "other", 0, ""), (None, "copies", "no id", 0, "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("limits", [{}, {"SHARD_BLOCKS": 7, "RANGE_SHARDS": 3, "GROUP_SOURCES": 2, "BLOCK_WORDS": 50, "CHUNK_DOCUMENTS": 100}])
def test_mix_meets_targets(spark, docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(source_mix, name, value)
    documents, spans = source_mix.plan_mix(docs)
    documents, spans = documents.collect(), spans.collect()
    sizes, source = defaultdict(int), {}
    for r in docs.collect():
        sizes[r["source"]] += count_words(r["text"] or "")
        source[r["doc_id"]] = r["source"]
    targets = plain_targets(sizes)
    assert len(documents) == docs.count()
    taken, by_row = defaultdict(int), Counter()
    for s in spans:
        by_row[s["row_key"], s["copy"]] += s["words"]
    for d in documents:
        assert d["source_size"] == sizes[source[d["doc_id"]]]
        assert d["target"] == pytest.approx(targets[source[d["doc_id"]]])
        assert by_row[d["row_key"], d["copy"]] <= 2 * d["size"]
        taken[source[d["doc_id"]]] += by_row[d["row_key"], d["copy"]]
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 1 + 0.01 * target, s
    again = source_mix.plan_mix(docs.repartition(5))[1].collect()
    assert Counter(again) == Counter(spans)


def test_texts_of_the_mix(spark, docs):
    spans = source_mix.plan_mix(docs)[1]
    texts = source_mix.mixed_texts(docs, spans).collect()
    words = Counter(w for r in texts for w in r["text"].split() if r["doc_id"] is not None and r["doc_id"] < 600)
    every = {f"d{i}w{n}" for i in range(600) for n in range(i * 37 % 400)}
    assert set(words) <= every and max(words.values()) <= 2
    assert sum(count_words(r["text"]) for r in texts) == sum(r["words"] for r in spans.collect())


def test_quotas_of_all_shards_add_up():
    groups, quotas = np.array([900, 100]), np.array([500, 0, 400])
    leaves = list(source_mix.shard_quotas(groups, 0, quotas, 13, range(13), 4))
    assert [s for s, _, _ in leaves] == list(range(13))
    assert (sum(q for _, q, _ in leaves) == quotas).all()
    assert all((before == sum((q for s, q, _ in leaves if s < shard), np.zeros(3, int))).all() for shard, _, before in leaves)
    part = list(source_mix.shard_quotas(groups, 0, quotas, 13, range(5, 8), 4))
    assert all((a[1] == b[1]).all() for a, b in zip(part, leaves[5:8]))


def test_no_documents(spark):
    documents, spans = source_mix.plan_mix(spark.createDataFrame([], SCHEMA))
    assert documents.collect() == [] and spans.collect() == []
