"""Divergence of sources against the same sums in plain Python; texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from centrik.llm import source_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "lang string, source string, text string, term string"


def difference(p, q):
    return (p - q) ** 2 // (p + q)


def ranked(lang, source, part, found):
    order = sorted(found, key=lambda iv: (-iv[1], iv[0].encode()))
    return {(lang, source, part, item, value, n + 1) for n, (item, value) in enumerate(order)}


def plain_audit(docs, least, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([v or "" for v in d[:3]] for d in docs):
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    out = set()
    for lang in in_docs:
        kept = [w for w, n in in_docs[lang].items() if n >= least]
        by_source = {s: {w: c[w] for w in kept} for (x, s), c in counts.items() if x == lang}
        whole = {w: sum(c[w] for c in by_source.values()) for w in kept}

        def shares(c):
            return {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept}

        p, q = {s: shares(c) for s, c in by_source.items()}, shares(whole)
        for s in p:
            out |= ranked(lang, s, "pair", [(o, sum(difference(p[s][w], p[o][w]) for w in kept)) for o in p if o != s])
            words = ranked(lang, s, "term", [(w, difference(p[s][w], q[w])) for w in kept if by_source[s][w] and p[s][w] > q[w]])
            out |= {r for r in words if r[5] <= top}
    return out


@pytest.fixture(scope="module")
def docs():
    rnd = random.Random(8)
    words = ["Alpha", "alpha", "ÄHRE", "ähre", "beta-2", "it's", "gamma", "日本", "x_y", "rare"]
    rows = [(rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "B", "é", "", None, "c"]), " ".join(rnd.choices(words, k=rnd.randint(0, 9))), "x") for _ in range(300)]
    return rows + [("en", "silent", None, "x"), ("en", "long", "alpha " * 100_000, "x"), ("fr", "one", "mot", "x"), ("fr", "two", "mot", "x"), (None, "a", None, None)]


@pytest.mark.parametrize("blocks", [(32, 4096), (2, 3)])
def test_audit_equals_plain_sums(spark, docs, monkeypatch, blocks):
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", blocks[0])
    monkeypatch.setattr(source_audit, "TERM_BLOCK", blocks[1])
    found = source_audit.audit_sources(spark.createDataFrame(docs, SCHEMA), least_documents=5, top_terms=3)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_audit(docs, 5, 3)


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
