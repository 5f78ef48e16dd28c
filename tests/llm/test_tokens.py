"""Byte-level BPE and packing against the tokenizer libraries."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from centrik.llm import byte_bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts that meet every rule of the split pattern.
TEXTS = [None, "", " ", "\n\n x", "it's 'll  we're'd x's's 'rex ''s \t\n  12³ab½ ñ  b \r\n\r\n end  ", "'", "z" * 3000 + "!" * 100, "日本語 テキスト 😀😀", "a 've\n've\x1c a \x85b", "x" * 70 + " " * 90]


def random_texts(n):
    rng = random.Random(1)
    signs = ["'", "s", "re", "ll", "ve", " ", "  ", "\n", "\t", "a", "1", "!", "é", "😀", "d", "the"]
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_digests_equal_tiktoken(spark, folder):
    path = os.path.join(folder, byte_bpe.MULTILINGUAL_RANKS)
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(path, "rb"))}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + random_texts(500)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, N_TOKENS string")
    rows = {r["doc_id"]: r for r in byte_bpe.token_digests(docs, byte_bpe.load_ranks(path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_texts(docs.where("false"), byte_bpe.load_ranks(path)).count() == 0


def test_packed_pieces(spark, folder):
    path = os.path.join(folder, packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = TEXTS + random_texts(300) + ["word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, byte_bpe.load_merges(path), with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [x for r in pieces for x in r["token_ids"]] == ids
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert all(r["length"] == 2048 for r in pieces[1:]) and (len(ids) > 2048 or len(pieces) == 1)
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], dtype="<u4").tobytes())
    for pieces in by_sequence.values():
        place = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == place
            place += r["length"]
        assert place <= 2048


def test_splits_of_one_length_each(spark, folder):
    """Documents of 1,100 tokens share sequences with those of 900 from other splits."""
    docs = spark.range(400, numPartitions=4).selectExpr("id AS doc_id", "repeat(' the', if(id < 200, 1099, 899)) AS text")
    rows = packing.pack_documents(docs, byte_bpe.load_merges(os.path.join(folder, packing.TOKENIZER))).collect()
    assert sorted({r["length"] for r in rows}) == [900, 1100]
    assert len({r["sequence_id"] for r in rows}) == 200


def test_swaps_empty_a_sequence():
    """Best fit needs four bins for these sizes, exchanges get to three."""
    sizes = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = packing.pack_sizes(sizes, 10)
    assert sorted(i for b in bins for i in b) == list(range(7)) and len(bins) == 3
    start = [[0, 5], [1, 3], [2, 4], [6]]
    assert len(packing.swap_search(start, sizes, 10)) == 3


def test_random_sizes_fit():
    rng = np.random.default_rng(3)
    for top in (5, 40, 100):
        sizes = rng.integers(1, top + 1, 300)
        bins = packing.pack_sizes(sizes, 100)
        assert sorted(i for b in bins for i in b) == list(range(300))
        assert all(sizes[b].sum() <= 100 for b in bins)
        assert len(bins) <= len(packing.best_fit(sizes, 100))
