"""Line deduplication, near duplicates and chat snapshots against plain versions."""

import random

import numpy as np
import pyarrow as pa

from centrik.llm import chat, line_dedup, ngram_join


def test_repeated_windows_go(spark):
    passage = ["Line one here", "line two there", "", "line three", "line four"]
    texts = {
        1: "\n".join(["start", *passage, "end"]),
        2: "\n".join(["other", *passage, "last"]),
        3: "line one here\nline two there",  # too short for a window
        4: "a\na\na\na\na",  # repeats itself
        5: None,
        6: "",
        7: "\n".join(passage),
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, texts[1], 1)], "doc_id long, text string, lines int")
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs, removed_col="removed").collect()}
    assert len(rows) == 8
    for i in (1, 3, 5, 6, None):
        assert rows[i]["text"] == texts[i or 1] and rows[i]["removed"] == 0
    assert rows[2]["text"] == "other\n\nlast"
    assert rows[4]["text"] == "a\na\na\n"
    assert rows[7]["text"].strip() == ""


def test_passage_inside_running_text(spark):
    """A made-up passage set into two long lines is removed from the second."""
    rng = random.Random(2)

    def sentence():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(9)) + ". "

    shared = "".join(sentence() for _ in range(8))
    own = ["".join(sentence() for _ in range(4)) for _ in range(4)]
    docs = spark.createDataFrame([(1, own[0] + shared + own[1]), (2, own[2] + shared + own[3])], "doc_id long, text string")
    rows = dict(line_dedup.remove_repeated_lines(docs).collect())
    assert rows == {1: own[0] + shared + own[1], 2: own[2] + own[3]}
    assert "".join(line_dedup.split_lines(own[0] + "\n\n" + shared)) == own[0] + "\n\n" + shared


def test_passages_of_50_words_within_lines(spark):
    """Made-up passages of 50 to 60 words go from the middle of lines of any
    length, up to a few words at their ends; shorter phrases stay."""
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]

    phrase, rows, shared = words(12), [], {}
    for k in range(60):
        shared[k] = words(50 + k % 11)
        for copy, around in enumerate((3 + k, 200 - k)):
            rows.append((2 * k + copy, " ".join([*words(around), *shared[k], *words(around // 2), *phrase, *words(9)])))
    texts = dict(rows)
    found = dict(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    for k, passage in shared.items():
        assert found[2 * k] == texts[2 * k]
        left = found[2 * k + 1].split()
        assert len(set(left) & set(passage)) <= 24
        assert [w for w in texts[2 * k + 1].split() if w not in passage] == [w for w in left if w not in passage]


def copies(rng):
    """Made-up texts with exact copies, near copies and short texts."""
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    texts = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(3, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            near = list(base)
            for _ in range(rng.randint(0, 2)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("  ".join(near))
    return [*texts, None, "", " ", "one", "one", "one two three four", "one two three four"]


def plain_groups(texts):
    """Group and number of similar sets of every text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append(frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else None)
    distinct = list({s for s in sets if s})
    near = {s: [o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)] for s in distinct}
    group = {}
    for i, s in enumerate(sets):
        if s and s not in group:
            todo = [s]
            while todo:
                x = todo.pop()
                if x not in group:
                    group[x] = i
                    todo += near[x]
    return [(group[s], len(near[s])) if s else (i, 0) for i, s in enumerate(sets)]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    texts = copies(random.Random(4))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = plain_groups(texts)
    for size in (ngram_join.BUCKET, 4):  # 4: every larger group is split and compared in blocks
        monkeypatch.setattr(ngram_join, "BUCKET", size)
        rows = {r["doc_id"]: (r["class_id"], r["links"]) for r in ngram_join.near_duplicates(docs).collect()}
        assert [rows[i] for i in range(len(texts))] == want
    assert ngram_join.near_duplicates(docs.where("false")).count() == 0


def test_near_duplicates_among_texts_with_a_common_passage(spark):
    """Made-up texts whose longer part is one passage: hardly any unlike texts
    share a bucket through it, and near copies among them are still found."""
    rng = random.Random(8)

    def words(n):
        return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]

    passage, texts = words(60), []
    for _ in range(300):
        own = words(80)
        changed = [*own[:40], "changed", *own[41:]]
        texts += [" ".join(own + passage), " ".join(changed + passage)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: (r["class_id"], r["links"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert rows == {i: (i - i % 2, 1) for i in range(len(texts))}

    sets, offsets = ngram_join.shingle_sets(pa.array(texts))
    counted = spark.createDataFrame([(bytearray(sets[a:b].tobytes()),) for a, b in zip(offsets[:-1], offsets[1:])], "shingles binary")
    rare, _, _ = ngram_join.rarer_half(sets, offsets, ngram_join.shingle_ranks(counted))
    common, _ = ngram_join.shingle_sets(pa.array([" ".join(passage)]))
    assert not np.isin(rare, common).any()


def test_bit_maps_never_rule_out_similar_sets():
    rng = np.random.default_rng(6)
    for size in (1, 4, 9, 45, 400, 9000):
        base = np.unique(rng.integers(0, 1 << 32, size, dtype=np.uint32))
        near = np.unique(np.append(base[len(base) // 9 :], rng.integers(0, 1 << 32, len(base) // 9, dtype=np.uint32)))
        other = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        sets = [base, near, other]
        sizes = np.array([len(x) for x in sets])
        assert len(np.intersect1d(base, near)) >= 0.8 * len(np.union1d(base, near))
        found = ngram_join.maybe_similar(sizes, ngram_join.parity_maps(np.concatenate(sets), np.append(0, np.cumsum(sizes))))
        assert found[:2].all() and (found[2] == (size == 9000))  # maps tell little of very long sets


def test_bit_maps_grow_with_their_sets():
    """Long unlike sets are ruled out, and similar ones whose maps differ in length are not."""
    rng = np.random.default_rng(7)
    for size in (9, 1100, 4500, 9000):
        base = np.unique(rng.integers(0, 1 << 32, size, dtype=np.uint32))
        sets = [base, base[len(base) // 6 :], *(np.unique(rng.integers(0, 1 << 32, size, dtype=np.uint32)) for _ in range(3))]
        sizes = np.array([len(x) for x in sets])
        maps = ngram_join.sized_maps(np.concatenate(sets), np.append(0, np.cumsum(sizes)))
        assert (len(maps[0]) > len(maps[1])) == (size > 9)
        assert ngram_join.maybe_similar_sized(sizes, maps).tolist() == [True, True, False, False, False]


def test_snapshots_collapse(spark):
    """Made-up chats: 1 and 2 are snapshots of 3, 5 repeats 4."""
    turns = [(0, "user", "hi"), (1, "assistant", "hello <|im_end|>"), (2, "user", None), (3, "assistant", "bye")]
    rows = [(1, *t) for t in turns[:1]] + [(2, *t) for t in turns[:2]] + [(3, *t) for t in reversed(turns)] + [(3, *turns[0])]
    rows += [(c, 0, "user", "same") for c in (4, 5)] + [(6, 0, "user", "hi"), (6, 1, "assistant", "other")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_chats(table).collect()}
    assert sorted(found) == [3, 4, 6]
    assert found[3]["n_turns"] == 4
    assert found[3]["text"].count("<|im_end|>") == 4
    assert found[4]["text"] == "<|im_start|>user\nsame<|im_end|>\n"
    assert chat.format_chats(table.where("false")).count() == 0


def test_two_texts_under_one_id_stay_apart(spark):
    """Of two made-up texts with one id, only the one that repeats a passage loses it."""
    passage, own = "line a\nline b\nline c\n", "mine one\nmine two\nmine three\n"
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, own), (2, own)], "doc_id long, text string")
    assert sorted(map(tuple, line_dedup.remove_repeated_lines(docs).collect())) == [(1, passage), (2, ""), (2, own), (2, own)]


def test_line_dedup_of_no_documents(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bits_of_repeated_hashes(spark):
    rng = random.Random(3)
    hashes = [rng.randint(-(1 << 63), (1 << 63) - 1) for _ in range(9000)]
    bits = line_dedup.repeated_bits(spark.createDataFrame([(h,) for h in hashes[:6000]], "hash1 long"))
    found = line_dedup.may_repeat(bits, np.array(hashes))
    assert found[:6000].all() and found[6000:].mean() < 0.2
