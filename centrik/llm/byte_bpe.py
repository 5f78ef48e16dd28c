"""Byte-level BPE over whole columns of text.

Texts are cut into pieces as the usual split pattern of byte-level BPE does
(contractions, words, numbers, other signs, white space), but without a
regular expression: every codepoint gets a class, every class is a transition
function of a small automaton, and as composing functions is associative, a
blocked scan gives the automaton's state at every character at once. Each
distinct piece of a slice of the table is merged once, all pieces of a length
together, and the ids are then laid out in the order of the texts.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from centrik.llm.batches import column_values, map_text, ragged_take
from centrik.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Character classes after a look at the next characters.
LETTER, NUMBER, SIGN, BLANK, SPACE, INNER_SPACE, SHORT, LONG = range(8)
# BLANK: a plain space that joins the piece after it; SPACE: white space that
# starts a piece; INNER_SPACE: white space that continues one; SHORT and LONG:
# an apostrophe that may begin a contraction of one or two letters.
FIRST = 8  # added to the class of a text's first character
# States: what the piece so far is.
IN_LETTERS, IN_NUMBER, IN_SIGNS, AFTER_BLANK, IN_SPACE, ONE_LEFT, TWO_LEFT, ENDED = range(8)

WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"
BLOCK = 64
NO_MERGE = np.iinfo(np.int32).max
LONGEST_TOGETHER = 64
SLICE_BYTES = 8 << 20  # text that is encoded at once; the more, the more words repeat


def _step(state: int, cls: int) -> tuple[int, bool]:
    """Next state, and whether a piece starts at the character."""
    if cls >= FIRST:
        return _step(ENDED, cls - FIRST)[0], True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return ENDED, False
    if cls == BLANK:
        return AFTER_BLANK, True
    if cls == SPACE:
        return IN_SPACE, True
    if cls == INNER_SPACE:
        return IN_SPACE, False
    if cls in (SHORT, LONG):
        if state in (IN_SIGNS, AFTER_BLANK):
            return IN_SIGNS, False
        return (ONE_LEFT if cls == SHORT else TWO_LEFT), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, SIGN: IN_SIGNS}[cls]
    return run, state not in (run, AFTER_BLANK)


@dataclass(frozen=True)
class Automaton:
    classes: np.ndarray  # per codepoint: LETTER, NUMBER, SIGN or SPACE
    step: np.ndarray  # [state, class] -> state
    starts: np.ndarray  # [state, class] -> a piece starts here
    extend: np.ndarray  # [function, class] -> function followed by the class
    compose: np.ndarray  # [function, function] -> first then second
    apply: np.ndarray  # [function, state] -> state


@lru_cache(maxsize=1)
def automaton() -> Automaton:
    classes = np.full(0x110000, SIGN, dtype=np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind == "L":
            classes[c] = LETTER
        elif kind == "N":
            classes[c] = NUMBER
    classes[[ord(c) for c in WHITE_SPACE]] = SPACE
    table = [[_step(s, c) for c in range(2 * FIRST)] for s in range(8)]
    step = np.array([[t[0] for t in row] for row in table], dtype=np.uint8)
    starts = np.array([[t[1] for t in row] for row in table], dtype=bool)
    same = tuple(range(8))
    number, todo = {same: 0}, [same]
    for f in todo:  # every function that classes can compose to
        for c in range(2 * FIRST):
            g = tuple(int(step[s, c]) for s in f)
            if g not in number:
                number[g] = len(number)
                todo.append(g)
    apply = np.array(todo, dtype=np.uint8)
    extend = np.array([[number[tuple(step[f, c])] for c in range(2 * FIRST)] for f in apply], dtype=np.int16)
    compose = np.array([[number[tuple(g[f])] for g in apply] for f in apply], dtype=np.int16)
    return Automaton(classes, step, starts, extend, compose, apply)


def _states_before(auto: Automaton, cls: np.ndarray) -> np.ndarray:
    """The automaton's state before every character."""
    n = len(cls)
    rows = -(-n // BLOCK)
    padded = np.zeros(rows * BLOCK, dtype=np.uint8)
    padded[:n] = cls
    columns = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    total = np.zeros(rows, dtype=np.int16)
    extend, step = auto.extend.ravel(), auto.step.ravel()
    for c in columns:
        total = extend.take((total << 4) | c)
    shift = 1  # each block's function composed with those of all blocks before it
    while shift < rows:
        total[shift:] = auto.compose[total[:-shift], total[shift:]]
        shift *= 2
    state = np.empty(rows, dtype=np.uint8)
    state[0] = ENDED
    state[1:] = auto.apply[total[:-1], ENDED]
    out = np.empty((BLOCK, rows), dtype=np.uint8)
    for k, c in enumerate(columns):
        out[k] = state
        state = step.take((state << 4) | c)
    return out.T.reshape(-1)[:n]


def piece_starts(auto: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces start, over texts laid end to end."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(heads) + 1, dtype=bool)
    first[np.searchsorted(heads, offsets)] = True  # the end counts as the start of a next text
    cls = auto.classes[points]
    is_space = cls == SPACE
    before_text = np.append(~is_space[1:], False) & ~first[1:]  # a character that is no white space follows
    after_space = np.append(False, is_space[:-1]) & ~first[:-1]
    cls[is_space & after_space & ~before_text] = INNER_SPACE
    cls[(points == 32) & before_text] = BLANK
    marks = np.flatnonzero(points == 39)
    if len(marks):
        ahead = np.append(points, [0, 0])
        ends = np.append(first, True)
        one = np.where(ends[marks + 1], 0, ahead[marks + 1])
        two = np.where(ends[marks + 1] | ends[marks + 2], 0, ahead[marks + 2])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        cls[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        cls[marks[long]] = LONG
    cls[first[:-1]] += FIRST
    return heads[auto.starts.ravel().take((_states_before(auto, cls) << 4) | cls)]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes and merges; merges are found by the pair of ids."""

    token_bytes: np.ndarray
    token_starts: np.ndarray
    token_lengths: np.ndarray
    byte_ids: np.ndarray
    whole: dict[bytes, int]  # pieces that are one token although merging does not make it
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray  # rank -> id of the merged token

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair, NO_MERGE where there is none."""
        key = (left.astype(np.int64) << 20) | right
        mask = len(self.pair_keys) - 1
        slot = _slot(key, mask)
        out = self.pair_ranks[slot]
        found = self.pair_keys[slot]
        todo = np.flatnonzero((found != key) & (found >= 0))
        out[found != key] = NO_MERGE
        while len(todo):
            slot_t = (slot[todo] + 1) & mask
            slot[todo] = slot_t
            found = self.pair_keys[slot_t]
            hit = found == key[todo]
            out[todo[hit]] = self.pair_ranks[slot_t[hit]]
            todo = todo[~hit & (found >= 0)]
        return out


def _slot(key: np.ndarray, mask: int) -> np.ndarray:
    return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & mask


def _vocabulary(tokens: dict[bytes, int], pairs: dict[tuple[int, int], int], merged: np.ndarray, keep_whole: bool) -> Vocabulary:
    size = max(tokens.values()) + 1
    by_id = [b""] * size
    for token, i in tokens.items():
        by_id[i] = token
    lengths = np.array([len(t) for t in by_id], dtype=np.int64)
    slots = 1 << 20
    keys, ranks = np.full(slots, -1, dtype=np.int64), np.full(slots, NO_MERGE, dtype=np.int32)
    todo = np.array([(a << 20) | b for a, b in pairs], dtype=np.int64)
    rank = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
    slot = _slot(todo, slots - 1)
    while len(todo):  # open addressing: the first of each free slot stays, the rest go one on
        free = keys[slot] < 0
        _, first = np.unique(np.where(free, slot, -1), return_index=True)
        put = first[free[first]]
        keys[slot[put]], ranks[slot[put]] = todo[put], rank[put]
        rest = np.ones(len(todo), dtype=bool)
        rest[put] = False
        todo, rank, slot = todo[rest], rank[rest], (slot[rest] + 1) & (slots - 1)
    vocab = Vocabulary(
        np.frombuffer(b"".join(by_id), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths,
        np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int32),
        {}, keys, ranks, merged,
    )
    if keep_whole:
        names = list(tokens)
        _, _, counts = merge_pieces(vocab, pa.array(names, pa.binary()))
        vocab.whole.update((names[i], tokens[names[i]]) for i in np.flatnonzero(counts > 1))
    return vocab


def load_ranks(path: str) -> Vocabulary:
    """A rank file: a token in base64 and its rank per line. Of all pairs of
    neighbours, the one whose joined bytes have the lowest rank merges first,
    and a piece that is itself a token stays whole."""
    with open(path, "rb") as lines:
        tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, map(bytes.strip, lines)))}
    pairs = {}
    for token, rank in tokens.items():
        for k in range(1, len(token)):
            left, right = tokens.get(token[:k]), tokens.get(token[k:])
            if left is not None and right is not None:
                pairs[left, right] = rank
    return _vocabulary(tokens, pairs, np.arange(max(tokens.values()) + 1, dtype=np.int32), keep_whole=True)


def load_merges(path: str) -> Vocabulary:
    """A tokenizer file in JSON: vocabulary and ordered merges, in which
    printable characters stand for the 256 bytes."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    vocab = model["vocab"]
    pairs = {}
    for rank, (a, b) in enumerate(merges):
        pairs.setdefault((vocab[a], vocab[b]), rank)
    merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int32)
    tokens = {bytes(signs[c] for c in t): i for t, i in vocab.items() if all(c in signs for c in t) and not t.startswith("<|")}
    return _vocabulary(tokens, pairs, merged, keep_whole=bool(model.get("ignore_merges")))


def _merge_same_length(vocab: Vocabulary, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merges pieces of one length, a row each; (rows, ids) as they finish."""
    done, rows = [], np.arange(len(ids))
    rank = vocab.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    while len(rows):
        width = ids.shape[1]
        if width == 1:
            done.append((rows, ids))
            break
        at = rank.argmin(axis=1)
        best = rank[np.arange(len(rows)), at]
        live = best != NO_MERGE
        if not live.all():
            done.append((rows[~live], ids[~live]))
            rows, ids, rank, at, best = rows[live], ids[live], rank[live], at[live], best[live]
        each = np.arange(len(rows))
        ids[each, at] = vocab.merged[best]
        columns = np.arange(width - 1)
        ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
        columns = columns[:-1]
        rank = np.take_along_axis(rank, columns + (columns > at[:, None]), axis=1)
        left = np.flatnonzero(at > 0)
        rank[left, at[left] - 1] = vocab.ranks(ids[left, at[left] - 1], ids[left, at[left]])
        right = np.flatnonzero(at < width - 2)
        rank[right, at[right]] = vocab.ranks(ids[right, at[right]], ids[right, at[right] + 1])
    return done


def _merge_long(vocab: Vocabulary, piece: bytes) -> np.ndarray:
    """Merges one long piece with a heap, in n log n steps."""
    ids = vocab.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
    ahead, back = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    known: dict[tuple[int, int], int] = {}

    def rank(a: int, b: int) -> int:
        if (a, b) not in known:
            known[a, b] = int(vocab.ranks(np.array([a]), np.array([b]))[0])
        return known[a, b]

    heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(ids[i], ids[i + 1])) != NO_MERGE]
    heapq.heapify(heap)
    while heap:
        r, i, a, b = heapq.heappop(heap)
        j = ahead[i]
        if ids[i] != a or j >= len(ids) or ids[j] != b:
            continue
        ids[i], ids[j] = int(vocab.merged[r]), -1
        ahead[i] = ahead[j]
        if ahead[j] < len(ids):
            back[ahead[j]] = i
        for x in (back[i], i):
            if x >= 0 and ahead[x] < len(ids) and (r := rank(ids[x], ids[ahead[x]])) != NO_MERGE:
                heapq.heappush(heap, (r, x, ids[x], ids[ahead[x]]))
    return np.array([i for i in ids if i >= 0], dtype=np.int32)


def merge_pieces(vocab: Vocabulary, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct pieces: flat ids, where each piece's start, how many."""
    offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2], dtype=np.uint8)
    sizes = np.diff(offsets)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    whole = np.zeros(len(pieces), dtype=bool)
    if vocab.whole:
        whole = pc.is_in(pieces, value_set=pa.array(list(vocab.whole), pa.binary())).to_numpy(zero_copy_only=False)
        ids = [vocab.whole[p] for p in pieces.filter(pa.array(whole)).to_pylist()]
        done.append((np.flatnonzero(whole), np.array(ids, dtype=np.int32)[:, None]))
    sizes[whole] = 0
    order = np.argsort(sizes, kind="stable")
    bounds = np.searchsorted(sizes[order], np.arange(1, LONGEST_TOGETHER + 2))
    for size, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), start=1):
        if a < b:
            rows = order[a:b]
            ids = vocab.byte_ids[data[offsets[rows][:, None] + np.arange(size)]]
            done += [(rows[r], x) for r, x in _merge_same_length(vocab, ids)]
    for row in order[bounds[-1] :]:
        done.append((np.array([row]), _merge_long(vocab, data[offsets[row] : offsets[row + 1]].tobytes())[None, :]))
    counts = np.zeros(len(pieces), dtype=np.int64)
    for rows, ids in done:
        counts[rows] = ids.shape[1]
    starts = np.cumsum(counts) - counts
    flat = np.empty(int(counts.sum()), dtype=np.int32)
    for rows, ids in done:
        flat[starts[rows][:, None] + np.arange(ids.shape[1])] = ids
    return flat, starts, counts


def encode_column(auto: Automaton, vocab: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text's begin (one more than
    texts)."""
    data, offsets = column_values(texts)
    starts = piece_starts(auto, data, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    codes = coded.indices.to_numpy()
    flat, first, counts = merge_pieces(vocab, coded.dictionary)
    ids = flat[ragged_take(first, counts, codes)]
    ends = np.append(0, np.cumsum(counts[codes]))
    return ids, ends[np.searchsorted(starts, offsets)]


def decode(vocab: Vocabulary, ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for."""
    return vocab.token_bytes[ragged_take(vocab.token_starts, vocab.token_lengths, ids)].tobytes()


def share_encoder(spark: SparkSession, vocab: Vocabulary) -> Callable[[], tuple[Automaton, Vocabulary]]:
    """Broadcasts the tables (a few MB, as large as the vocabulary) as plain
    arrays, which workers can read without this package."""
    shared = spark.sparkContext.broadcast((vars(automaton()), vars(vocab)))
    return lambda: (Automaton(**shared.value[0]), Vocabulary(**shared.value[1]))


def encode_texts(df: DataFrame, vocab: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Adds each text's token ids; a null text counts as empty and has none.

    Other columns stay, repeated rows are encoded each, and an existing column
    named `ids_col` is replaced.
    """
    encoder = share_encoder(df.sparkSession, vocab)

    def score(texts: pa.Array) -> list[pa.Array]:
        ids, ends = encode_column(*encoder(), texts)
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))]

    return map_text(df, text_col, score, [(ids_col, T.ArrayType(T.IntegerType()))], slice_bytes=SLICE_BYTES)


def token_digests(df: DataFrame, vocab: Vocabulary, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encodes each text, decodes the ids again, and adds `n_tokens`,
    `ids_sha256` (of the decimal ids joined by commas) and `decoded_sha256`
    (of the decoded bytes), which prove a round trip without moving the ids.

    A null text counts as empty. Existing columns of these names are replaced.
    """
    encoder = share_encoder(df.sparkSession, vocab)

    def score(texts: pa.Array) -> list[pa.Array]:
        auto, vocab = encoder()
        ids, ends = encode_column(auto, vocab, texts)
        names = [str(i) for i in range(len(vocab.token_lengths))]
        coded, back = [], []
        for a, b in zip(ends[:-1], ends[1:]):
            coded.append(hashlib.sha256(",".join([names[i] for i in ids[a:b].tolist()]).encode()).hexdigest())
            back.append(hashlib.sha256(decode(vocab, ids[a:b])).hexdigest())
        return [pa.array(np.diff(ends), pa.int64()), pa.array(coded, pa.string()), pa.array(back, pa.string())]

    return map_text(df, text_col, score, [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())], keep, SLICE_BYTES)


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document under the multilingual ranks."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    return token_digests(read_table(spark, data_dir, "documents"), load_ranks(path), keep=["doc_id"])
