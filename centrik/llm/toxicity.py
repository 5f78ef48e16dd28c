"""Toxicity scores from a support vector machine on string subsequences.

Two words are alike if they share letter sequences, even with other letters in
between, so an insult is recognised with a letter put in, left out or changed,
and with another ending. A set of landmark words spans the space (Nyström), in
which a linear machine separates insults from other words. As the kernel is an
inner product over subsequences, the trained machine folds into one table of
weights by subsequence, and no landmark is compared when texts are scored.

Labels are given for texts, not for words: the words that labelled toxic texts
share and clean texts lack start as insults, and each round the machine's
finds in toxic texts join them while its finds in clean texts count against.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.llm.batches import map_text, ragged_take
from centrik.llm.language import held_out
from centrik.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_FROM = 0.7
SAMPLE_TEXTS = 2500  # texts of each label that are learned from, at most about
TABLE_BITS = 20
DECAY = 0.9  # weight of each letter that a subsequence skips
LANDMARKS = 256
OTHER_WORDS = 12_000
ROUNDS = 3
# Letter positions of a subsequence after its first: three or four letters, of
# which up to two are skipped in between.
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4), (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4), (1, 2, 5), (1, 4, 5), (3, 4, 5)]
SPELLED_LETTERS = 4
WORDS_AT_ONCE = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by subsequence, a threshold, and what turns a text's strongest
    word and its sum of insults into a probability."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of all texts as codes of distinct words, the distinct words, and
    where each text's words begin. Words are lower case, letters only; a run of
    single letters ("i d l e") counts as one more word."""
    parts = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    offsets = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.values.dictionary_encode()
    codes = coded.indices.to_numpy()[offsets[0] : offsets[-1]].astype(np.int64)
    offsets = offsets - offsets[0]
    words = pc.replace_substring_regex(coded.dictionary, r"\PL+", "")
    single = np.append(np.append(False, pc.equal(pc.utf8_length(words), 1).to_numpy(zero_copy_only=False)[codes]), False)
    edges = np.flatnonzero(single[1:] != single[:-1])
    runs = [(a, b) for a, b in edges.reshape(-1, 2) if b - a >= SPELLED_LETTERS]
    if runs:
        joined, at = [], []
        for a, b in runs:
            for text in range(np.searchsorted(offsets, a, side="right") - 1, np.searchsorted(offsets, b, side="left")):
                x, y = max(a, offsets[text]), min(b, offsets[text + 1])
                if y - x >= SPELLED_LETTERS:
                    joined.append("".join(words.take(pa.array(codes[x:y])).to_pylist()))
                    at.append((x, text))
        codes = np.insert(codes, [x for x, _ in at], len(words) + np.arange(len(at)))
        offsets = offsets + np.searchsorted([t for _, t in at], np.arange(len(offsets)), side="left")
        words = pa.concat_arrays([words, pa.array(joined, pa.string())])
    return codes, words, offsets


def subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed subsequences of words with their weights (which make each word's
    squares sum to 1), and where each word's begin."""
    n = len(words)
    marked = pc.binary_join_element_wise("^", words, "$", "")
    points = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    ends = np.cumsum(pc.utf8_length(marked).to_numpy())
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(points))  # letters left in the word
    word = np.repeat(np.arange(n), np.diff(ends, prepend=0))
    found, where, weight = [], [], []
    for steps in STEPS:
        at = np.flatnonzero(room > steps[-1])
        code = points[at] + np.uint64(len(steps))
        for s in steps:
            code = code * np.uint64(0x100000001B3) + points[at + s]
        found.append(((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
        where.append(word[at])
        weight.append(np.full(len(at), DECAY ** (steps[-1] - len(steps)), dtype=np.float32))
    where_all, weight_all = np.concatenate(where), np.concatenate(weight)
    norm = np.sqrt(np.bincount(where_all, weight_all**2, minlength=n))
    return np.concatenate(found), weight_all / norm[where_all].astype(np.float32), where_all


def word_scores(weights: np.ndarray, bias: float, words: pa.Array) -> np.ndarray:
    """The machine's decision for each word, above 0 for insults."""
    scores = np.full(len(words), bias)
    for a in range(0, len(words), WORDS_AT_ONCE):
        part = words.slice(a, WORDS_AT_ONCE)
        found, weight, where = subsequences(part)
        scores[a : a + len(part)] += np.bincount(where, weights.take(found) * weight, minlength=len(part))
    return scores


def _text_features(scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """1, the strongest word, and the (damped) sum of insults of each text."""
    out = np.tile([1.0, -2.0, 0.0], (len(offsets) - 1, 1))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        each = scores[codes]
        out[full, 1] = np.maximum.reduceat(each, offsets[full])
        out[full, 2] = np.log1p(np.add.reduceat(each.clip(min=0), offsets[full]))
    return out


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic."""
    codes, words, offsets = split_words(texts)
    scores = word_scores(model.weights, model.bias, words)
    return 1 / (1 + np.exp(-(_text_features(scores, codes, offsets) @ model.scale).clip(-500, 500)))


def _fit_machine(words: pa.Array, insult: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, float]:
    """Squared-hinge machine in the space of the landmarks, folded into
    weights by subsequence."""
    found, weight, where = subsequences(words)
    order = np.argsort(where, kind="stable")
    found, weight, where = found[order], weight[order], where[order]
    bounds = np.searchsorted(where, np.arange(len(words) + 1))
    own = ragged_take(bounds[:-1], np.diff(bounds), landmarks)
    column = np.full(1 << TABLE_BITS, -1, dtype=np.int32)
    used = np.unique(found[own])
    column[used] = np.arange(len(used))
    table = np.zeros((len(used), len(landmarks)), dtype=np.float32)
    np.add.at(table, (column[found[own]], np.repeat(np.arange(len(landmarks)), np.diff(bounds)[landmarks])), weight[own])
    kernel = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for a in range(0, len(words), 500):
        x, y = bounds[a], bounds[min(a + 500, len(words))]
        hit = np.flatnonzero(column[found[x:y]] >= 0) + x
        if len(hit):
            rows, first = np.unique(where[hit], return_index=True)
            kernel[rows] = np.add.reduceat(table[column[found[hit]]] * weight[hit][:, None], first)
    values, vectors = np.linalg.eigh(kernel[landmarks].astype(np.float64))
    keep = values > 1e-4
    root = vectors[:, keep] / np.sqrt(values[keep])
    space = np.column_stack([kernel @ root, np.ones(len(words))])
    y = np.where(insult, 1.0, -1.0)
    cost = np.where(insult, len(y) / max(1, 2 * insult.sum()), len(y) / max(1, 2 * (~insult).sum())) ** 0.5
    w = np.zeros(space.shape[1])
    penalty = np.diag([0.3] * (space.shape[1] - 1) + [1e-6])
    for _ in range(30):
        active = y * (space @ w) < 1
        part = space[active] * cost[active][:, None]
        new = np.linalg.solve(part.T @ space[active] + penalty, part.T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    weights = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    weights[used] = table @ (root @ w[:-1])
    return weights, float(w[-1])


def _one_per_copy(codes: np.ndarray, offsets: np.ndarray, n_words: int) -> np.ndarray:
    """Texts without those that are near copies of an earlier one, which would
    make their chance words look like evidence."""
    rng = np.random.default_rng(1)
    full = np.flatnonzero(np.diff(offsets))
    least = np.array([np.minimum.reduceat(rng.permutation(n_words).astype(np.int32)[codes], offsets[full]) for _ in range(8)])
    seen: set[tuple[int, int, int]] = set()
    kept = []
    for text, signs in zip(full, least.T.tolist()):
        pairs = {(k, signs[k], signs[k + 1]) for k in range(0, 8, 2)}
        if not pairs & seen:
            kept.append(text)
        seen |= pairs
    return np.array(kept, dtype=np.int64)


def train(texts: list[str], toxic: np.ndarray, weight_clean: float = 1.0) -> ToxicityModel:
    """Learns from labelled texts; `weight_clean` says how many clean texts
    each given one stands for. Without texts of both labels, every score is
    the share of toxic ones."""
    nothing = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    share = (toxic.sum() + 0.5) / (toxic.sum() + weight_clean * (~toxic).sum() + 1)
    constant = ToxicityModel(nothing, -1.0, np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    if not toxic.any() or toxic.all():
        return constant
    codes, words, offsets = split_words(pa.array(texts, pa.string()))
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    distinct = pc.dictionary_encode(words)
    codes, words = distinct.indices.to_numpy()[codes].astype(np.int64), distinct.dictionary
    once = np.unique(text_of * len(words) + codes)
    chosen = np.zeros(len(texts), dtype=bool)
    chosen[_one_per_copy(codes, offsets, len(words))] = True
    once = once[chosen[once // len(words)]]
    bad = toxic[once // len(words)]
    n_bad, n_good = (chosen & toxic).sum(), (chosen & ~toxic).sum()
    in_bad = np.bincount(once[bad] % len(words), minlength=len(words))
    in_good = np.bincount(once[~bad] % len(words), minlength=len(words))
    # Likelihood ratio of a word's shares in toxic and clean texts.
    both = (in_bad + in_good) / max(1, n_bad + n_good)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.nan_to_num(in_bad * np.log(in_bad / n_bad / both)) + np.nan_to_num(in_good * np.log(in_good / n_good / both)))
    letters = pc.utf8_length(words).to_numpy() >= 3
    insults = np.flatnonzero(letters & (surprise > 12) & (in_bad >= 3) & (in_bad / n_bad > 10 * in_good / n_good))
    if not len(insults):
        return constant
    insults = insults[np.argsort(-surprise[insults], kind="stable")][:2000]
    rng = np.random.default_rng(2)
    known_good = np.flatnonzero(letters & (in_good > 0))
    others = rng.permutation(known_good)[:OTHER_WORDS]
    for turn in range(ROUNDS):
        others = np.setdiff1d(others, insults)
        chosen_words = np.concatenate([insults, others])
        marks = np.concatenate([insults[: LANDMARKS // 2], rng.permutation(others)[: LANDMARKS // 2]])
        place = {w: i for i, w in enumerate(chosen_words.tolist())}
        insult = np.arange(len(chosen_words)) < len(insults)
        weights, bias = _fit_machine(words.take(pa.array(chosen_words)), insult, np.array([place[w] for w in marks.tolist()]))
        scores = word_scores(weights, bias, words)
        if turn + 1 < ROUNDS:
            insults = np.union1d(insults, np.flatnonzero(letters & (scores > 0.5) & (in_good == 0) & (in_bad > 0)))
            insults = insults[np.argsort(-surprise[insults], kind="stable")][:4000]
            wrong = known_good[scores[known_good] > -0.5]
            others = np.union1d(others, wrong[np.argsort(-scores[wrong], kind="stable")][:OTHER_WORDS])
    features = _text_features(scores, codes, offsets)
    y, each = toxic.astype(float), np.where(toxic, 1.0, weight_clean)
    scale = np.zeros(3)
    for _ in range(50):  # logistic regression by Newton's method, lightly held back
        p = 1 / (1 + np.exp(-(features @ scale).clip(-30, 30)))
        slope = features.T @ (each * (y - p)) - 0.02 * scale
        bend = (features * (each * p * (1 - p))[:, None]).T @ features + 0.02 * np.eye(3)
        step = np.linalg.solve(bend, slope)
        scale = scale + step.clip(-2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(weights, bias, scale)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Trains on about `sample_texts` labelled documents of each label, drawn by
    a hash of doc_id; a label with fewer is learned from all it has."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = {k: min(1.0, sample_texts / n) for k, n in counts.items()}
    if not share:
        return train([], np.zeros(0, dtype=bool))
    limit = F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)) * 1_000_000
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))  # the same model, however the rows arrive
    toxic = np.array([r["toxic"] == 1 for r in rows], dtype=bool)
    weight_clean = share.get(1, 1.0) / share.get(0, 1.0)
    return train([r["text"] or "" for r in rows], toxic, weight_clean)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None, score_col: str = "score", predicted_col: str = "predicted"
) -> DataFrame:
    """Adds `score` (0 to 1) and `predicted` (1 from a score of 0.7 on), or
    columns of other names if given.

    Whole texts are scored; null and empty texts get the score of a text
    without words. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> list[pa.Array]:
        found = score_texts(ToxicityModel(**shared.value), texts)
        return [pa.array(found), pa.array((found >= TOXIC_FROM).astype(np.int32))]

    return map_text(docs, text_col, score, [(score_col, T.DoubleType()), (predicted_col, T.IntegerType())], keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(~held_out("doc_id", FOLDS, HELD_OUT_FOLD)))
    apart = F.coalesce(held_out("doc_id", FOLDS, HELD_OUT_FOLD), F.lit(False))
    return score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", apart.alias("held_out"), "score", "predicted")
