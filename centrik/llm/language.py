"""Language identification by prediction with partial matching (PPM).

Each language has a tree of byte contexts of up to four bytes with the counts
seen after them. A byte costs what the longest known context says; where a
context has not seen the byte, its escape probability is paid and the next
shorter context asked. A text's language is the one whose frozen counts code
it in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.llm.batches import column_values, map_text
from centrik.sources.tables import read_table

ORDER = 4
UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400  # documents a language is learned from, about
TABLE_BITS = 20
SLICE_BYTES = 1 << 20  # text that is scored at once; every byte takes some 60 bytes of memory
FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths in bits for all languages side by side, by context length.

    `symbols[k]` are sorted keys of k context bytes and the next byte,
    `bits[k]` their costs (infinite where a language has not seen it);
    `contexts[k]` and `escapes[k]` the same for leaving a context. `known_keys`
    and `known_bits` hold finished costs of frequent five-byte strings.
    """

    languages: list[str]
    symbols: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    known_keys: np.ndarray
    known_bits: np.ndarray


def _keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the four before it in its text, as one number."""
    keys = data.astype(np.int64)
    for k in range(1, ORDER + 1):
        keys[k:] |= data[:-k].astype(np.int64) << (8 * k)
    for k in range(ORDER):  # nothing from the text before
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        keys[at] &= (1 << (8 * (k + 1))) - 1
    return keys


def _code_lengths(trees: ContextTrees, keys: np.ndarray) -> np.ndarray:
    """Bits of each key's last byte after its first four, per language."""
    cost = np.full((len(keys), len(trees.languages)), 8.0)
    for k in range(ORDER + 1):
        part = keys & ((1 << (8 * (k + 1))) - 1)
        at = np.searchsorted(trees.contexts[k], part >> 8).clip(max=len(trees.contexts[k]) - 1)
        cost += np.where((trees.contexts[k][at] == part >> 8)[:, None], trees.escapes[k][at], 0.0)
        at = np.searchsorted(trees.symbols[k], part).clip(max=len(trees.symbols[k]) - 1)
        seen = np.where((trees.symbols[k][at] == part)[:, None], trees.bits[k][at], np.inf)
        cost = np.where(np.isfinite(seen), seen, cost)
    return cost


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def train(samples: dict[str, list[str]]) -> ContextTrees:
    """Counts every context of each language's sample texts."""
    languages = sorted(samples)
    if not languages:
        return ContextTrees([], [], [], [], [], np.zeros(0), np.zeros(0))
    columns = [column_values(pc.utf8_lower(pa.array(samples[name] or [""], pa.string()))) for name in languages]
    keys = [_keys(*c) for c in columns]
    symbols, bits, contexts, escapes = [], [], [], []
    for k in range(ORDER + 1):
        counted = [np.unique(x & ((1 << (8 * (k + 1))) - 1), return_counts=True) for x in keys]
        symbol = np.unique(np.concatenate([x for x, _ in counted] + [np.zeros(1, np.int64)]))
        count = np.zeros((len(symbol), len(languages)))
        for i, (x, n) in enumerate(counted):
            count[np.searchsorted(symbol, x), i] = n
        context, first = np.unique(symbol >> 8, return_index=True)
        total = np.add.reduceat(count, first)
        kinds = np.add.reduceat((count > 0).astype(float), first)
        whole = total + kinds
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes.append(np.where(total > 0, -np.log2(kinds / whole), 0.0))
            bits.append(-np.log2(count / whole[np.searchsorted(context, symbol >> 8)]))
        bits[-1][count == 0] = np.inf
        symbols.append(symbol)
        contexts.append(context)
    empty = np.zeros(0)
    trees = ContextTrees(languages, symbols, bits, contexts, escapes, empty, empty)
    common, times = np.unique(np.concatenate(keys), return_counts=True)
    common = common[np.argsort(times, kind="stable")]  # the most frequent key of a slot is written last
    slots = _slots(common)
    known_keys = np.full(1 << TABLE_BITS, -1, dtype=np.int64)
    known_keys[slots] = common
    used = np.flatnonzero(known_keys >= 0)
    known_bits = np.zeros((len(known_keys), len(languages)), dtype=np.float32)
    known_bits[used] = _code_lengths(trees, known_keys[used])
    return ContextTrees(languages, symbols, bits, contexts, escapes, known_keys, known_bits)


def text_bits(trees: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Code length of each text in each language."""
    data, offsets = column_values(pc.utf8_lower(texts))
    out = np.zeros((len(texts), len(trees.languages)))
    if not len(data):
        return out
    keys = _keys(data, offsets)
    slots = _slots(keys)
    cost = trees.known_bits.take(slots, axis=0)
    rare = np.flatnonzero(trees.known_keys.take(slots) != keys)
    if len(rare):
        distinct, which = np.unique(keys[rare], return_inverse=True)
        cost[rare] = _code_lengths(trees, distinct).astype(np.float32)[which]
    full = np.flatnonzero(np.diff(offsets))
    out[full] = np.add.reduceat(cost, offsets[full], axis=0, dtype=np.float64)
    return out


def identify(
    docs: DataFrame, trees: ContextTrees, text_col: str = "text", keep: list[str] | None = None, lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """Adds `lang_pred` and `score`, the share of the best language among the
    probabilities that the code lengths stand for (or columns of other names).

    A null text or one without any letter is `und` with score 0; ties go to
    the language that comes first in the alphabet. Existing columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(trees))

    def score(texts: pa.Array) -> list[pa.Array]:
        trees = ContextTrees(**shared.value)
        letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if not trees.languages:
            return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
        bits = text_bits(trees, texts)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2((bits.min(axis=1)[:, None] - bits).clip(min=-1000)).sum(axis=1)
        names = [trees.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
        return [pa.array(names, pa.string()), pa.array(np.where(letters, share, 0.0))]

    return map_text(docs, text_col, score, [(lang_col, T.StringType()), (score_col, T.DoubleType())], keep, SLICE_BYTES)


def learn_languages(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ContextTrees:
    """Trains on about `sample_documents` texts of each value of `lang`, drawn
    by a hash of doc_id; a language with fewer is learned from all it has."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return train({})
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, sample_documents / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    samples: dict[str, list[str]] = {name: [] for name in counts}
    for row in usable.where(drawn).select("lang", "text").collect():
        samples[row["lang"]].append(row["text"])
    return train(samples)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that learning never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    apart = F.coalesce(held_out("doc_id", FOLDS, HELD_OUT_FOLD), F.lit(False))
    trees = learn_languages(docs.where(~apart))
    found = identify(docs, trees, keep=["doc_id"])
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
