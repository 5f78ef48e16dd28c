"""Helpers for Arrow batches inside tasks and for column names around them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 20


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that `df` does not have yet, compared without case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def text_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about `max_bytes` of text each.

    One longer text forms a range of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def plain_strings(column: pa.Array) -> pa.Array:
    """The column as 32-bit-offset strings, with null as the empty text."""
    if column.type != pa.string():
        column = column.cast(pa.string())
    return column.fill_null("")


def column_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset where each row starts
    (one more than rows)."""
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offs - offs[0]
    return np.frombuffer(data, dtype=np.uint8)[offs[0] : offs[-1]], offs - offs[0]


def ragged_take(offsets: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Flat positions of the items of `rows`, where row r holds `lengths[r]`
    items from `offsets[r]` on."""
    n = lengths[rows]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(offsets[rows] - (ends - n), n) + np.arange(total)


def scramble(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: the sum of its bytes, each scrambled with
    its place. `offsets` has one entry more than words; an empty word is 0."""
    out = np.zeros(len(offsets) - 1, dtype=np.uint64)
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes)
    if len(full):
        place = np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], sizes)
        letters = scramble((place.astype(np.uint64) << np.uint64(8)) | data[offsets[0] : offsets[-1]])
        out[full] = scramble(np.add.reduceat(letters, offsets[full] - offsets[0]))
    return out


BEST = "query_id long, best array<struct<minus: double, id: long>>"


def best_batch(query_ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row per query with what one task found for it: (ids, scores)."""
    ends = np.append(0, np.cumsum([len(ids) for ids, _ in found])).astype(np.int32)
    ids, scores = (np.concatenate([f[i] for f in found]) for i in range(2))
    pairs = pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids)], names=["minus", "id"])
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.ListArray.from_arrays(pa.array(ends), pairs)], names=["query_id", "best"])


def merge_best(found: DataFrame, k: int, id_col: str) -> DataFrame:
    """The k best of all tasks per query: query_id, rank, the id and score. Each
    task gives k at most, so a query's lists are short."""
    every = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    ranked = every.select("query_id", F.posexplode("best").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias(id_col), (-F.col("one.minus")).alias("score"))


def map_text(
    df: DataFrame,
    text_col: str,
    score: Callable[[pa.Array], list[pa.Array]],
    added: list[tuple[str, T.DataType]],
    keep: list[str] | None = None,
    slice_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Appends columns computed from whole texts, slice by slice.

    `score` gets a non-null string array and returns one array per added
    column. `keep` names the columns of `df` to return (all by default); an
    added column replaces one of the same name.
    """
    new = {name.lower() for name, _ in added}
    kept = [c for c in (keep if keep is not None else df.columns) if c.lower() not in new]
    text = fresh_name(df, "text_to_map")
    src = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("string").alias(text))
    schema = T.StructType([src.schema[c] for c in kept] + [T.StructField(n, t) for n, t in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_strings(batch.column(len(kept)))
            for a, b in text_slices(texts, slice_bytes):
                columns = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(columns + score(texts.slice(a, b - a)), names=schema.names)

    return src.mapInArrow(run, schema)
