"""Packs tokenised documents into training sequences of a fixed length.

The documents are tokenised and their pieces dealt evenly over tasks, so that
each gets the same mix of lengths however the table is ordered. A task packs its
pieces: best fit, longest first, then a local search that swaps documents between
sequences that are not full, so that the emptier ones lose tokens to the fuller
ones until they are empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.llm.batches import plain_strings, text_slices
from centrik.llm.byte_bpe import Vocabulary, encode_column, load_merges, share_encoder
from centrik.session import new_run_dir
from centrik.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
TASK_PIECES = 10_000  # pieces that a task packs together
NEIGHBOURS = 64  # sequences that an emptier one tries to give documents to
PASSES = 5  # times that all sequences with room try, as long as some succeed
SLICE_BYTES = 1 << 20  # text that is tokenised at once; every byte takes some 25 bytes of memory


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin it fits."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def _best_exchange(giver: list[int], taker: list[int], sizes: np.ndarray, room: int) -> tuple[tuple, tuple] | None:
    """The move, one-for-one, two-for-one or one-for-two exchange that fills
    `taker` most; None if nothing fits."""
    give = {int(sizes[i]): (i,) for i in giver}
    take = {int(sizes[i]): (i,) for i in taker}
    two = {int(sizes[a] + sizes[b]): (a, b) for a, b in combinations(_few_per_size(giver, sizes), 2)}
    back = {int(sizes[a] + sizes[b]): (a, b) for a, b in combinations(_few_per_size(taker, sizes), 2)}
    best, found = 0, None
    for givens, takens in ((give, {0: ()}), (give, take), (two, take), (give, back)):
        for g, given in givens.items():
            for t, taken in takens.items():
                if best < g - t <= room:
                    best, found = g - t, (given, taken)
        if best == room:
            break
    return found


def _few_per_size(items: list[int], sizes: np.ndarray) -> list[int]:
    """At most two items of each size: more cannot matter to a pair."""
    seen: dict[int, int] = {}
    out = []
    for i in items:
        seen[int(sizes[i])] = seen.get(int(sizes[i]), 0) + 1
        if seen[int(sizes[i])] <= 2:
            out.append(i)
    return out


def swap_search(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Exchanges items between bins with room, always towards the fuller one.

    Each step raises the sum of squared fills, so the search ends; it stops at
    once when no packing could have fewer bins.
    """
    load = {b: int(sizes[items].sum()) for b, items in enumerate(bins)}
    fewest = -(-int(sizes.sum()) // capacity)
    number = len(bins)
    for _ in range(PASSES):
        before = number, sum(x * x for x in load.values())
        with_room = sorted((b for b in load if bins[b] and load[b] < capacity), key=load.get)
        for giver in with_room:
            moved = True
            while moved and bins[giver] and number > fewest:
                moved = False
                others = [b for b in with_room if b != giver and load[giver] <= load[b] < capacity]
                for taker in sorted(others, key=load.get)[-NEIGHBOURS:]:
                    step = _best_exchange(bins[giver], bins[taker], sizes, capacity - load[taker]) if load[giver] <= load[taker] else None
                    if step:
                        given, taken = step
                        bins[giver] = [i for i in bins[giver] if i not in given] + list(taken)
                        bins[taker] = [i for i in bins[taker] if i not in taken] + list(given)
                        gain = int(sum(sizes[i] for i in given) - sum(sizes[i] for i in taken))
                        load[giver], load[taker] = load[giver] - gain, load[taker] + gain
                        moved = True
                        if not bins[giver]:
                            number -= 1
                            break
        if number <= fewest or before == (number, sum(x * x for x in load.values())):
            break
    return [items for items in bins if items]


def pack_sizes(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers, as few as the search finds."""
    return swap_search(best_fit(sizes, capacity), sizes, capacity)


def _pieces(total: int, capacity: int) -> list[int]:
    """Piece lengths of a document; only the first may be short."""
    first = total % capacity
    return ([first] if first else []) + [capacity] * (total // capacity)


def pack_documents(
    docs: DataFrame,
    vocab: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    A document is its token ids and then the id 0; a null text counts as
    empty, so every row has at least that id. Only documents longer than
    `capacity` are cut. Columns: the id, `piece`, `start` (ids of the document
    before the piece), `length`, `ids_crc32` (of the ids as little-endian
    32-bit numbers), `sequence_id`, `offset` (place in the sequence) and, if
    asked for, `token_ids`. Repeated rows and null ids are packed like others;
    other columns are left out.
    """
    spark = docs.sparkSession
    encoder = share_encoder(spark, vocab)
    src = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    fields = [T.StructField("piece", T.IntegerType()), *[T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")]]
    places = [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")]
    ids_field = [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] if with_ids else []
    cut = T.StructType([src.schema["id"], *fields, *ids_field])
    schema = T.StructType([T.StructField(id_col, src.schema["id"].dataType), *fields, *places, *ids_field])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_strings(batch.column(1))
            for a, b in text_slices(texts, SLICE_BYTES):
                ids, ends = encode_column(*encoder(), texts.slice(a, b - a))
                rows, found = [], []
                for row, (x, y) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    document = np.append(ids[x:y], np.int32(END_ID))
                    start = 0
                    for piece, size in enumerate(_pieces(len(document), capacity)):
                        part = document[start : start + size]
                        found.append((piece, start, size, zlib.crc32(part.tobytes()), part if with_ids else None))
                        rows.append(a + row)
                        start += size
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = [pa.array(list(c), t) for c, t in zip(zip(*found), types[: len(cut) - 1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names=cut.names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        bins = pack_sizes(table["length"].to_numpy(), capacity)
        table = table.take(pa.array([i for items in bins for i in items], pa.int64()))
        counts = np.array([len(items) for items in bins])
        length = table["length"].to_numpy()
        before = np.cumsum(length) - length
        sequence = np.repeat(np.arange(len(bins)) + (TaskContext.get().partitionId() << 33), counts)
        offset = before - before[np.repeat(np.cumsum(counts) - counts, counts)]
        columns = [*table.columns[:5], pa.array(sequence), pa.array(offset), *table.columns[5:]]
        yield from pa.table(columns, names=schema.names).combine_chunks().to_batches()

    path = new_run_dir(spark, "packing")
    src.mapInArrow(pieces, cut).write.parquet(path)
    stored = spark.read.schema(cut).parquet(path)
    return stored.repartition(max(1, -(-stored.count() // TASK_PIECES))).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, data_dir, "documents"), load_merges(path))
