"""Near-duplicate texts by a chosen-path join on word shingles.

A text is the set of its five-word shingles; two texts are linked if their sets
have a Jaccard similarity of 0.8 or more. Each run splits the sets into buckets
by sampled shingles, chosen with one hash for all, so that similar sets tend to
choose the same. Only the rarer half of a set's shingles can be chosen: similar
sets share most of that half too, while a passage that many unlike texts share
fills no bucket. A bucket that is too large for one task is split again by
further shingles, then of the whole set. Within small buckets, short bit maps
first rule out sets that differ too much from all others; the rest are compared
pair by pair, and what a bucket finds leaves it as links to one member per group.
Runs repeat the sampling until links are missed hardly ever; connected groups are
then compared once more in full, which counts every text's links and finds those
that sampling missed.

Equal sets are one item throughout, however many copies there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.llm.batches import column_values, plain_strings, ragged_take, scramble, text_slices
from centrik.llm.line_dedup import may_repeat, repeated_bits
from centrik.session import new_run_dir
from centrik.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
MISSED = 1e-4  # chance that a pair at the threshold shares no bucket in any run
RUNS = math.ceil(-math.log(MISSED))  # similar sets choose one shared shingle or more a run on average
COUNTER_BITS = 18  # shingles are counted together by so many leading bits
COUNTER_PARTS = 16  # tasks that add up the counters
BUCKET = 1500  # sets that one task compares with each other
LEVELS = 4  # splits of a large bucket before it is compared in blocks
MAP_BITS = 1024  # least length of the bit maps that rule out unlike sets
MOST_MAP_BITS = 1 << 17  # 16 kB, for texts of 130 thousand shingles
SLICE_BYTES = 1 << 20  # text that is hashed at once


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit shingle hashes of each text, end to end, and where each
    text's begin. Words are what white space separates; a text of fewer than
    five words is one shingle, and one without words has none."""
    data, offsets = column_values(texts)
    white = np.zeros(256, dtype=bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    inner = ~white[data]
    before = np.append(False, inner[:-1])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inner & ~before)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    # A word's hash is the sum of its bytes, each scrambled with its place.
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    letters = scramble((place.astype(np.uint64) << np.uint64(8)) | data[starts[0] :]) * inner[starts[0] :]
    word = scramble(np.add.reduceat(letters, starts - starts[0]))
    first = np.searchsorted(starts, offsets)  # each text's words
    counts = np.diff(first)
    text = np.repeat(np.arange(len(texts)), counts)
    left = first[1:][text] - np.arange(len(word))  # words from here to the text's end
    shingle = np.zeros(len(word), dtype=np.uint64)
    for k in range(WORDS):
        at = np.flatnonzero(left > k)
        shingle[at] = scramble(shingle[at] + word[at + k] + np.uint64(k))
    whole = (left >= WORDS) | ((counts[text] < WORDS) & (left == counts[text]))
    keys = np.unique((text[whole].astype(np.uint64) << np.uint64(32)) | (shingle[whole] >> np.uint64(32)))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts) + 1))


def _flat_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a binary column, end to end, and where each set's begin."""
    data, offsets = column_values(column)
    return data.view(np.uint32), offsets // 4


def shingle_ranks(sets: DataFrame) -> np.ndarray:
    """How common shingles are in all rows of the column `shingles`, as a rank
    for each value of their leading bits. Its size does not grow with the data."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for a, b in text_slices(batch.column(0), SLICE_BYTES):
                shingles, _ = _flat_sets(batch.column(0).slice(a, b - a))
                counts += np.bincount(shingles >> np.uint32(32 - COUNTER_BITS), minlength=len(counts))
        if counts.any():
            parts = [part.tobytes() for part in np.split(counts, COUNTER_PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTER_PARTS, dtype=np.int32)), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    total = np.zeros((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), dtype=np.int64)
    for part, counts in sets.select("shingles").mapInArrow(count, schema).repartition(COUNTER_PARTS, "part").mapInArrow(add, schema).collect():
        total[part] = np.frombuffer(counts, dtype=np.int64)
    return (64 * np.log2(1 + total.ravel())).astype(np.uint16)


def rarer_half(sets: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The less common half of each set, where each begins, and how many of its
    shingles a similar set has in its own half at least.

    All sets are cut in the same order of shingles, and a similar set lacks a
    fifth of a set's shingles at most.
    """
    sizes = np.diff(offsets)
    which = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    rank = ranks[sets >> np.uint32(32 - COUNTER_BITS)].astype(np.uint64)
    ordered = np.sort((which << np.uint64(44)) | (rank << np.uint64(32)) | sets)
    half = (sizes + 1) // 2
    rare = np.arange(len(sets)) - np.repeat(offsets[:-1], sizes) < np.repeat(half, sizes)
    return (ordered[rare] & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.append(0, np.cumsum(half)), half - (1 - SIMILARITY) * sizes


def parity_maps(sets: np.ndarray, offsets: np.ndarray, bits: int = MAP_BITS) -> np.ndarray:
    """A bit map for each set: whether an odd number of its shingles falls on each
    bit. Two maps never differ in more bits than their sets do in shingles."""
    n = len(offsets) - 1
    at = np.repeat(np.arange(n) * bits, np.diff(offsets)) + (sets & np.uint32(bits - 1))
    odd = np.bincount(at, minlength=n * bits) & 1
    return np.packbits(odd.astype(bool).reshape(n, bits), axis=1)


def sized_maps(sets: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A bit map for each set with a bit or more for each of its shingles, as a
    short one tells little of a long set. Lengths are powers of two."""
    sizes = np.diff(offsets)
    bits = np.clip(1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), MAP_BITS, MOST_MAP_BITS)
    maps = [b""] * len(sizes)
    for length in np.unique(bits).tolist():
        at = np.flatnonzero(bits == length)
        rows = parity_maps(sets[ragged_take(offsets[:-1], sizes, at)], np.append(0, np.cumsum(sizes[at])), length)
        for i, row in zip(at.tolist(), rows):
            maps[i] = row.tobytes()
    return maps


def maybe_similar(sizes: np.ndarray, maps: np.ndarray, first: int | None = None) -> np.ndarray:
    """Whether each set may be similar to another one, by their sizes and maps.
    With `first`, one of the two must be among so many first sets."""
    words, found = maps.view(np.uint64), np.zeros(len(sizes), dtype=bool)
    first = len(sizes) if first is None else first
    step = min(64, max(1, (1 << 21) // max(1, words.size)))
    for a in range(0, first, step):
        b = min(a + step, first)
        differ = np.bitwise_count(words[a:b, None] ^ words).sum(axis=2, dtype=np.int64)
        close = differ <= (sizes[a:b, None] + sizes) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9
        own = np.arange(b - a)
        close[own, a + own] = False
        found[a:b] |= close.any(axis=1)
        found |= close.any(axis=0)
    return found


def maybe_similar_sized(sizes: np.ndarray, maps: list[bytes]) -> np.ndarray:
    """`maybe_similar` for `sized_maps`. Of two similar sets, one map is at most
    twice as long as the other; its halves are then laid over each other."""
    lengths, found = np.array([len(m) for m in maps]), np.zeros(len(sizes), dtype=bool)
    for length in set(lengths.tolist()):
        own, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        rows = np.frombuffer(b"".join([maps[i] for i in own]), dtype=np.uint8).reshape(-1, length)
        if len(longer):
            halves = np.frombuffer(b"".join([maps[i] for i in longer]), dtype=np.uint8).reshape(-1, 2, length)
            rows = np.concatenate([rows, halves[:, 0] ^ halves[:, 1]])
        both = np.append(own, longer)
        found[both] |= maybe_similar(sizes[both], rows, len(own))
    return found


def choose(sets: np.ndarray, offsets: np.ndarray, paths: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next steps of sets from their paths: (set, new path). Each shingle is
    chosen with a chance of 1 / `shared`, the number that a similar set has too
    at least, by a hash of path and shingle."""
    sizes = np.diff(offsets)
    step = scramble(np.repeat(paths, sizes) + scramble(sets.astype(np.uint64)))
    limit = np.minimum(2.0**64 / np.maximum(shared, 0.5), 2.0**64 - 2048).astype(np.uint64)
    at = np.flatnonzero(step < np.repeat(limit, sizes))
    return np.searchsorted(offsets, at, side="right") - 1, scramble(step[at])


def links(sets: list[np.ndarray], side: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later sets whose similarity reaches the threshold.

    `side`, if given, holds a block number per set, and only sets of different
    blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ends = np.cumsum(sizes[order])
    starts = ends - sizes[order]
    values, which = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    here = np.zeros(len(values), dtype=bool)
    for k, i in enumerate(order[:-1]):
        upto = np.searchsorted(sizes[order], sizes[i] / SIMILARITY + 1e-9, side="right")  # longer ones cannot be similar
        if upto <= k + 1:
            continue
        own = which[starts[k] : ends[k]]
        here[own] = True
        common = np.add.reduceat(here[which[starts[k + 1] : ends[upto - 1]]], starts[k + 1 : upto] - starts[k + 1], dtype=np.int64)
        here[own] = False
        others = order[k + 1 : upto]
        close = common >= SIMILARITY * (sizes[i] + sizes[others] - common) - 1e-9
        if side is not None:
            close &= side[others] != side[i]
        if close.any():
            yield i, others[close]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with the same first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[0].column(0)[0].as_py() != int(key[a]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), dtype=np.uint32) for s in column]


def _maybe_similar_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, item, size, map) to (bucket, item), without items that no other
    of their bucket can be similar to."""
    held: list[pa.Table] = []

    def rows() -> Iterator[pa.RecordBatch]:
        yield from pa.concat_tables(held).combine_chunks().to_batches()
        held.clear()

    for bucket in _groups(batches):
        found = maybe_similar_sized(bucket.column(2).to_numpy().astype(np.int64), bucket.column(3).to_pylist())
        if found.any():
            held.append(bucket.select([0, 1]).filter(pa.array(found)))
        if len(held) == 5000:
            yield from rows()
    if held:
        yield from rows()


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, item, shingles) to links (item, smallest item of its group)."""
    for bucket in _groups(batches):
        items = bucket.column(1).to_numpy()
        parent = np.arange(len(items))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i, others in links(_sets(bucket.column(2))):
            for j in others.tolist():
                a, b = root(i), root(j)
                if a != b:
                    parent[max(a, b, key=items.item)] = min(a, b, key=items.item)
        top = np.array([root(i) for i in range(len(items))])
        at = np.flatnonzero(items[top] != items)
        if len(at):
            yield pa.RecordBatch.from_arrays([pa.array(items[at]), pa.array(items[top[at]])], names=["a", "b"])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, item, shingles, block) to the number of links of each item; a
    bucket of two blocks counts only links between them."""
    for bucket in _groups(batches):
        block = bucket.column(3).to_numpy()
        count = np.zeros(len(block), dtype=np.int64)
        for i, others in links(_sets(bucket.column(2)), block if block[0] >= 0 else None):
            count[i] += len(others)
            count[others] += 1
        yield pa.RecordBatch.from_arrays([bucket.column(1).combine_chunks(), pa.array(count)], names=["item", "links"])


def _in_blocks(members: DataFrame, bucket: str, most: int) -> DataFrame:
    """(bucket, item) to buckets of at most about `most` items, so that every
    two items of a bucket still meet: a large one is dealt into blocks, and
    each two blocks (and each block) are a bucket. `block` tells two blocks
    apart and is -1 for one."""
    sizes = members.groupBy(bucket).agg(F.count("*").alias("n")).select(F.col(bucket).alias("key"), F.ceil(F.col("n") * 2 / most).cast("int").alias("blocks"))
    dealt = members.join(sizes.where("blocks > 2"), F.col(bucket) == F.col("key"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("item", F.lit(7)), F.col("blocks")).cast("int")
    pairs = dealt.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = F.xxhash64(bucket, F.least("block", "other"), F.greatest("block", "other"))
    return pairs.select(met.alias("bucket"), "item", F.when(F.col("block") != F.col("other"), F.col("block")).otherwise(-1).alias("block"))


def _once(buckets: DataFrame, bucket: str) -> DataFrame:
    """One of all buckets with the same items, from (bucket, n, members); runs
    often find the same ones again."""
    return buckets.groupBy("n", "members").agg(F.min(bucket).alias(bucket)).select(bucket)


def _with_shingles(spark: SparkSession, buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Joins shingles and brings each bucket's rows together in order."""
    extra = [c for c in buckets.columns if c not in ("bucket", "item")]
    return buckets.join(sets.select("item", "shingles"), "item").select("bucket", "item", "shingles", *extra).repartition("bucket").sortWithinPartitions("bucket", "item")


def _hardly_others(sets: DataFrame, needed: DataFrame) -> DataFrame:
    """The rows of `sets` that a join with `needed` on id and set1 can use, and few
    others, found without a shuffle by a table of bits of bounded size."""
    key = F.xxhash64("id", "set1").alias("hash1")
    wanted, names = sets.sparkSession.sparkContext.broadcast(repeated_bits(needed.select(key))), sets.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = may_repeat(wanted.value, batch.column(batch.num_columns - 1).to_numpy())
            yield batch.select(names).filter(pa.array(found))

    return sets.select("*", key).mapInArrow(run, sets.schema)


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connect(edges: DataFrame, path: str) -> DataFrame:
    """Connected components as (item, top), top being the smallest item of its
    component, by alternating large and small stars; every round is written to
    `path`, so that none depends on those before it."""
    spark = edges.sparkSession
    now = _saved(edges.distinct(), f"{path}/0")
    before, turn = None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("item"), F.col("b").alias("top"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        turn += 1
        large = _saved(large.distinct(), f"{path}/{turn}")  # every link goes from larger to smaller
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        small = large.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        turn += 1
        now = _saved(small.union(least.select("u", "m")).distinct(), f"{path}/{turn}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's group of near duplicates: id, `class_id` (the smallest
    id of its group), `copies` (documents with the same shingles, itself
    included) and `links` (different shingle sets similar to its own).

    Ids must be whole numbers. Documents without words, null texts included,
    are groups of their own; rows without an id are left out, and rows that
    share an id give a row each.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "ngram-join")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, text) to the text's shingles and their hash."""
        for batch in batches:
            texts = plain_strings(batch.column(1))
            for a, b in text_slices(texts, SLICE_BYTES):
                sets, offsets = shingle_sets(texts.slice(a, b - a))
                raw = [sets[x:y].tobytes() for x, y in zip(offsets[:-1], offsets[1:])]
                names = np.frombuffer(b"".join([hashlib.blake2b(s, digest_size=16).digest() for s in raw]), dtype=np.int64).reshape(-1, 2)
                columns = [batch.column(0).slice(a, b - a), *[pa.array(names[:, k].copy()) for k in range(2)], pa.array(raw, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "set1", "set2", "shingles"])

    src = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    texts = _saved(src.mapInArrow(shingled, "id long, set1 long, set2 long, shingles binary"), f"{path}/texts")
    # The document with the smallest id stands for all with the same set.
    worded = texts.where(F.length("shingles") > 0)
    same = _saved(worded.groupBy("set1", "set2").agg(F.min("id").alias("item"), F.count("*").alias("copies")), f"{path}/same")
    key = ["id", "set1", "set2"]
    items = same.select(F.col("item").alias("id"), "set1", "set2")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(item, shingles, paths) to (item, paths), one step further."""
        for batch in batches:
            sizes = np.array([len(s.as_buffer()) // 4 for s in batch.column(1)], dtype=np.int64)
            shingles = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32)
            before = batch.column(2)
            item = np.repeat(np.arange(len(sizes)), pc.list_value_length(before).to_numpy())
            each = shingles[ragged_take(np.cumsum(sizes) - sizes, sizes, item)]
            which, step = choose(each, np.append(0, np.cumsum(sizes[item])), before.flatten().to_numpy().view(np.uint64), SIMILARITY * sizes[item])
            ends = np.searchsorted(item[which], np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(step.view(np.int64)))], names=["item", "paths"])

    ranks = shingle_ranks(worded)

    def first_chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, set1, set2, shingles) to the set's size, its map and the first
        buckets of all runs."""
        runs = scramble(np.arange(1, RUNS + 1, dtype=np.uint64))
        for batch in batches:
            for a, b in text_slices(batch.column(3), SLICE_BYTES):
                whole = _flat_sets(batch.column(3).slice(a, b - a))
                rare, offsets, shared = rarer_half(*whole, ranks)
                which, step = (np.concatenate(x) for x in zip(*[choose(rare, offsets, np.full(b - a, run), shared) for run in runs]))
                order = np.argsort(which, kind="stable")
                ends = np.searchsorted(which[order], np.arange(b - a + 1)).astype(np.int32)
                paths = pa.ListArray.from_arrays(pa.array(ends), pa.array(step[order].view(np.int64)))
                columns = [pa.array(np.diff(whole[1]).astype(np.int32)), pa.array(sized_maps(*whole), pa.binary()), paths]
                yield pa.RecordBatch.from_arrays([*[batch.column(i).slice(a, b - a) for i in range(3)], *columns], names=[*key, "size", "map", "paths"])

    begun = worded.select(*key, "shingles").mapInArrow(first_chosen, "id long, set1 long, set2 long, size int, map binary, paths array<long>")
    firsts = _saved(begun.join(items, key).dropDuplicates(key).select(F.col("id").alias("item"), "size", "map", "paths"), f"{path}/firsts")
    paths = _saved(firsts.select(F.explode("paths").alias("path"), "item"), f"{path}/paths-0")
    members_met = F.count("*").alias("n"), F.bit_xor(F.xxhash64("item")).alias("members")
    compared, sets = None, None
    for level in range(LEVELS + 1):
        buckets = _saved(paths.groupBy("path").agg(*members_met).where("n > 1"), f"{path}/buckets-{level}")
        once = _once(buckets.where(F.col("n") <= BUCKET), "path")
        mapped = paths.join(once, "path").select(F.col("path").alias("bucket"), "item").join(firsts.select("item", "size", "map"), "item")
        together = mapped.select("bucket", "item", "size", "map").repartition("bucket").sortWithinPartitions("bucket", "item")
        small = _saved(together.mapInArrow(_maybe_similar_items, "bucket long, item long"), f"{path}/small-{level}")
        large = _saved(paths.join(buckets.where(F.col("n") > BUCKET).select("path"), "path"), f"{path}/large-{level}")
        compared = small if compared is None else compared.union(small)
        if sets is None:  # of the many texts without any neighbour, nothing more is read
            needed = small.select("item").union(large.select("item")).distinct().join(same, "item").select(F.col("item").alias("id"), "set1", "set2")
            needed = _saved(needed, f"{path}/needed")
            sets = _saved(_hardly_others(worded.select(*key, "shingles"), needed).join(needed, key).dropDuplicates(key).select(F.col("id").alias("item"), "shingles"), f"{path}/sets")
        if large.isEmpty():
            break
        further = large.groupBy("item").agg(F.collect_list("path").alias("paths")).join(sets, "item").select("item", "shingles", "paths")
        nexts = further.mapInArrow(chosen, "item long, paths array<long>")
        paths = _saved(nexts.select(F.explode("paths").alias("path"), "item"), f"{path}/paths-{level + 1}")
    else:
        compared = compared.union(_in_blocks(large, "path", BUCKET).select("bucket", "item"))
    # Without the items that their maps ruled out, more buckets are the same.
    compared = compared.join(_once(compared.groupBy("bucket").agg(*members_met), "bucket"), "bucket")
    found = _with_shingles(spark, compared, sets).mapInArrow(_bucket_links, "a long, b long")
    groups = _saved(connect(found, f"{path}/stars"), f"{path}/groups")
    tops = groups.select(F.col("top").alias("item"), "top").distinct()
    members = _in_blocks(groups.union(tops), "top", BUCKET)
    counted = _with_shingles(spark, members, sets).mapInArrow(_count_links, "item long, links long").groupBy("item").agg(F.sum("links").alias("links"))
    classes = same.join(groups, "item", "left").join(counted, "item", "left").select(
        F.col("set1").alias("s1"), F.col("set2").alias("s2"), F.coalesce("top", "item").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links")
    )
    joined = texts.select(*key).join(classes, (F.col("set1") == F.col("s1")) & (F.col("set2") == F.col("s2")), "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("links", F.lit(0)).alias("links"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group, copies and links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
