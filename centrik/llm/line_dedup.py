"""Removes passages that repeat across documents, by windows of three lines.

Each document is a list of parts: its lines, cut further at places that a hash
of the words beside them selects, after sentences where it can. Only the words around a place decide
whether it is a cut, so a passage is cut alike wherever it stands, in running
text too. Every three consecutive lines are hashed, and so are the shortest runs
of three parts or more that have 20 words. Where such a window occurs more than
once in the whole table, only its first occurrence stays; the parts that later
occurrences cover are merged and removed.

Any 50 words in a row hold a window, so that no repeated passage of that length
is missed. Up to 12 words at either end of it can stay if no line begins or ends
there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.llm.batches import column_values, fresh_name, plain_strings, scramble, text_slices
from centrik.session import new_run_dir
from centrik.sources.tables import read_table

WINDOW = 3
LEAST_WORDS = 20  # words of a window that is not three whole lines
REACH = 12  # places between words of which one at least is a cut
SLICE_BYTES = 1 << 20  # text that is cut at once
PART_BITS = 8 * 4096  # of one of Spark's bitmaps
MOST_COPIED = 4_000_000  # ranges that are copied to all tasks, 8 bytes each
MOST_BITS = 1 << 30  # 128 MB, for 130 million repeated windows
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, one for each half of a hash


def _selected(words: np.ndarray, group: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Words before which their line is cut: of every 12 places between words
    of one line, a sentence's end if there is one, and that with the smallest
    hash of the words beside it."""
    n = len(words) - REACH
    if n < 1:
        return np.zeros(0, np.int64)
    beside = (scramble(words[1:] + scramble(words[:-1])) >> np.uint64(1)) | ((~sentence[1:]).astype(np.uint64) << np.uint64(63))
    last = np.uint64(0xFFFFFFFF)
    # The place in the lower half settles ties and tells which was smallest.
    least = (beside & ~last) | (last - np.arange(1, len(words), dtype=np.uint64))
    two = np.minimum(least[:-1], least[1:])
    four = np.minimum(two[:-2], two[2:])
    eight = np.minimum(four[:-4], four[4:])
    twelve = np.minimum(eight[:n], four[8 : 8 + n])
    return np.unique(last - (twelve[group[:n] == group[REACH:]] & last)).astype(np.int64)


def cut_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets of all parts (one more than parts) and of all texts, each
    word's hash and part, and whether it is the first of its line."""
    data, offsets = column_values(texts)
    white = np.zeros(256, dtype=bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    inner = ~white[data]
    before = np.append(False, inner[:-1])[: len(data)]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inner & ~before)
    lines = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    if not len(starts):
        return lines, offsets, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    # A word's hash is the sum of its bytes, each scrambled with its place.
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    letters = scramble((place.astype(np.uint64) << np.uint64(8)) | data[starts[0] :]) * inner[starts[0] :]
    words = scramble(np.add.reduceat(letters, starts - starts[0]))
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[starts] = True
    ends = np.flatnonzero(inner & (~np.append(inner[1:], False) | begins[1:]))
    line = np.searchsorted(lines, starts, side="right")
    first = np.append(True, line[1:] != line[:-1])
    after_sentence = np.append(True, np.isin(data[ends[:-1]], np.frombuffer(b".!?", np.uint8)))
    cut = first.copy()
    cut[_selected(words, np.cumsum(first), after_sentence)] = True
    parts = np.union1d(lines, starts[cut & ~first])
    return parts, offsets, words, np.searchsorted(parts, starts, side="right") - 1, first


def split_lines(text: str) -> list[str]:
    """The text in parts that join to the same text."""
    parts = cut_texts(pa.array([text]))[0]
    data = text.encode()
    return [data[a:b].decode() for a, b in zip(parts[:-1], parts[1:])]


def windows(texts: pa.Array, factors: tuple[int, ...] = FACTORS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's text, its first and last part (numbered within the text)
    and its hash, a number for each factor. Blank lines and white space do not count."""
    parts, offsets, words, part, first = cut_texts(texts)
    start = np.flatnonzero(np.diff(part, prepend=-1))  # first words of parts that have any
    n = len(start)
    at = np.append(start, len(words))
    part = part[start]
    text = np.searchsorted(offsets, parts[part], side="right") - 1
    # The shortest window from each part on, the shortest up to each, and lines.
    k = np.arange(n)
    upto = np.maximum(k + WINDOW, np.searchsorted(at, at[:-1] + LEAST_WORDS))
    since = np.minimum(k + 1 - WINDOW, np.searchsorted(at, at[1:] - LEAST_WORDS, side="right") - 1)
    lines = np.append(np.flatnonzero(first[start]), n)
    a = np.concatenate([k, since, lines[:-WINDOW]])
    b = np.concatenate([upto, k + 1, lines[WINDOW:]])
    inside = (a >= 0) & (b <= n)
    a, b = a[inside], b[inside]
    a, b = np.divmod(np.unique((a * (n + 1) + b)[text[a] == text[b - 1]]), n + 1)
    hashes = np.empty((len(a), len(factors)), dtype=np.int64)
    for half, factor in enumerate(factors):
        # Sums over words times powers, divided by the power of the first word.
        value = scramble(words + np.uint64(factor))
        powers, back = (np.cumprod(np.append(np.uint64(1), np.full(len(words), f, dtype=np.uint64))) for f in (factor, pow(factor, -1, 1 << 64)))
        sums = np.append(np.uint64(0), np.cumsum(value * powers[:-1]))
        hashes[:, half] = scramble((sums[at[b]] - sums[at[a]]) * back[at[a]]).view(np.int64)
    zero = np.searchsorted(parts, offsets)[text[a]]
    return text[a], part[a] - zero, part[b - 1] - zero, hashes


def _hashes(docs: DataFrame) -> DataFrame:
    """hash1 and n: the first half of every window's hash with how often it was
    seen, counted within a few megabytes of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_strings(batch.column(0))
            for a, b in text_slices(texts, SLICE_BYTES):
                found, n = np.unique(windows(texts.slice(a, b - a), FACTORS[:1])[3][:, 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["hash1", "n"])

    return docs.select("text").mapInArrow(run, "hash1 long, n long")


def repeated_bits(repeated: DataFrame) -> np.ndarray:
    """A table of bits that tells of a hash whether it may occur more than once.

    It has eight bits or more for each hash that does, up to a fixed size; beyond
    that it lets more others through, which a later comparison sorts out.
    """
    parts = -(-min(8 * repeated.count() + 1, MOST_BITS) // PART_BITS)
    # Bit numbers start at 1, as Spark's bitmap functions expect.
    bit = F.pmod(F.col("hash1"), F.lit(parts * PART_BITS)) + 1
    grouped = repeated.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((parts, PART_BITS // 8), dtype=np.uint8)
    for row in grouped.toLocalIterator():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def may_repeat(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % (8 * len(bits))
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def list_windows(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """A row for each window whose hash may be repeated: id and version of its document,
    its first and last part and its hash in two numbers."""
    numbers = [T.StructField(c, T.IntegerType()) for c in ("line1", "line3")] + [T.StructField(c, T.LongType()) for c in ("hash1", "hash2")]
    schema = T.StructType([docs.schema["id"], docs.schema["version"], *numbers])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_strings(batch.column(2))
            for a, b in text_slices(texts, SLICE_BYTES):
                row, first, last, hashes = windows(texts.slice(a, b - a))
                keep = may_repeat(wanted.value, hashes[:, 0])
                at = pa.array(row[keep] + a)
                columns = [batch.column(0).take(at), batch.column(1).take(at), *[pa.array(x[keep].astype(np.int32)) for x in (first, last)], *[pa.array(hashes[keep, k]) for k in range(2)]]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("id", "version", "text").mapInArrow(run, schema)


def _merged(ranges: pa.Array) -> pa.Array:
    """Sorted ranges of parts with those that touch or overlap joined."""
    lengths = ranges.value_lengths().to_numpy()
    start, end = (c.to_numpy().astype(np.int64) for c in ranges.flatten().flatten())
    row = np.repeat(np.arange(len(lengths)), lengths)
    # Rows lie so far apart on one line that none reaches the next.
    far = row * (int(end.max(initial=0)) + 3)
    reach = np.maximum.accumulate(far + end)
    first = np.flatnonzero(np.append(True, (far + start)[1:] > reach[:-1] + 1)[: len(row)])
    last = np.append(first[1:], len(row))[: len(first)] - 1
    joined = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (start[first], (reach - far)[last])], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(lengths) + 1)).astype(np.int32)), joined)


def without_parts(texts: pa.Array, ranges: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts without their ranges of parts, and how many parts of each went.
    Parts without a word stay."""
    parts, offsets, _, filled, _ = cut_texts(texts)
    data, _ = column_values(texts)
    zero = np.searchsorted(parts, offsets)
    row = np.repeat(zero[:-1], ranges.value_lengths().to_numpy())
    start, end = (c.to_numpy() for c in ranges.flatten().flatten())
    change = np.zeros(len(parts) + 1, dtype=np.int64)
    np.add.at(change, row + start, 1)
    np.add.at(change, row + end + 1, -1)
    gone = np.zeros(len(parts) - 1, dtype=bool)
    gone[filled] = True
    gone &= np.cumsum(change)[: len(gone)] > 0
    keep = np.repeat(~gone, np.diff(parts))
    places = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
    left = pa.StringArray.from_buffers(len(texts), pa.py_buffer(places), pa.py_buffer(data[keep]))
    return left, np.diff(np.append(0, np.cumsum(gone))[zero]).astype(np.int32)


def covered_lines(found: DataFrame) -> DataFrame:
    """Per document, the ranges of parts that later occurrences of windows cover.
    The first occurrence is that with the smallest id, then version, then part;
    where a window overlaps its own first occurrence, the parts of that stay."""
    repeated = (
        found.groupBy("hash1", "hash2")
        .agg(F.min(F.struct("id", "version", "line1", "line3")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("hash1", "hash2", "first")
    )
    same = (F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
    start = F.when(same, F.greatest("line1", F.col("first.line3") + 1)).otherwise(F.col("line1"))
    ranges = (
        found.join(repeated, ["hash1", "hash2"])
        .where(~same | (F.col("line1") != F.col("first.line1")))
        .select("id", "version", F.struct(start.alias("start"), F.col("line3").alias("end")).alias("range"))
        .where("range.start <= range.end")
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("range")).alias("ranges"))
    )
    return ranges.withColumn("ranges", F.arrow_udf(_merged, "array<struct<start: int, end: int>>")("ranges"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """The documents without passages that an earlier document has.

    All rows and columns stay; a text may become empty. A text of fewer than
    three parts and a null text stay as they are, as do rows without an id.
    Rows that are equal in id and text count as one document. `removed_col`, if
    given, adds the number of parts removed.

    Texts are read three times: to count the hashes of all windows, to place those
    that may be repeated, and to remove parts. Only hashes of all windows are ever
    shuffled, not their places; texts are shuffled only if the ranges to remove are
    too many to be copied to every task.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "line-windows")
    text = F.col(f"`{text_col}`").cast("string")
    src = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").alias("id"), F.hash(text).alias("version"), text.alias("text"))
    _hashes(src).groupBy("hash1").agg(F.sum("n").alias("n")).where("n > 1").select("hash1").write.parquet(f"{path}/repeated")
    wanted = spark.sparkContext.broadcast(repeated_bits(spark.read.parquet(f"{path}/repeated")))
    list_windows(src, wanted).write.parquet(f"{path}/places")
    covered_lines(spark.read.parquet(f"{path}/places")).write.parquet(f"{path}/covered")
    covered = spark.read.parquet(f"{path}/covered")
    small = (covered.agg(F.sum(F.size("ranges") + 2)).collect()[0][0] or 0) <= MOST_COPIED

    key, version, ranges = (fresh_name(docs, f"covered_{c}") for c in ("id", "version", "ranges"))
    covered = covered.select(F.col("id").alias(key), F.col("version").alias(version), F.col("ranges").alias(ranges))
    joined = docs.join(F.broadcast(covered) if small else covered, (F.col(f"`{id_col}`") == F.col(key)) & (F.hash(text) == F.col(version)), "left").drop(key, version)
    fields = [T.StructField(f.name, T.StringType()) if f.name == text_col else f for f in docs.schema]
    if removed_col:
        fields.append(T.StructField(removed_col, T.IntegerType()))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            drop = columns.pop()
            texts = columns[at].cast(pa.string())
            rows = np.flatnonzero(drop.is_valid().to_numpy(zero_copy_only=False))
            removed = np.zeros(batch.num_rows, dtype=np.int32)
            if len(rows):
                some, ranges = texts.take(pa.array(rows)).fill_null(""), drop.take(pa.array(rows))
                new = []
                for a, b in text_slices(some, SLICE_BYTES):
                    left, removed[rows[a:b]] = without_parts(some.slice(a, b - a), ranges.slice(a, b - a))
                    new.append(left)
                place = np.arange(batch.num_rows)
                place[rows] = batch.num_rows + np.arange(len(rows))
                texts = pa.concat_arrays([texts, *new]).take(pa.array(place))
            columns[at] = texts
            if removed_col:
                columns.append(pa.array(removed))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as they are after line deduplication: doc_id, text and
    how many parts of it went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="removed_lines")
