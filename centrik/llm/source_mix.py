"""Mixes sources to target weights, as shuffled shards of equal size.

Each source's documents lie end to end in a fixed shuffled order and are cut into
blocks of words. A source's target gives the exact number of blocks it adds to
the mix, the last one in part; a source drawn more than once over starts again in
another order. A tree over the output shards deals these quotas out: every node
splits its blocks between its halves as a draw without replacement would (a
multivariate hypergeometric draw). A shard's way down from the root thus tells it
how many blocks of each source are its own and which places of the source's order
they take. It draws those, which no other shard has, and shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.llm.batches import column_values, map_text, scramble
from centrik.session import new_run_dir
from centrik.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in order of name, repeating
AMOUNT = 1.5  # words of the mix for each word there is
MOST_REPEATS = 2
BLOCK_WORDS = 512
MOST_BLOCKS = 500_000_000  # of a mix; blocks get longer beyond it
SHARD_BLOCKS = 2048
RANGE_SHARDS = 256  # shards that one task draws
GROUP_SOURCES = 4096  # sources that one task draws from
CHUNK_DOCUMENTS = 100_000
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which words start, none reaching over two texts."""
    inner = ~WHITE[data]
    before = np.append(False, inner[:-1])[: len(data)]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(inner & ~before)


def _count_words(texts: pa.Array) -> list[pa.Array]:
    data, offsets = column_values(texts)
    return [pa.array(np.diff(np.searchsorted(_word_starts(data, offsets), offsets)))]


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents with row_key and copy, which name a row for good: rows of one
    key are equal in id and text, and it does not matter which of them is which."""
    keyed = docs.withColumn("row_key", F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")))
    return keyed.withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))


def rank_sources(sized: DataFrame, path: str) -> DataFrame:
    """source, source_size, source_no and weight. Sources are numbered by code
    point, null last, over any number of tasks."""
    spark = sized.sparkSession
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Ids count up within a partition, whose number is in their upper bits.
    sizes.orderBy(F.asc_nulls_last("source")).select("*", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("part", F.shiftright("id", 33))
    parts = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = placed.join(F.broadcast(before), "part").select("source", "source_size", number.alias("source_no"))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    return ranked.withColumn("weight", F.get(weights, (F.col("source_no") % len(WEIGHTS)).cast("int")))


def with_targets(sources: DataFrame, total: int) -> DataFrame:
    """Adds `target`, the words each source gives: its weight's share of the mix,
    but no more than twice its size; what is above goes to the others by weight."""
    most = F.col("source_size") * float(MOST_REPEATS)
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level > most
        full_words, open_weight, n = sources.agg(
            F.sum(F.when(is_full, most).otherwise(0.0)), F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))), F.count_if(is_full)
        ).collect()[0]
        if not open_weight or n == full:
            break
        level, full = (AMOUNT * total - full_words) / open_weight, n if level else -1
    return sources.withColumn("target", F.least(most, F.col("weight") * level))


def _shuffled(place: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The number at each place of a shuffled 0 to n - 1: four rounds of a Feistel
    network over the next power of four, repeated for results from n on."""
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = place.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        a, b = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            a, b = b, a ^ (scramble(b + scramble(key[todo] + np.uint64(turn))) & mask[todo])
        out[todo] = (a << half[todo]) | b
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _split(rng: np.random.Generator, quotas: np.ndarray, n: int) -> np.ndarray:
    return rng.multivariate_hypergeometric(quotas, n, method="marginals")


def shard_quotas(groups: np.ndarray, group: int, quotas: np.ndarray, shards: int, wanted: range, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each wanted shard, how many blocks it gets of each source of a group,
    and how many of them earlier shards got.

    `groups` has the blocks of every group of sources and `quotas` those of the
    group's sources. Each node of the tree draws by its own seed, so every task
    sees the same tree and walks only the parts it needs.
    """
    total = int(groups.sum())
    todo = [(0, shards, groups, quotas, np.zeros_like(quotas))]
    while todo:
        low, high, groups, quotas, before = todo.pop()
        if high <= wanted.start or low >= wanted.stop:
            continue
        if high - low == 1:
            yield low, quotas, before
            continue
        middle = (low + high) // 2
        left_groups = _split(np.random.default_rng([seed, low, high]), groups, total * middle // shards - total * low // shards)
        left = _split(np.random.default_rng([seed, low, high, group + 1]), quotas, int(left_groups[group]))
        todo.append((middle, high, groups - left_groups, quotas - left, before + left))
        todo.append((low, middle, left_groups, left, before))


DRAWS = "source_no long, block long, part double, shard long, place long"


def draw_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """Every block of the mix: its source and number, the part of it that is taken,
    its shard and a random number that puts the shard's blocks in order.

    `sources` has source_no, blocks and quota (in blocks, the last one in part).
    """
    whole = sources.where("quota > 0").select("source_no", "blocks", "quota", F.ceil("quota").alias("draws"), F.floor(F.col("source_no") / GROUP_SOURCES).alias("group"))
    sums = {r["group"]: r["draws"] for r in whole.groupBy("group").agg(F.sum("draws").alias("draws")).collect()}
    order = sorted(sums)
    groups = np.array([sums[g] for g in order], dtype=np.int64)
    shards = -(-int(groups.sum()) // SHARD_BLOCKS)
    ranges = F.explode(F.sequence(F.lit(0), F.lit(max(shards - 1, 0) // RANGE_SHARDS)))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("source_no")
        number, blocks, quota, draws = (rows.column(c).to_numpy() for c in ("source_no", "blocks", "quota", "draws"))
        start = key[1].as_py() * RANGE_SHARDS
        out = []
        for shard, mine, before in shard_quotas(groups, order.index(key[0].as_py()), draws, shards, range(start, min(start + RANGE_SHARDS, shards)), seed):
            source = np.repeat(np.arange(len(mine)), mine)
            at = np.arange(len(source)) - np.repeat(np.cumsum(mine) - mine, mine) + before[source]
            time, place = np.divmod(at, blocks[source])
            name = scramble((number[source] * MOST_REPEATS + time).astype(np.uint64) + scramble(np.full(len(at), seed, np.uint64)))
            block = _shuffled(place, blocks[source], name)
            part = np.minimum(quota[source] - at, 1.0)
            mixed = scramble(name + scramble(block.astype(np.uint64))) >> np.uint64(1)
            out.append((number[source], block, part, np.full(len(at), shard), mixed.astype(np.int64)))
        columns = [np.concatenate([o[i] for o in out]) for i in range(5)]
        return pa.table(columns, names=["source_no", "block", "part", "shard", "place"])

    return whole.withColumn("range", ranges).groupBy("group", "range").applyInArrow(run, DRAWS)


def _block_start(block: Column) -> Column:
    """First word of a block; the first blocks of a source have one word more."""
    return block * F.expr("source_size div blocks") + F.least(block, F.expr("source_size % blocks"))


def _block_of(word: str) -> Column:
    return F.expr(
        f"if({word} < (source_size % blocks) * (source_size div blocks + 1), {word} div (source_size div blocks + 1),"
        f" source_size % blocks + ({word} - (source_size % blocks) * (source_size div blocks + 1)) div (source_size div blocks))"
    )


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the spans that the mix takes.

    Documents: row_key, copy, the id, size (words), source_size and target.
    Spans: shard, place (the order within a shard), row_key, copy, start and words.
    Every row is a document; null texts are empty and null is a source. Sources
    without words give none. The same rows give the same mix, however they are
    stored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "source-mix")
    src = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"), F.col(f"`{text_col}`").alias("text"))
    keyed = src.withColumn("row_key", F.xxhash64("doc_id", "text"))
    counted = map_text(keyed, "text", _count_words, [("size", T.LongType())], keep=["doc_id", "source", "row_key"])
    counted.withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("source"))).write.parquet(f"{path}/documents")
    sized = spark.read.parquet(f"{path}/documents")

    total, n = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).collect()[0]
    block_words = max(BLOCK_WORDS, -int(-AMOUNT * total // MOST_BLOCKS))
    ranked = with_targets(rank_sources(sized, f"{path}/sources"), total)
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    quota = F.least(F.col("target") * F.col("blocks") / F.expr("nullif(source_size, 0)"), F.col("blocks") * float(MOST_REPEATS))
    ranked.withColumn("blocks", blocks).withColumn("quota", F.coalesce(F.round(quota, 6), F.lit(0.0))).write.parquet(f"{path}/targets")
    sources = spark.read.parquet(f"{path}/targets")

    # Where each document starts in its source: sums within chunks, then of chunks.
    chunk = F.pmod(F.xxhash64("row_key", "copy", F.lit(seed)), F.lit(n // CHUNK_DOCUMENTS + 1))
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source").withColumn("chunk", chunk)
    chunks = placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    offsets = chunks.select("source_no", "chunk", (F.sum("words").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("words")).alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("source_no", "chunk").orderBy(F.xxhash64("row_key", F.lit(seed)), "row_key", "copy").rowsBetween(Window.unboundedPreceding, 0))
    started = placed.where("size > 0").withColumn("inside", inside - F.col("size")).join(offsets, ["source_no", "chunk"])
    ends = started.withColumn("first", F.col("offset") + F.col("inside")).withColumn("last", F.col("first") + F.col("size") - 1)
    pieces = ends.withColumn("block", F.explode(F.sequence(_block_of("first"), _block_of("last"))))

    begin, end = _block_start(F.col("block")), _block_start(F.col("block") + 1)
    drawn = pieces.join(draw_blocks(sources, seed), ["source_no", "block"])
    low = F.greatest("first", begin)
    high = F.least(F.col("last") + 1, begin + F.round((end - begin) * F.col("part")).cast("long"))
    spans = drawn.select("shard", "place", "row_key", "copy", (low - F.col("first")).alias("start"), (high - low).alias("words")).where("words > 0")
    return placed.select("row_key", "copy", "doc_id", "size", "source_size", "target"), spans


def mixed_texts(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself: shard, place, the id and the text of each span, for the
    documents and spans of `plan_mix`. Partition it by shard and sort it by place
    to write it."""
    src = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text"))
    joined = _identified(src, id_col, "text").join(spans, ["row_key", "copy"]).select("shard", "place", id_col, "start", "words", "text")
    schema = T.StructType([*joined.schema.fields[:3], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = []
            for i, (start, words) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
                data, offsets = column_values(batch.column(5).slice(i, 1))
                starts = np.append(_word_starts(data, offsets), len(data))
                cut.append(data[starts[start] : starts[start + words]].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cut, pa.binary()).cast(pa.string())], names=schema.names)

    return joined.mapInArrow(run, schema)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that the mix takes of each."""
    documents, spans = plan_mix(read_table(spark, data_dir, "documents"))
    taken = spans.groupBy("row_key", "copy").agg(F.sum("words").alias("taken"))
    return documents.join(taken, ["row_key", "copy"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
