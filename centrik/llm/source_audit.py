"""Tells how far the sources of each language differ in the words they use.

Within a language, every source's share of each common word is compared with
that of every other source. Comparing all sources over all words is a cube of
work: source by source by word. It is cut into cells, each a block of sources
against a block of sources over a block of words. A task gets a cell's counts,
which are copied to all cells that need them, and returns what the cell adds to
the divergence of each of its pairs; the parts are then added up along the words.

Shares are whole billionths and all sums are whole numbers, so results do not
depend on how the work is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrik.llm.batches import column_values, plain_strings, text_slices
from centrik.session import new_run_dir
from centrik.sources.tables import read_table

LEAST_DOCUMENTS = 10  # documents of a language that a word must be in
TOP_TERMS = 10
SOURCE_BLOCK, TERM_BLOCK = 32, 4096  # sources and words of a block, on average
SLICE_BYTES = 16 << 20

COUNTS = "lang string, source string, term string, n long, docs long"


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A to Z in lower case, and the text of each. Words
    are runs of letters A to Z and of characters beyond ASCII."""
    data, offsets = column_values(texts)
    code = np.arange(256)
    upper = (code >= 65) & (code <= 90)
    inner = (upper | (code >= 97) & (code <= 122) | (code >= 128))[data]
    before = np.append(False, inner[:-1])[: len(data)]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inner & ~before)
    letters = (code + 32 * upper).astype(np.uint8)[data[inner]]
    places = np.append(np.cumsum(inner)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters))
    return words, np.searchsorted(offsets, starts, side="right") - 1


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each word by language and source, and the documents it is
    in. Every source also has a row without a word. Null texts, languages and
    sources count as empty."""
    src = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_strings(batch.column(2))
            for a, b in text_slices(texts, SLICE_BYTES):
                words, doc = _terms(texts.slice(a, b - a))
                coded = words.dictionary_encode()
                size = max(len(coded.dictionary), 1)
                langs, sources = (batch.column(i).slice(a, b - a).dictionary_encode() for i in range(2))
                groups, group = np.unique(langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy(), return_inverse=True)
                # Words of one document first, then documents of one source.
                inside, n = np.unique(doc * size + coded.indices.to_numpy(), return_counts=True)
                found, at = np.unique(group[inside // size] * size + inside % size, return_inverse=True)
                lang, source = np.divmod(np.append(groups[found // size], groups), len(sources.dictionary))
                none = np.zeros(len(groups), dtype=np.int64)
                total = np.zeros(len(found), dtype=np.int64)
                np.add.at(total, at, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.dictionary.take(pa.array(lang)),
                        sources.dictionary.take(pa.array(source)),
                        coded.dictionary.take(pa.array(np.append(found % size, none), mask=np.append(np.zeros(len(found), bool), none == 0))),
                        pa.array(np.append(total, none)),
                        pa.array(np.append(np.bincount(at, minlength=len(found)), none)),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )

    return src.mapInArrow(run, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """A word's smoothed share in billionths, and 1; null if no word is kept."""
    return F.expr(
        f"1 + (cast({count} + 2 as decimal(25, 0)) * 1000000000) div nullif(cast({total} + 2 * terms as decimal(25, 0)), 0)"
    )


def _cell_sums(key: tuple, rows: pa.Table) -> pa.Table:
    """Sums over a cell's words for each pair of its sources, and how many words
    those are. A source without a word has its share of unseen words there."""
    source, term, share, left = (rows.column(c).to_numpy() for c in ("source_id", "term_id", "p", "is_left"))
    seen = term >= 0
    terms, column = np.unique(term[seen], return_inverse=True)
    ids, first = np.unique(source[~seen], return_index=True)
    shares = np.repeat(share[~seen][first][:, None], len(terms), axis=1)
    shares[np.searchsorted(ids, source[seen]), column] = share[seen]
    is_left = left[~seen][first]
    same = key[1].as_py() == key[2].as_py()
    out = []
    for i in np.flatnonzero(is_left):
        others = np.flatnonzero(ids > ids[i]) if same else np.flatnonzero(~is_left)
        difference, both = shares[others] - shares[i], shares[others] + shares[i]
        out.append((np.full(len(others), ids[i]), ids[others], (difference * difference // both).sum(axis=1)))
    a, b, value = (np.concatenate([o[k] for o in out] or [np.zeros(0, np.int64)]) for k in range(3))
    return pa.table({"a": a, "b": b, "value": value, "seen": np.full(len(a), len(terms))})


def pair_divergences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """source_id, other_id and the divergence of every two sources of a language.

    `shares` has source_id, term_id and p of the words that a source has;
    `sources` has lang, source_id, terms (words kept), of_lang (sources of the
    language) and unseen (the share of a word that the source does not have).
    """
    blocks = F.ceil(F.col("of_lang") / SOURCE_BLOCK).cast("int")
    term_blocks = F.ceil(F.col("terms") / TERM_BLOCK).cast("int")
    placed = sources.where("terms > 0").select(
        "lang", "source_id", "unseen", blocks.alias("blocks"), term_blocks.alias("term_blocks"),
        F.pmod(F.xxhash64("source_id"), blocks).cast("int").alias("block"),
    )
    seen = shares.join(placed, "source_id").select(
        "lang", "block", "blocks", F.pmod(F.xxhash64("term_id"), F.col("term_blocks")).cast("int").alias("term_block"), "source_id", "term_id", "p"
    )
    unseen = placed.select(
        "lang", "block", "blocks", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"), "source_id", F.lit(-1).cast("long").alias("term_id"), F.col("unseen").alias("p")
    )
    copied = seen.union(unseen).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = copied.select(
        "lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "term_block",
        "source_id", "term_id", "p", (F.col("block") <= F.col("other")).alias("is_left"),
    )
    parts = cells.groupBy("lang", "left", "right", "term_block").applyInArrow(_cell_sums, "a long, b long, value long, seen long")
    sums = parts.groupBy("a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    one, two = (sources.select(F.col("source_id").alias(c), F.col("unseen").alias(f"{c}_unseen"), "terms") for c in ("a", "b"))
    whole = sums.join(one, "a").join(two.drop("terms"), "b").select(
        "a", "b", (F.col("value") + (F.col("terms") - F.col("seen")) * _difference("a_unseen", "b_unseen")).alias("value")
    )
    return whole.select("value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")).select(
        F.col("pair.a").alias("source_id"), F.col("pair.b").alias("other_id"), "value"
    )


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its divergence from every other source of the
    language (part `pair`), and the words that set it most apart from the whole
    language (part `term`), each ranked by value.

    Needs lang, source and text; other columns are left out, null is the same as
    empty, and each row counts as a document. A language in which no word is
    common enough has divergences of 0 and no words.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "source-audit")
    count_terms(docs).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    common = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    common.where(F.col("docs") >= least_documents).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("term_id")).write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")

    of_source = counts.join(terms, ["lang", "term"], "left").groupBy("lang", "source").agg(F.sum(F.when(F.col("term_id").isNotNull(), F.col("n")).otherwise(0)).alias("total"))
    of_lang = of_source.groupBy("lang").agg(F.count("*").alias("of_lang"), F.sum("total").alias("lang_total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    numbered = of_source.join(of_lang.join(kept, "lang", "left").fillna(0, ["terms"]), "lang").withColumn("unseen", _share("0", "total"))
    numbered.withColumn("source_id", F.monotonically_increasing_id()).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")

    used = counts.join(terms, ["lang", "term"]).join(sources, ["lang", "source"])
    used.select("lang", "source", "source_id", "term", "term_id", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")).write.parquet(f"{path}/shares")
    shares = spark.read.parquet(f"{path}/shares")

    names = sources.select("source_id", "lang", "source")
    found = pair_divergences(shares.select("source_id", "term_id", "p"), sources)
    # Sources of a language without common words have pairs too.
    without = sources.where("terms = 0").select("lang", "source_id")
    zero = without.join(without.withColumnRenamed("source_id", "other_id"), "lang").where("source_id != other_id").select("source_id", "other_id", F.lit(0).cast("long").alias("value"))
    pairs = found.union(zero).join(names, "source_id").join(names.select(F.col("source_id").alias("other_id"), F.col("source").alias("item")), "other_id")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    return (
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value))
        .union(apart.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    )


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit_sources(read_table(spark, data_dir, "documents"))
