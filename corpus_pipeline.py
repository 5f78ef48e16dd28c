"""From raw documents to packed training sequences.

    python corpus_pipeline.py /path/to/tables

runs every stage over the documents table and prints where the result is.
Each stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.llm import language, line_dedup, ngram_join, packing, toxicity
from centrik.llm.batches import fresh_name
from centrik.llm.byte_bpe import load_merges
from centrik.session import build_session, new_run_dir
from centrik.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold. The model is
    learned from the labelled documents among them."""
    score, toxic = fresh_name(docs, "toxic_score"), fresh_name(docs, "toxic_predicted")
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, score_col=score, predicted_col=toxic).where(F.col(toxic) == 0).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognisable language: those without any letter go."""
    lang, score = fresh_name(docs, "found_lang"), fresh_name(docs, "found_score")
    found = language.identify(docs, language.learn_languages(docs), lang_col=lang, score_col=score)
    return found.where(F.col(lang) != language.UNDETERMINED).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document that
    consists of such passages goes."""
    removed = fresh_name(docs, "removed_lines")
    left = line_dedup.remove_repeated_lines(docs, removed_col=removed)
    length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.where((F.col(removed) == 0) | (F.trim("text") != "")).withColumn("n_chars", length).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id.
    Rows are told apart by a number of their own, as ids can repeat or be
    missing."""
    row, path = fresh_name(docs, "row_number"), new_run_dir(spark, "numbered-documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = ngram_join.near_duplicates(numbered, id_col=row).select(row, "class_id")
    ids = numbered.select(row, F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col(row)))
    kept = groups.join(ids, row).groupBy("class_id").agg(first.alias("first")).select(F.col(f"first.{row}").alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, load_merges(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; the packed pieces."""
    path = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs


if __name__ == "__main__":
    result = run(build_session("corpus-pipeline"), sys.argv[1])
    print(f"{result.count()} pieces in {result.inputFiles()[0].rpartition('/')[0]}")
