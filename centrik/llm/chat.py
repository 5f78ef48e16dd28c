"""Logged chats to training texts, without the snapshots that longer logs hold.

Chat services often log the whole conversation again after every turn. A
rolling hash over the turns names every beginning of every conversation; one
whose own name is also the name of a longer conversation's beginning is a
snapshot of that and goes. The conversations left are rendered with a chat
template.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.llm.batches import fresh_name
from centrik.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn() -> Column:
    return F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def collect_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order.

    Turns are ordered by number, then role and text; those without a number
    come first. Repeated rows count once. Rows without conv_id and other
    columns are left out.
    """
    return turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_set(_turn())).alias("turns"))


def single_turns(turns: DataFrame) -> DataFrame:
    """The rows without conv_id, each a conversation of its own: nothing tells
    which of them belong together."""
    return turns.where(F.col("conv_id").isNull()).select("conv_id", F.array(_turn()).alias("turns"))


def with_prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Adds `prefixes`, a 16-byte hash for the first turn, the first two, and so
    on to the whole conversation."""
    schema = T.StructType([*conversations.schema.fields, T.StructField("prefixes", T.ArrayType(T.BinaryType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column(batch.schema.get_field_index("turns"))
            out = []
            for conversation in turns:
                rolling, names = hashlib.blake2b(digest_size=16), []
                for turn in conversation.as_py():
                    for part in (turn["role"].encode(), turn["text"].encode()):
                        rolling.update(len(part).to_bytes(8, "little") + part)
                    names.append(rolling.digest())
                out.append(names)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.binary()))], names=schema.names)

    return conversations.mapInArrow(run, schema)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with; of equal ones, that with
    the smallest conv_id. The columns stay as they are."""
    whole, part = fresh_name(conversations, "whole_hash"), fresh_name(conversations, "prefix_hash")
    hashed = with_prefix_hashes(conversations)
    named = hashed.withColumn(whole, F.element_at("prefixes", -1))
    firsts = named.groupBy(whole).agg(F.min("conv_id").alias("conv_id"))
    shorter = named.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias(part)).distinct()
    kept = firsts.join(shorter, F.col(whole) == F.col(part), "left_anti").select(F.col("conv_id").alias(part))
    return conversations.join(kept, F.col("conv_id").eqNullSafe(F.col(part)), "left_semi")


def render(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns and the rendered text.

    Template marks within a turn get a space, so that no turn can end itself
    or begin another.
    """
    def plain(c):
        return F.replace(F.replace(c, F.lit(TURN_START), F.lit("<| im_start|>")), F.lit(TURN_END), F.lit("<| im_end|>"))

    parts = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(f"{TURN_END}\n")))
    return conversations.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(parts, "").alias("text"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations of a table of turns (conv_id, turn, role, text),
    rendered. An empty table gives none; a turn without conv_id always stays, as
    a conversation of its own."""
    return render(maximal_conversations(collect_turns(turns)).union(single_turns(turns)))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations, snapshots collapsed, as training texts."""
    return format_chats(read_table(spark, data_dir, "conversations"))
