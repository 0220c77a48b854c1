"""Assignment of rows to shards by jump consistent hashing.

A row's key and the number of shards decide its shard; no table of ranges or
ring of nodes is kept. When one shard is appended, only the rows that belong
into it move, and they are a fair share of every other shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.llm.ordering import running_total

SHARDS = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        shard[moving] = target[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by its key, whatever the key's type; null keys share one shard."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard``: a place in a shard for every row.

    ``size`` is the text's UTF-8 length plus one. ``slot`` numbers the rows of
    a shard from 0 by ascending ``doc_id``; rows with one id take neighbouring
    slots. ``grown_shard`` is the shard once there is one more. A null text
    counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.lit(1).alias("one"),
    )
    counted = running_total(placed, ["doc_id", "text_crc32"], "one", "slot", within=("shard",))
    return counted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
