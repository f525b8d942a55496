"""Shards of nearly equal size that keep groups of documents together.

Groups are scheduled by longest processing time: sorted by size, each goes to
the shard with the fewest bytes so far, which a heap finds.  Only a bounded
number of units is scheduled, however many groups there are.  A group that
holds a noticeable share of all bytes is a unit of its own.  The others are
bundled by the hash of their key into bundles whose expected sizes halve from
level to level, so the schedule ends with tiny bundles that level the shards
out, as the smallest groups would.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.numbering import ROWS_PER_CHUNK, numbered
from tickframe.llm.staging import staged

# A group above this share of a shard's bytes is scheduled on its own, so at
# most ``shards / LARGE_SHARE`` groups are.
LARGE_SHARE = 1 / 1000

# Bundles per level and number of levels; each level holds half the groups of
# the level before it.
BUNDLES = 64
LEVELS = 24


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Shard of each unit: the largest first, each to the least-loaded shard.

    Ties go to the unit with the smaller name and the shard with the smaller
    number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def bundle_name(key: Column) -> Column:
    """Bundle of a group: its level is the number of trailing zero bits of a
    hash of the key, its place in the level comes from other bits."""
    mixed = F.xxhash64(key, F.lit("bundle"))
    low = mixed.bitwiseAND(F.lit((1 << LEVELS) - 1))
    lowest_bit = low.bitwiseAND(-low)
    level = F.when(low == 0, F.lit(LEVELS)).otherwise(F.log2(lowest_bit.cast("double")).cast("int"))
    place = F.shiftright(mixed, 40).bitwiseAND(F.lit(BUNDLES - 1))
    return F.concat_ws("-", level.cast("string"), place.cast("string"))


def balanced_shards(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Assign every document to a shard so that equal texts share one and the
    shards hold nearly equal numbers of bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (the document's place in its shard).  Null texts count
    as empty and form one group with them; repeated rows each get a slot; rows
    with a null id are placed like any other.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    slim = staged(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.sha2(text, 256).alias("group"),
        ),
        "shard-sizes",
    )
    total = slim.agg(F.sum("size")).first()[0] or 0
    groups = slim.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") > F.lit(total * LARGE_SHARE / shards)
    units = groups.groupBy(F.when(large, F.col("group")).otherwise(bundle_name(F.col("group"))).alias("unit")).agg(
        F.sum("size").alias("size")
    )
    # At most shards / LARGE_SHARE large groups and BUNDLES * (LEVELS + 1) bundles.
    placed = schedule({row["unit"]: row["size"] for row in units.collect()}, shards)
    table = F.broadcast(slim.sparkSession.createDataFrame(list(placed.items()), "unit string, shard int"))
    own = table.where(F.length("unit") == 64).select(F.col("unit").alias("group"), F.col("shard").alias("own_shard"))
    assigned = (
        slim.join(F.broadcast(own), "group", "left")
        .withColumn("unit", bundle_name(F.col("group")))
        .join(table, "unit", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard"))
    )
    return numbered(assigned, "shard", ["doc_id", "text_crc32", "size"], "slot", rows_per_chunk)
