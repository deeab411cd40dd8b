"""Balanced shards of a corpus by vector bin packing.

Each shard is a bin with an equal share of the corpus' bytes, words and rows as its
capacity.  Equal texts form a group and stay together as long as a shard has room for them;
a group that no shard can take whole is spread.  Small groups travel in a fixed number of
bundles and larger ones alone, so what is packed is some thousand vectors whatever the
corpus holds.  The largest go first, each to the shard where the dot product of its vector
with the residual capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeboard.llm.tables import word_count

BUNDLES = 4096
#: A group up to this part of a shard's bytes, words and rows stays whole even where room is short.
SMALL = 0.25
#: Rows of a bundle that are numbered in one task.
ROWS_PER_PART = 50_000


def pack(share: np.ndarray, left: np.ndarray, optional: bool = False) -> np.ndarray:
    """The bin of each vector, the largest first; ``left`` is the room of the bins and shrinks.

    With ``optional``, a vector above ``SMALL`` that fits into no bin gets -1.
    """
    out = np.full(len(share), -1, np.int64)
    for i in np.argsort(-share.max(axis=1, initial=0), kind="stable"):
        gain = left @ share[i]
        if optional and share[i].max() > SMALL:
            gain[(left < share[i] - 1e-9).any(axis=1)] = -np.inf
            if gain.max() == -np.inf:
                continue
        out[i] = np.argmax(gain)
        left[out[i]] -= share[i]
    return out


def sharded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    All input columns stay; columns named ``shard`` or ``slot`` are replaced.  A null text
    counts as an empty one, and each row weighs one byte more than its text.  Rows with
    equal texts share a shard unless they fill more than ``SMALL`` of one and no shard has room
    for them all.  Rows with equal ids or without one are placed like any others.  An empty table stays empty.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    row = docs.select(F.struct(*columns).alias("row"), F.xxhash64(text, size).alias("group"), F.xxhash64(F.col(id_col)).alias("spread"), size.alias("size"), word_count(text).alias("words"))
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    groups = row.groupBy("group").agg(*sums)
    total = groups.agg(*(F.sum(c).alias(c) for c in ("size", "words", "rows"))).first()
    of_bundle = F.greatest(*(F.col(c) * F.lit(BUNDLES) / F.lit(max(total[c] or 0, 1)) for c in ("size", "words", "rows")))
    # At most BUNDLES groups exceed a bundle in any one measure, so these few fit the driver.
    large = groups.filter(of_bundle > 1).withColumn("pieces", F.ceil(of_bundle)).orderBy("group").collect()
    room = np.ones((shards, 3))
    capacity = np.array([max(total[c] or 0, 1) for c in ("size", "words", "rows")], float) / shards
    share = lambda rows: np.array([[x["size"], x.words, x.rows] for x in rows], float).reshape(-1, 3) / capacity
    first = np.cumsum([BUNDLES] + [x.pieces for x in large]).tolist()
    shard_of = {f + i: b for x, f, b in zip(large, first, pack(share(large), room, optional=True).tolist(), strict=False) if b >= 0 for i in range(x.pieces)}
    spark = docs.sparkSession
    cuts = spark.createDataFrame([(x.group, f, x.pieces) for x, f in zip(large, first, strict=False)], "group long, first long, pieces long")
    parts = int(-(-(total.rows or 1) // (BUNDLES * ROWS_PER_PART)))
    dealt = row.join(F.broadcast(cuts), "group", "left").withColumns({
        "bundle": F.coalesce(F.col("first") + F.pmod("spread", "pieces"), F.pmod("group", F.lit(BUNDLES))),
        "part": F.pmod(F.xxhash64("spread"), F.lit(parts)),
    })
    counts = dealt.groupBy("bundle", "part").agg(*sums)
    bundles = counts.groupBy("bundle").agg(*(F.sum(c).alias(c) for c in ("size", "words", "rows"))).orderBy("bundle").collect()
    others = [x for x in bundles if x.bundle not in shard_of]
    shard_of |= zip([x.bundle for x in others], pack(share(others), room).tolist(), strict=True)
    filled, places = [0] * shards, []
    for x in bundles:
        places.append((x.bundle, shard_of[x.bundle], filled[shard_of[x.bundle]]))
        filled[shard_of[x.bundle]] += x.rows
    placed = dealt.join(F.broadcast(spark.createDataFrame(places, "bundle long, shard int, before long")), "bundle")
    if parts > 1:  # the rows of a bundle's earlier parts come first
        earlier = Window.partitionBy("bundle").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        ahead = counts.select("bundle", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("ahead"))
        placed = placed.join(ahead, ["bundle", "part"]).withColumn("before", F.col("before") + F.col("ahead"))
    rank = F.row_number().over(Window.partitionBy("bundle", "part").orderBy("spread", "group"))
    return placed.select("row", "shard", (F.col("before") + rank - 1).alias("slot")).select("row.*", "shard", "slot")
