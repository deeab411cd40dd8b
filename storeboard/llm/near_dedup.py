"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct five-word shingles.  Its sketch is filled in
rounds: each round hashes every shingle to one bin, an earlier round beats a later
one and within a round the smallest hash wins.  After as many rounds as there are
bins, each further round fills one given bin, so every coordinate is always filled,
and two sketches agree in a coordinate with the probability of the sets' Jaccard
similarity, concentrated as for independent hashes.  Bands of coordinates are joined
to find candidates; the full sets decide.

Copies (equal sets) are one class from the start.  Documents are first compared with the
most central ones of their buckets, not with each other.  Where a bucket still holds
several components, its documents meet again if they also share one of their rarest
shingles, which all similar sets do.  So no bucket is enumerated in pairs just because it
is large, and none is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.llm.decontamination import FILTER_BITS, seed_filter
from storeboard.llm.tables import blocks, store
from storeboard.llm.words import mix, prefix_sums, span_hashes, split_words

BANDS, ROWS = 25, 5
BINS = BANDS * ROWS
BLOCK_BYTES = 2 << 20
SALTS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) << np.uint64(20))
BAND_SALT = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text with fewer words than a shingle has its whole word sequence as its only
    shingle; without words the set is empty.
    """
    words = split_words(texts, lower=True)
    sums = prefix_sums(words.hashes)
    sets = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        at = np.arange(begin, max(end - size + 1, begin + 1 if end > begin else begin))
        sets.append(np.unique(span_hashes(sums, at, np.minimum(at + size, end))))
    return sets


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketch of a set that isn't empty."""
    out, filled, done = np.zeros(bins, np.uint64), np.zeros(bins, bool), 0
    while done < bins and not filled.all():
        more = min(bins - done, max(1, 4 * bins // len(shingles)))
        values = mix(shingles[None, :] ^ SALTS[done : done + more, None])
        values.sort(axis=1)
        values = values[::-1, ::-1].ravel()  # of equal bins the last one written stays: the first round's smallest
        into = (values % np.uint64(bins)).astype(np.int64)
        fresh = ~filled[into]
        out[into[fresh]] = values[fresh]
        filled[into] = True
        done += more
    for i in np.flatnonzero(~filled):
        out[i] = mix(shingles ^ SALTS[bins + i]).min()
    return out


def band_keys(sketched: np.ndarray) -> np.ndarray:
    keys = BAND_SALT.copy()
    for column in sketched.reshape(BANDS, ROWS).T:
        keys = mix(keys ^ column)
    return keys


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, content, keys): set size, set fingerprint and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            sets = shingle_sets(rows.column("text"), size)
            keys = [band_keys(sketch(s)).view(np.int64) if len(s) else None for s in sets]
            content = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(content), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "content", "keys"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, content long, keys array<long>")


def stored_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the documents in ``wanted``, the set as packed 64-bit hashes.

    A filter of fixed size picks them where they lie, so no text is shuffled; it may let
    some others through, which later joins leave out.  It looks at hashed ids, as ids that
    differ in their high bits only would share a place otherwise.
    """
    sent = docs.sparkSession.sparkContext.broadcast(seed_filter(wanted.select(F.xxhash64("id").alias("seed"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            bit = rows.column("seed").to_numpy(zero_copy_only=False) % FILTER_BITS
            rows = rows.filter(pa.array((sent.value[bit >> 3] >> (bit & 7) & 1) > 0))
            packed = [s.tobytes() for s in shingle_sets(rows.column("text"), size)]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(packed, pa.binary())], ["id", "shingles"])

    return docs.filter("id is not null").withColumn("seed", F.xxhash64("id")).mapInArrow(run, "id long, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) whose full sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "one", BLOCK_BYTES):
            keep = []
            for one, two in zip(rows.column("one"), rows.column("two"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    two = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    return pairs.join(one, "b").join(two, "a").select("a", "b", "one", "two").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of the links (a, b); the smallest id names a component.

    Until all links point straight at the smallest id, each node hands its smallest
    neighbour first to its larger neighbours and then to its smaller ones.
    """
    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("top")).filter("up > 1 or (up = 1 and top = 0)").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        down = links.join(least, "a")
        down = down.select("a", F.col("m").alias("b")).union(down.select("b", "m"))
        links = store(down.filter("a <> b").distinct(), "links")


def open_buckets(buckets: DataFrame, known: DataFrame) -> DataFrame:
    """(key, id, part) of the buckets that hold documents of several components."""
    labelled = buckets.join(known, "id", "left").select("key", "id", F.coalesce("component", "id").alias("part"))
    several = labelled.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).filter("x < y").select("key")
    return labelled.join(several, "key", "left_semi")


def central_pairs(buckets: DataFrame) -> DataFrame:
    """(a, b): each document b with the one of its leaders that it shares most bands with, and the most central one.

    A bucket's leader is its document that meets most others over all bands, as the
    original of a group of altered copies does.
    """
    central = buckets.groupBy("id").agg(F.sum("n").alias("meets"))
    leaders = buckets.join(central, "id").groupBy("key").agg(F.max(F.struct("meets", (-F.col("id")).alias("minus"))).alias("first"))
    stars = buckets.join(leaders, "key").filter("id <> -first.minus").groupBy("id", "first").agg(F.count("*").alias("bands"))
    chosen = stars.groupBy("id").agg(F.max("first").alias("x"), F.max_by("first", F.struct("bands", "first")).alias("y"))
    chosen = chosen.select(F.explode(F.array(-F.col("x.minus"), -F.col("y.minus"))).alias("a"), F.col("id").alias("b"))
    return chosen.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def rare_first(sets: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """(id, n, shingle, at): the rarest shingles of the ``wanted`` documents that another of them has.

    ``at`` is the place in the order of rarity.  Only places are given at which the first
    shingle shared by two documents can stand if they share ``percent`` of their union.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "shingles", BLOCK_BYTES):
            each = [np.frombuffer(v.as_buffer(), np.int64) for v in rows.column("shingles")]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(each, pa.list_(pa.int64()))], ["id", "shingles"])

    unpacked = store(sets.join(wanted, "id", "left_semi").mapInArrow(run, "id long, shingles array<long>"), "open_sets")
    each = unpacked.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("docs")).filter("docs > 1")
    ordered = each.join(shared, "shingle").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("common"))
    alone = F.col("n") - F.size("common")  # shingles that no other document has come first
    places = F.floor(F.col("n") * (100 - percent) / 100) + 1 - alone
    first = ordered.filter(places > 0).select("id", "n", alone.alias("alone"), F.posexplode(F.slice("common", F.lit(1), places.cast("int"))).alias("at", "x"))
    return first.select("id", "n", F.col("x.shingle").alias("shingle"), (F.col("alone") + F.col("at")).alias("at"))


def remaining_pairs(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) of different components that share a band and can still be similar enough.

    Two similar sets share one of their rarest shingles, and enough shingles follow it in
    both.  Altered copies that are too far from each other differ in just those, so they
    don't meet, however many there are.
    """
    of_id = labelled.groupBy("id", "part").agg(F.collect_set("key").alias("keys"))
    rare = store(rare_first(sets, of_id.select("id"), percent).join(of_id, "id"), "rare")
    meet = (
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.part") != F.col("y.part"))
        & ((100 + percent) * F.least(F.expr("x.n - x.at"), F.expr("y.n - y.at")) >= percent * (F.col("x.n") + F.col("y.n")))
        & F.arrays_overlap("x.keys", "y.keys")
    )
    return rare.alias("x").join(rare.alias("y"), meet).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def linked(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component) of the classes that link with another class."""
    rows = classes.select("id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = store(rows.join(shared, "key"), "buckets")
    known = docs.sparkSession.createDataFrame([], "id long, component long")
    if buckets.isEmpty():
        return known
    sets = store(stored_sets(docs, buckets.select("id").distinct(), size), "sets")
    known = extended(known, confirmed(central_pairs(buckets), sets, percent))
    labelled = store(open_buckets(buckets, known), "open_buckets")
    if labelled.isEmpty():
        return known
    return extended(known, confirmed(remaining_pairs(labelled, sets, percent), sets, percent))


def extended(known: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links."""
    links = store(links, "confirmed")
    if links.isEmpty():
        return known
    return components(known.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union or more.

    Returns one row per input row: the id column, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept``, true for
    the document that names its component.

    Null and empty texts have an empty set, link with nothing and are kept.  Rows
    that repeat an id are one document and share its fate.  A null id counts as a
    document of its own: it is never linked and always kept.  An empty table gives
    an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = store(sketches(docs, size), "sketches")
    real = sketched.filter("id is not null and n_shingles > 0")
    classes = real.groupBy("content", "n_shingles").agg(F.min(F.struct("id", "keys")).alias("x")).select("content", "n_shingles", "x.*")
    classes = store(classes, "classes")
    parts = linked(docs, classes, size, percent)
    named = classes.join(parts, "id", "left").select("content", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    out = sketched.drop("keys").join(named, ["content", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNull(), F.lit(None)).otherwise(component)
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
