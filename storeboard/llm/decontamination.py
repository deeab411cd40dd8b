"""Documents that hold test passages, found by greedy string tiling.

Runs of five words (seeds) of documents are joined with those of the test items.  A
document and an item that share enough seeds are tiled: the longest common runs of
words are marked again and again, none overlapping another, by running Karp-Rabin
hashes whose length shrinks from round to round.  The share of the item's words under
tiles decides, so a passage counts whole even when its sentences stand in another order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.llm.tables import blocks, store
from storeboard.llm.words import split_words, window_hashes

BLOCK_BYTES = 2 << 20
FILTER_BITS = 1 << 25
PAGE_BITS = 8 * 4096


def tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start in text, start in item, length) of the greedy tiling of two word sequences."""
    free = [np.ones(len(text), bool), np.ones(len(item), bool)]
    found, length = [], max(least, min(len(text), len(item)) // 2)
    while length >= least and len(text) >= length and len(item) >= length:
        hashed = [window_hashes(x, length).tolist() for x in (text, item)]
        open_ends = [np.convolve(~f, np.ones(length), "valid") == 0 for f in free]
        places = defaultdict(list)
        for j in np.flatnonzero(open_ends[1]).tolist():
            places[hashed[1][j]].append(j)
        places = {h: np.array(js) for h, js in places.items()}
        matches = []
        for i in np.flatnonzero(open_ends[0]).tolist():
            starts = places.get(hashed[0][i])
            if starts is None:
                continue
            if i and free[0][i - 1]:  # a match that also holds the word before is listed from there
                starts = starts[(starts == 0) | ~free[1][starts - 1] | (item[starts - 1] != text[i - 1])]
            for j in starts.tolist():
                most = min(len(text) - i, len(item) - j)
                same = (text[i : i + most] == item[j : j + most]) & free[0][i : i + most] & free[1][j : j + most]
                n = most if same.all() else int(same.argmin())
                if n >= length:
                    matches.append((-n, i, j))
        for n, i, j in sorted(matches):
            if free[0][i : i - n].all() and free[1][j : j - n].all():
                free[0][i : i - n] = free[1][j : j - n] = False
                found.append((i, j, -n))
        # A match that an earlier one cut short can leave a rest of this length: look again.
        if not matches:
            length = length // 2 if length >= 2 * least else least if length > least else 0
    return found


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each hashed seed, of one fixed size however many seeds there are."""
    bit = F.pmod("seed", F.lit(FILTER_BITS)) + 1
    pages = seeds.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for page, bits in pages.collect():  # at most FILTER_BITS / PAGE_BITS rows of 4 KB
        at = (page - 1) * PAGE_BITS // 8
        out[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def shared_runs(docs: DataFrame, bits: np.ndarray, least: int) -> DataFrame:
    """(id, seeds, words) of documents with seeds in the filter.

    ``words`` holds the runs of words under such seeds, each followed by a zero; no
    tile can lie anywhere else.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            words = split_words(rows.column("text"), lower=True)
            text = words.text_of_word()
            seeds = window_hashes(words.hashes, least)
            bit = seeds.view(np.int64) % FILTER_BITS
            hit = np.flatnonzero((sent.value[bit >> 3] >> (bit & 7) & 1) > 0)
            hit = hit[text[hit] == text[hit + least - 1]]
            ids, of_hit = rows.column("id"), text[hit]
            found = np.unique(of_hit)
            cut = np.searchsorted(of_hit, found, side="right")
            out = []
            for at in np.split(hit, cut[:-1]) if len(found) else []:
                under = np.unique(at[:, None] + np.arange(least))
                run_words = np.zeros(under[-1] - under[0] + 2, np.uint64)
                run_words[under - under[0]] = words.hashes[under]
                alone = (run_words[1:] == 0) & (run_words[:-1] == 0)
                out.append(run_words[np.append(~alone, True)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(found)), pa.array([np.unique(seeds[a]).view(np.int64) for a in np.split(hit, cut[:-1])][: len(found)], pa.list_(pa.int64())), pa.array(out, pa.list_(pa.int64()))],
                ["id", "seeds", "words"],
            )

    return docs.mapInArrow(run, "id long, seeds array<long>, words array<long>")


def item_words(items: DataFrame, least: int) -> DataFrame:
    """(item, item_words, seeds, times): an item's words, its different seeds and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            words = split_words(rows.column("text"), lower=True)
            each = np.split(words.hashes, words.first[1:-1])
            seeds = [np.unique(window_hashes(w, least), return_counts=True) for w in each]
            lists = [[w.view(np.int64) for w in each], [s.view(np.int64) for s, _ in seeds], [n for _, n in seeds]]
            yield pa.RecordBatch.from_arrays([rows.column("item"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["item", "item_words", "seeds", "times"])

    return items.mapInArrow(run, "item long, item_words array<long>, seeds array<long>, times array<long>")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    least: int = 5, coverage: float = 0.5,
) -> DataFrame:
    """Documents in which tiles of ``least`` words or more cover ``coverage`` of a test item.

    Returns one row per document and item: the id column, the item column, ``item_words``,
    ``covered_words``, ``n_tiles`` and ``coverage``.  Words are compared with A-Z read as a-z.

    Null and empty texts, and items with fewer than ``least`` words, match nothing.  Rows
    without an id are judged together as one document with a null id.  Rows that repeat
    an id give one row for each item, with the highest coverage.  If either table is
    empty, so is the result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    items = store(item_words(items, least).filter(F.size("seeds") > 0), "items")
    seeds = items.select("item", F.explode(F.arrays_zip("seeds", "times")).alias("x"), F.size("item_words").alias("n"))
    seeds = seeds.select("item", F.col("x.seeds").alias("seed"), F.col("x.times").alias("times"), "n")
    runs = store(shared_runs(docs, seed_filter(seeds), least), "runs")
    pairs = runs.select("id", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("id", "item", "n").agg(F.sum("times").alias("shared"))
    # A seed covers at most its own words each time it occurs in the item, so fewer can't reach the coverage.
    pairs = pairs.filter(F.col("shared") * least >= F.col("n") * coverage).select("id", "item")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for text, item in zip(rows.column("words"), rows.column("item_words"), strict=True):
                text, item = (x.values.to_numpy().view(np.uint64) for x in (text, item))
                found = tiles(text, item, least)
                out.append((len(item), sum(n for *_, n in found), len(found)))
            columns = np.array(out, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("item"), *(pa.array(columns[:, i]) for i in range(3))], ["id", "item", "item_words", "covered_words", "n_tiles"])

    both = pairs.withColumnRenamed("id", "pair_id").join(runs.drop("seeds"), F.col("pair_id").eqNullSafe(F.col("id")))
    tiled = both.join(items.drop("seeds", "times"), "item").select("id", "item", "words", "item_words").mapInArrow(run, "id long, item long, item_words long, covered_words long, n_tiles long")
    tiled = tiled.withColumn("coverage", F.col("covered_words") / F.col("item_words")).filter(F.col("coverage") >= coverage)
    best = tiled.groupBy("id", "item").agg(F.max(F.struct("coverage", "covered_words", "n_tiles", "item_words")).alias("x"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "x.item_words", "x.covered_words", "x.n_tiles", "x.coverage")
