"""Near-duplicate lines by a deletion-neighbourhood join.

Two lines are near duplicates when one edit of a word (put in, left out or replaced)
turns one into the other and the longer one has five words or more, which keeps at
least four fifths of it.  A line's neighbourhood is the line itself and every variant
with one word deleted; lines within one edit share a variant.  Variants are joined by
hash, and the places of the deleted words tell whether one edit really is enough.

Lines within one edit also agree in their first or second half.  The halves are joined
first, and only lines that share one spell out their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.llm.decontamination import FILTER_BITS, seed_filter
from storeboard.llm.tables import blocks, store
from storeboard.llm.words import BASE, INVERSE, mix, prefix_sums, span_hashes, split_words

BLOCK_BYTES = 4 << 20
LEAST_WORDS = 5


def lines_of(texts: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(sums of word hashes, text, line number, first word, end) of each line with a word."""
    words = split_words(texts)
    text = words.text_of_word()
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.start)
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    begin = np.flatnonzero(new)
    # Each text counts its own lines from 0: take off the breaks of the texts before it.
    before = np.searchsorted(breaks, words.bounds[text[begin]])
    return prefix_sums(words.hashes), text[begin], line[begin] - before, begin, np.append(begin[1:], len(text))[: len(begin)]


def half_keys(sums: tuple[np.ndarray, np.ndarray], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the line's halves, rounded both ways so that lines one word apart agree."""
    keys = []
    for n in ((end - begin) // 2, (end - begin - 1) // 2):
        keys += [mix(span_hashes(sums, begin, begin + n) ^ BASE), span_hashes(sums, end - n, end)]
    return np.stack(keys, axis=1)


def all_lines(docs: DataFrame) -> DataFrame:
    """(id, line, full, halves) of every line with a word; short lines have no halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            sums, text, line, begin, end = lines_of(rows.column("text"))
            long = end - begin >= LEAST_WORDS - 1
            keys = half_keys(sums, begin[long], end[long]).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(long * 4)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(text)), pa.array(line), pa.array(span_hashes(sums, begin, end).view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                ["id", "line", "full", "halves"],
            )

    return docs.mapInArrow(run, "id long, line long, full long, halves array<long>")


def variants(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Deletion neighbourhoods of the lines that share a half; the line itself has place -1."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            sums, text, line, begin, end = lines_of(rows.column("text"))
            ids = rows.column("id").to_numpy(zero_copy_only=False)[text]
            full = span_hashes(sums, begin, end)
            bit = half_keys(sums, begin, end).view(np.int64) % FILTER_BITS
            shares = ((sent.value[bit >> 3] >> (bit & 7) & 1) > 0).any(axis=1) & (end - begin >= LEAST_WORDS - 1)
            # Of equal lines in the block the earliest speaks for all.
            order = np.lexsort((line, ids, full))
            first = order[np.concatenate([[True], full[order][1:] != full[order][:-1]])] if len(order) else order
            pick = first[shares[first]]
            if not len(pick):
                continue
            begin, end, size = begin[pick], end[pick], (end - begin)[pick]
            deletes = np.where(size >= LEAST_WORDS, size, 0)
            each = np.repeat(np.arange(len(pick)), deletes)
            place = np.arange(len(each)) - np.repeat(np.cumsum(deletes) - deletes, deletes)
            gone, (total, back) = begin[each] + place, sums
            rest = total[gone] - total[begin[each]] + (total[end[each]] - total[gone + 1]) * INVERSE
            key = np.concatenate([full[pick], mix(rest * back[begin[each]] + (size[each] - 1).astype(np.uint64))])
            each, place = np.concatenate([np.arange(len(pick)), each]), np.concatenate([np.full(len(pick), -1), place])
            each = pick[each]
            values = [key.view(np.int64), place.astype(np.int32), full[each].view(np.int64), ids[each], line[each].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["key", "place", "full", "id", "line"])

    return docs.mapInArrow(run, "key long, place int, full long, id long, line long")


def earlier_neighbours(entries: DataFrame) -> DataFrame:
    """(full, near): for lines with an earlier one within one edit, the earliest such line.

    Two lines are within one edit if they lack a word at the same place or if one of them
    is whole.  The least line of each place is aggregated before it is shuffled, so a variant
    that very many lines share doesn't gather them in one task.
    """
    differ = entries.groupBy("key").agg(F.min("full").alias("a"), F.max("full").alias("b")).filter("a <> b").select("key")
    entries = store(entries.join(differ, "key", "left_semi"), "shared_variants")  # most variants have one line only
    own = F.struct("id", "line", "full")
    places = entries.groupBy("key", "place").agg(F.min(own).alias("first"))
    whole = F.when(F.col("place") < 0, F.col("first"))
    keys = places.groupBy("key").agg(F.min("first").alias("every"), F.min(whole).alias("whole"))
    best = places.join(keys, "key").select("key", "place", F.when(F.col("place") < 0, F.col("every")).otherwise(F.least("first", "whole")).alias("near"))
    found = entries.join(best, ["key", "place"]).filter((F.col("near") < own) & (F.col("near.full") != F.col("full")))  # equal lines are known already
    return found.groupBy("full").agg(F.min(F.struct("near.id", "near.line")).alias("near"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to drop because an earlier line equals them or is one word edit away.

    Lines are ordered by id, then by place in the text; they are judged on the texts as
    given.  Returns one row per such line: the id column, ``line`` (from 0), ``first_id`` and
    ``first_line``, the earliest line within one edit of it or of its first equal.

    Lines without a word are never dropped; null and empty texts have none.  Rows without an
    id take no part.  Rows that repeat an id must hold the same text.  An empty table gives
    an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    lines = store(all_lines(docs), "lines")
    halves = lines.select("full", F.explode("halves").alias("seed")).groupBy("seed").agg(F.min("full").alias("a"), F.max("full").alias("b"))
    bits = seed_filter(halves.filter("a <> b").select("seed"))
    near = earlier_neighbours(store(variants(docs, bits), "line_variants"))
    equal = lines.groupBy("full").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n"))
    known = equal.join(near, "full", "left").filter("n > 1 or near is not null").select("full", F.least("first", "near").alias("first"))
    found = lines.select("full", "id", "line").join(known, "full").filter(F.struct("id", "line") > F.col("first"))
    return found.select(F.col("id").alias(id_col), "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"))
