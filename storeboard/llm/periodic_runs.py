"""Stretches of text that repeat with a period, found on a grammar (Re-Pair).

The word ids of many texts are compressed together.  Each round replaces pairs of
neighbouring symbols that occur at least twice, the most frequent first where pairs
overlap, by a new symbol that stands for the pair.  When hardly any pair repeats, the rest of
each text is joined in pairs up to one symbol, so every text is a tree.

A run lies whole in the lowest symbol that holds it, and crosses the boundary between
this symbol's two halves.  So each symbol is searched once, at its first place, for runs
that cross its boundary, however often it occurs.  What is found is then copied to all
places of the symbol.  Runs that a symbol's end has cut short lie within the whole run,
which a higher symbol has, and are merged into it.

At least half of a run lies on one side of the boundary, and it repeats there: the words
next to the boundary recur one period on.  This leaves few periods to measure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.llm.substring_dedup import kept_text, packed
from storeboard.llm.tables import blocks
from storeboard.llm.words import Words, prefix_sums, span_hashes, split_words

BLOCK_BYTES = 1 << 20
CHUNK = 1 << 20
#: The share of symbols that a round must replace; below it the rest is joined as it stands.
WORTHWHILE = 0.001
RUNS = "array<struct<start:long,length:long,period:long>>"


def frequent_pairs(names: np.ndarray, joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace in one round, none overlapping, and a number for each different pair.

    ``joint`` holds the places whose symbol and the next one belong to one text.
    """
    _, pair, times = np.unique(names[joint] << 32 | names[joint + 1], return_inverse=True, return_counts=True)
    weight = np.full(len(names) + 1, -1)
    weight[joint + 1] = np.where(times[pair] > 1, times[pair] * len(times) + pair, -1)
    here, place = weight[1:], np.arange(len(names))
    first = np.maximum.accumulate(np.where(here != weight[:-1], place, 0))
    # Of equal pairs in a row every other one is taken, counted from the first.
    chosen = np.flatnonzero((here >= 0) & (here >= weight[:-1]) & (here >= np.append(here[1:], -1)) & ((place - first) % 2 == 0))
    return chosen, here[chosen] % max(len(times), 1)


def grammar(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The new symbols of each round: (begin, middle, end) of the first place, then (symbol, begin) of every place.

    Symbols are numbered within the round; none reaches over two texts.
    """
    _, names = np.unique(words, return_inverse=True)
    begin, end, repeats = np.arange(len(words)), np.arange(1, len(words) + 1), True
    while True:
        joint = np.flatnonzero(text[:-1] == text[1:])
        if not len(joint):
            return
        if repeats:
            chosen, pair = frequent_pairs(names, joint)
            repeats = len(chosen) > WORTHWHILE * len(names)
        if not repeats:
            place = np.arange(len(text))
            first = np.maximum.accumulate(np.where(np.append(True, text[1:] != text[:-1]), place, 0))
            chosen = joint[(joint - first[joint]) % 2 == 0]
            pair = np.arange(len(chosen))
        _, where, symbol = np.unique(pair, return_index=True, return_inverse=True)
        at = chosen[where]
        yield begin[at], begin[at + 1], end[at + 1], symbol, begin[chosen]
        names[chosen], end[chosen] = names.max() + 1 + symbol, end[chosen + 1]
        left = np.ones(len(names), bool)
        left[chosen + 1] = False
        names, begin, end, text = names[left], begin[left], end[left], text[left]


def agreement(sums: tuple[np.ndarray, np.ndarray], x: np.ndarray, y: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``x`` and ``y`` on (``step`` 1) or before them (-1), ``most`` at the most."""
    low, high = np.zeros(len(x), np.int64), most
    while (low < high).any():
        n = (low + high + 1) // 2
        back = n if step < 0 else 0
        same = span_hashes(sums, x - back, x - back + n) == span_hashes(sums, y - back, y - back + n)
        low, high = np.where(same, n, low), np.where(same, high, n - 1)
    return low


def neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next and the last place with the same value, or one that is out of reach."""
    order = np.argsort(values, kind="stable")
    after, before = np.full(len(values), 1 << 62), np.full(len(values), -(1 << 62))
    same = values[order][1:] == values[order][:-1]
    after[order[:-1][same]], before[order[1:][same]] = order[1:][same], order[:-1][same]
    return after, before


def crossing_runs(
    sums: tuple[np.ndarray, np.ndarray], grams: tuple[np.ndarray, np.ndarray, np.ndarray], begin: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int, times: int,
) -> np.ndarray:
    """Rows (symbol, begin, end, period): the runs over the middle of each symbol, as far as the symbol holds them."""
    values, after, before = grams
    size, reach, found = len(sums[0]) - len(values), (end - begin) // times, [np.zeros((4, 0), np.int64)]
    for step, nearest in ((1, after), (-1, before)):
        near = middle if step > 0 else middle - size
        room = np.minimum(reach, end - size - near if step > 0 else near - begin)  # the longest period to try
        some = np.flatnonzero((end - begin >= least) & (room > 0) & (near >= begin) & (near + size <= end))
        some = some[np.abs(nearest[near[some]] - near[some]) <= room[some]]
        upto = np.cumsum(room[some])
        for part in np.split(some, np.searchsorted(upto, np.arange(CHUNK, upto[-1], CHUNK)) if len(some) else []):
            each = np.repeat(part, room[part])
            period = np.arange(1, len(each) + 1) - np.repeat(np.cumsum(room[part]) - room[part], room[part])
            same = values[near[each]] == values[near[each] + step * period]
            each, period = each[same], period[same]
            # Words ``period`` apart agree around x; see how far.
            x = middle[each] - (0 if step > 0 else period)
            low = x - agreement(sums, x, x + period, x - begin[each], -1)
            high = x + period + agreement(sums, x, x + period, end[each] - x - period, 1)
            good = high - low >= np.maximum(least, times * period)
            found.append(np.stack([each, low, high, period])[:, good])
    return np.concatenate(found, axis=1)


def runs_of(words: Words, least: int, times: int) -> np.ndarray:
    """Rows (begin, end, period) of all runs in a block of texts, in order of begin and period."""
    size = max(1, least // 2 - least // times)
    sums, text = prefix_sums(words.hashes), words.text_of_word()
    at = np.arange(max(0, len(text) - size + 1))
    values = span_hashes(sums, at, at + size)
    grams, found = (values, *neighbours(values)), [np.zeros((3, 0), np.int64)]
    for begin, middle, end, symbol, places in grammar(words.hashes, text) if len(values) else ():
        of, low, high, period = crossing_runs(sums, grams, begin, middle, end, least, times)
        if not len(of):
            continue
        order = np.argsort(symbol, kind="stable")
        first, n = np.searchsorted(symbol[order], of), np.bincount(symbol)[of]
        each = np.repeat(np.arange(len(of)), n)  # once for every place of the symbol
        place = order[np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n) + first[each]]
        shift = places[place] - begin[of[each]]
        found.append(np.stack([low[each] + shift, high[each] + shift, period[each]]))
    begin, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, begin))  # the smallest period of a stretch is the one that counts
    order = order[np.append(True, np.diff(begin[order]) + np.diff(end[order]) * (len(text) + 1) != 0)[: len(order)]]
    order = order[np.lexsort((-end[order], begin[order], period[order]))]
    begin, end, period = begin[order], end[order], period[order]
    until = np.maximum.accumulate(end + period * (len(text) + 1))  # a run's cut pieces lie within it
    whole = np.append(True, end[1:] + period[1:] * (len(text) + 1) > until[:-1])[: len(end)]
    begin, end, period = begin[whole], end[whole], period[whole]
    order = np.lexsort((period, begin))
    return np.stack([begin, end, period])[:, order]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """Find the periodic runs of every text, and the text with each run cut to its first period.

    A run is a stretch of ``least`` words or more that repeats its first ``period`` words, the
    fewest possible, for ``times`` periods or more (at least 3), and that no word next to it
    continues.  Returns one row per input row: the id column, ``n_words``, ``runs`` (a list of
    ``start``, counted from word 0, ``length`` and ``period``, in order of start and period)
    and ``text``, the kept words joined by one blank.

    Words are separated by ASCII white space and compared as they are.  Null and empty texts
    have no runs and an empty result.  Ids are only carried along, so they can be null or
    repeat.  An empty table gives an empty result.
    """
    if times < 3:
        raise ValueError("a run has three periods or more")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            words = split_words(rows.column("text"))
            begin, end, period = runs_of(words, least, times)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edges, begin + period, 1)
            np.add.at(edges, end, -1)
            data, bounds = kept_text(words, np.cumsum(edges[:-1]) == 0)
            first = np.searchsorted(begin, words.first)
            start = begin - words.first[np.searchsorted(words.first, begin, side="right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(end - begin), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), runs), packed(data, bounds[1:]).cast(pa.string())],
                ["id", "n_words", "runs", "text"],
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, text string").withColumnRenamed("id", id_col)
