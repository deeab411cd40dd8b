"""Removal of long passages that an earlier document already holds, by recompression.

Every text is rewritten in rounds.  The first names runs of one token; each further
round splits all symbols into left and right ones by their hash and names each pair
of a left symbol and the right symbol after it.  Names are hashes of what they stand
for, so all tasks agree on them without exchanging a dictionary.

For each symbol the rewriting also keeps the stretch of words that its existence
depends on.  If that stretch lies within a window of words, the symbol appears at the
same place of every other copy of the window.  The highest such symbol, leftmost
first, is the window's anchor: equal windows have equal anchors, wherever they stand.
Windows therefore meet by anchor; those whose anchor only one document has are
settled at once, the others are verified by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.llm.tables import blocks
from storeboard.llm.words import SPACE, Words, mix, split_words, window_hashes

BLOCK_BYTES = 4 << 20
GROUP_BYTES = 24 << 20
SEPARATOR = np.uint64(0)
MOST_ROUNDS = 40
COLUMNS = ["anchors", "ids", "starts", "counts", "windows", "known"]


def symbol_rounds(symbols: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(name, low, high) of the symbols of each round, up to the last with one that fits ``width``.

    low and high bound the tokens that a symbol depends on.  Separators stay as they are.
    """
    low = np.arange(len(symbols))
    rounds = [(symbols, low, low + 1)]
    first = np.flatnonzero(np.concatenate([[True], (symbols[1:] != symbols[:-1]) | (symbols[1:] == SEPARATOR)]))
    count = np.diff(first, append=len(symbols)).astype(np.uint64)
    name = np.where(count > 1, mix(symbols[first] + count), symbols[first])
    low, high = np.maximum(first - 1, 0), np.append(first[1:], len(symbols)) + 1
    while len(rounds) < MOST_ROUNDS and (high - low).min() <= width:
        rounds.append((name, low, high))
        side = mix(name ^ np.uint64(len(rounds))) >> np.uint64(63)
        fixed = name == SEPARATOR
        left, right = (side == 0) & ~fixed, (side == 1) & ~fixed
        joins = np.append(left[:-1] & right[1:], False)
        stays = np.insert(~joins[:-1], 0, True)
        after = np.append(np.arange(1, len(name)), len(name) - 1)
        before = np.insert(np.arange(len(name) - 1), 0, 0)
        low, high = np.where(right, low[before], low), np.where(left, high[after], high)
        name = np.where(joins, mix(name * np.uint64(3) + name[after]), name)
        name, low, high = name[stays], low[stays], high[stays]
    return rounds


def anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, number of its occurrence, first word) of every window of ``width`` words."""
    text = words.text_of_word()
    at = np.arange(len(words.hashes)) + text + 1  # a separator before, between and after the texts
    tokens = np.zeros(len(at) + len(words.first), np.uint64)
    tokens[at] = words.hashes | np.uint64(1)
    begin = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :]) if len(text) >= width else np.zeros(0, np.int64)
    anchor, occurrence = np.zeros(len(begin), np.uint64), np.zeros(len(begin), np.int64)
    left, passed = np.arange(len(begin)), 0
    for name, low, high in reversed(symbol_rounds(tokens, width) if len(begin) else []):
        place = at[begin[left]]
        nearest = np.minimum(np.searchsorted(low, place), len(low) - 1)
        fits = (low[nearest] >= place) & (high[nearest] <= place + width)
        found = left[fits]
        anchor[found], occurrence[found] = name[nearest[fits]], nearest[fits] + passed
        left, passed = left[~fits], passed + len(name)
    return anchor, occurrence, begin


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that hold ``values`` cut at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * (values.itemsize * (values.shape[1] if values.ndim > 1 else 1))
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def part_rows(part: list[int] | np.ndarray, values: list[np.ndarray], ends: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), *map(packed, values, ends)], ["part", *COLUMNS])


def flat(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def later_copies(key: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have an equal key with a smaller id."""
    order = np.lexsort((ids, key))
    key, sorted_ids = key[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    least = np.repeat(sorted_ids[first], np.diff(first, append=len(key)))
    out = np.zeros(len(key), bool)
    out[order] = sorted_ids > least
    return out


def spans(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive starts of one id as (id, first, last)."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)]) if len(ids) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids))[: len(first)] - 1
    return ids[first], starts[first], starts[last]


def anchored_windows(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Window hashes of all documents, grouped by anchor and dealt into ``parts`` by it.

    Copies within a block of documents are settled there (``known``), so a passage
    that very many documents share reaches its part once for each block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            words = split_words(rows.column("text"))
            anchor, occurrence, begin = anchors(words, width)
            if not len(begin):
                continue
            text = words.text_of_word()[begin]
            ids = rows.column("id").to_numpy(zero_copy_only=False)[text]
            start = begin - words.first[text]
            window = window_hashes(words.hashes, width)[begin]
            known = later_copies(window, ids)
            settled = np.stack(spans(ids[known], start[known]), axis=1).astype(np.int64)
            anchor, occurrence, ids, start, window = (x[~known] for x in (anchor, occurrence, ids, start, window))
            if not len(window):
                none = np.zeros(0, np.uint8)
                yield part_rows([0], [none] * 5 + [settled], [np.zeros(1)] * 5 + [np.array([len(settled)])])
                continue
            group = np.flatnonzero(np.concatenate([[True], (occurrence[1:] != occurrence[:-1]) | (start[1:] != start[:-1] + 1)]))
            count = np.diff(group, append=len(window))
            part = (mix(anchor[group]) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            each = np.repeat(group[order] - np.concatenate([[0], np.cumsum(count[order])[:-1]]), count[order]) + np.arange(len(window))
            window = window[each].view(np.uint8).reshape(-1, 8)[:, 2:]
            group, count, part = group[order], count[order], part[order]
            ends = np.flatnonzero(np.append(part[1:] != part[:-1], True)) + 1
            settled_ends = np.full(len(ends), len(settled))  # the first row carries what is settled
            values = [anchor[group], ids[group], start[group].astype(np.int32), count.astype(np.uint8), window, settled]
            yield part_rows(part[ends - 1], values, [ends] * 4 + [np.cumsum(count)[ends - 1], settled_ends])

    return docs.mapInArrow(run, "part long, " + ", ".join(f"{c} binary" for c in COLUMNS))


def repeated_windows(table: pa.Table) -> pa.Table:
    """(id, low, high): runs of window starts of a document that a smaller id has as well."""
    anchor, ids = flat(table, "anchors", np.uint64), flat(table, "ids", np.int64)
    start, count = flat(table, "starts", np.int32), flat(table, "counts", np.uint8).astype(np.int64)
    window = np.zeros((int(count.sum()), 8), np.uint8)
    window[:, 2:] = flat(table, "windows", np.uint8).reshape(-1, 6)
    order = np.argsort(anchor, kind="stable")
    same = anchor[order][1:] == anchor[order][:-1]
    several = np.zeros(len(anchor), bool)
    several[order[1:][same]] = several[order[:-1][same]] = True  # revealed: more than one place has the symbol
    each = np.repeat(np.arange(len(anchor)), count)
    at = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + start[each]
    wanted = several[each]
    each, at = each[wanted], at[wanted]
    key = mix(window.view(np.uint64).ravel()[wanted] ^ mix(anchor[each]))
    again = later_copies(key, ids[each])
    found = np.stack(spans(ids[each][again], at[again].astype(np.int64)), axis=1).astype(np.int64)
    found = np.concatenate([found, flat(table, "known", np.int64).reshape(-1, 3)])
    return pa.table({name: pa.array(found[:, i]) for i, name in enumerate(("id", "low", "high"))})


def without_repeats(docs: DataFrame, repeats: DataFrame, width: int) -> DataFrame:
    """(id, n_words, n_removed, text): the words that remain, joined by one blank."""
    ranges = repeats.groupBy("id").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            words = split_words(rows.column("text"))
            total = len(words.hashes)
            edges = np.zeros(total + 1, np.int64)
            for d, (low, high) in enumerate(zip(rows.column("low"), rows.column("high"), strict=True)):
                if low.is_valid:
                    np.add.at(edges, words.first[d] + low.values.to_numpy(), 1)
                    np.add.at(edges, words.first[d] + high.values.to_numpy() + width, -1)
            kept = np.cumsum(edges)[:total] == 0
            data, bounds = kept_text(words, kept)
            n_kept = np.concatenate([[0], np.cumsum(kept)])[words.first]
            n_words = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n_words), pa.array(n_words - np.diff(n_kept)), packed(data, bounds[1:]).cast(pa.string())],
                ["id", "n_words", "n_removed", "text"],
            )

    return docs.join(ranges, "id", "left").select("id", "text", "low", "high").mapInArrow(run, "id long, n_words long, n_removed long, text string")


def kept_text(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words, one blank between two of a text, and where each text ends."""
    text = words.text_of_word()[kept]
    start, end = words.start[kept], (words.start + words.length)[kept]
    data = np.where(SPACE[words.data], np.uint8(32), words.data)
    edge = np.zeros(len(data) + 1, np.int32)
    edge[start] += 1
    np.add.at(edge, end, -1)
    stays = np.cumsum(edge[:-1]) > 0
    stays[end[:-1][text[1:] == text[:-1]]] = True
    before = np.concatenate([[0], np.cumsum(stays)])
    bounds = np.zeros(len(words.first), np.int64)
    last = np.searchsorted(text, np.arange(len(words.first) - 1), side="right")
    some = last > 0
    bounds[1:][some] = before[end[last[some] - 1]]
    return data[stays], bounds


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words which a smaller id has too.

    Windows are judged on the texts as given.  Returns one row per input row: the id
    column, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by one
    blank.  Words are separated by ASCII white space and compared as they are.

    Null and empty texts have no words and an empty result.  Rows without an id take
    no part: nothing is removed from them or because of them.  Rows that repeat an id
    must hold the same text.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * size // GROUP_BYTES)
    found = anchored_windows(docs.filter("id is not null"), width, parts).groupBy("part").applyInArrow(repeated_windows, "id long, low long, high long")
    return without_repeats(docs, found, width).withColumnRenamed("id", id_col)
