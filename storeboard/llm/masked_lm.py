"""Document scores from a masked language model: pseudo-log-likelihood.

A small network sees the words on both sides of a gap and predicts the word in it.
Every word of a document is masked in turn; the sum of the log-probabilities of the
words, each given its neighbours, is the document's score.

All words are counted exactly, in a stored table.  The most frequent ones are the network's
vocabulary, which grows with the corpus; all other words are one symbol to it, and their
counts tell them apart.  The vocabulary lies in classes that cover equal shares of the
corpus: the network predicts the class, then the word within it, so the probabilities of
all words add up to one without a sum over the whole vocabulary.

Training covers every place of every text once, where the texts lie: in each round the tasks
train copies of the network on their part of the texts, and the copies are averaged in
proportion to what they saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeboard.llm.tables import blocks, store
from storeboard.llm.words import mix, split_words

BLOCK_BYTES = 2 << 20
WORDS_PER_CUBE_ROOT = 32
OFFSETS = (-2, -1, 1, 2)
EMBED, HIDDEN = 8, 16
BATCH = 1 << 13
SLICE = 1 << 16


class Vocabulary:
    """The frequent words and one symbol for all others, numbered by falling count.

    ``kind`` is the class of each symbol and ``edge`` the first symbol of each class.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, other: int):
        counts = np.append(counts, other)
        order = np.argsort(-counts, kind="stable")
        symbol = np.empty(len(order), np.int32)
        symbol[order] = np.arange(len(order))
        self.other, self.blank = int(symbol[-1]), len(order)
        by_hash = np.argsort(words)
        self.words, self.symbol = words[by_hash], symbol[:-1][by_hash]
        self.counts = np.maximum(counts[order], 1)
        before = np.cumsum(self.counts) - self.counts
        share = before * int(np.ceil(np.sqrt(len(order)))) // self.counts.sum()
        self.kind = np.cumsum(np.append(False, share[1:] != share[:-1])).astype(np.int16)
        self.edge = np.searchsorted(self.kind, np.arange(self.kind[-1] + 2))

    @classmethod
    def from_parts(cls, parts: dict) -> Vocabulary:
        """The vocabulary whose ``vars`` are ``parts``, as broadcasts carry them."""
        out = cls.__new__(cls)
        vars(out).update(parts)
        return out

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(hashes), self.other, np.int32)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.symbol[at], self.other).astype(np.int32)

    def neighbours(self, symbol: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Symbols around each word; outside the text there is a blank."""
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        edge, n = max(map(abs, OFFSETS)), len(symbol)
        symbol, text = np.pad(symbol, edge), np.pad(text, edge, constant_values=-1)
        out = np.empty((n, len(OFFSETS)), np.int32)
        for j, offset in enumerate(OFFSETS):
            near = slice(edge + offset, edge + offset + n)
            out[:, j] = np.where(text[near] == text[edge : edge + n], symbol[near], self.blank)
        return out


def softmax(hidden: np.ndarray, weight: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log-probability of each row's target, powers of all outputs, their sums)."""
    powers = hidden @ weight.T
    powers -= powers.max(axis=1, keepdims=True)
    own = powers[np.arange(len(target)), target]
    np.exp(powers, out=powers)
    total = powers.sum(axis=1, keepdims=True)
    return own - np.log(total[:, 0]), powers, total


def slopes(hidden: np.ndarray, weight: np.ndarray, target: np.ndarray, powers: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a softmax by its weights and by the hidden layer."""
    powers[np.arange(len(target)), target] -= total[:, 0]
    return powers.T @ (hidden / total), powers @ weight / total


class Network:
    """Embeddings of the neighbours, one hidden layer, softmax over classes and within each."""

    def __init__(self, words: Vocabulary, flat: np.ndarray | None = None):
        self.words, n, kinds = words, len(words.kind), len(words.edge) - 1
        shapes = {
            "embed": (n + 1, EMBED), "join": (len(OFFSETS) * EMBED, HIDDEN), "bias": (HIDDEN,),
            "kind": (kinds, HIDDEN + 1), "word": (n, HIDDEN + 1),  # the last column is the bias
        }
        ends = np.cumsum([int(np.prod(s)) for s in shapes.values()])
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else np.array(flat, np.float32)
        self.views = {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), np.split(self.flat, ends[:-1]), strict=True)}

    @classmethod
    def untrained(cls, words: Vocabulary) -> Network:
        """Knows how frequent each word is, and nothing of its neighbours."""
        out = cls(words)
        for name in ("embed", "join"):
            v = out.views[name]
            v[:] = (mix(np.arange(v.size, dtype=np.uint64) + np.uint64(1)) / 2.0**64 - 0.5).reshape(v.shape)
        out.views["kind"][:, -1] = np.log(np.add.reduceat(words.counts, words.edge[:-1]))
        out.views["word"][:, -1] = np.log(words.counts)
        return out

    def log_probabilities(self, context: np.ndarray, target: np.ndarray, past: Network | None = None, rate: float = 0.0) -> np.ndarray:
        """Of each target, given its neighbours.  With ``past``, the squared gradients so far, also learn."""
        v, words = self.views, self.words
        near = v["embed"][context].reshape(len(context), -1)
        hidden = np.ones((len(context), HIDDEN + 1), np.float32)
        np.tanh(near @ v["join"] + v["bias"], out=hidden[:, :-1])
        kind = words.kind[target]
        log_p, powers, total = softmax(hidden, v["kind"], kind)
        steps = []
        if past:
            slope, back = slopes(hidden, v["kind"], kind, powers, total)
            steps.append(("kind", slice(None), slope))
        order = np.argsort(kind, kind="stable")
        ends = np.searchsorted(kind[order], np.arange(len(words.edge)))
        for c in np.flatnonzero((np.diff(words.edge) > 1) & (np.diff(ends) > 0)):
            rows, own = order[ends[c] : ends[c + 1]], slice(words.edge[c], words.edge[c + 1])
            among, seen, weight = target[rows] - words.edge[c], hidden[rows], v["word"][own]
            within, powers, total = softmax(seen, weight, among)
            log_p[rows] += within
            if past:
                slope, more = slopes(seen, weight, among, powers, total)
                back[rows] += more
                steps.append(("word", own, slope))
        if past:
            back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
            slope = (back @ v["join"].T).reshape(-1, EMBED)
            order = np.argsort(context.ravel())
            rows = context.ravel()[order]
            first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            steps += [("embed", rows[first], np.add.reduceat(slope[order], first)), ("join", slice(None), near.T @ back), ("bias", slice(None), back.sum(axis=0))]
            for name, at, slope in steps:
                past.views[name][at] += slope**2
                v[name][at] -= rate * slope / np.sqrt(past.views[name][at] + 1)
        return log_p


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often the corpus has each word, by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", 4 * BLOCK_BYTES):
            word, n = np.unique(split_words(rows.column("text"), lower=True).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return store(docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words, 32 times the cube root of the corpus's length in words."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(int(WORDS_PER_CUBE_ROOT * total ** (1 / 3))).toArrow()
    n = top.column("n").to_numpy()
    return Vocabulary(top.column("word").to_numpy().view(np.uint64), n, total - int(n.sum()))


def averaged(table: pa.Table) -> pa.Table:
    """One slice of the networks' weights, averaged by what each network has seen."""
    seen = table.column("seen").to_numpy()
    total = sum(n * np.frombuffer(w.as_buffer(), np.float32).astype(float) for n, w in zip(seen, table.column("weights"), strict=True))
    mean = (total / seen.sum()).astype(np.float32)
    return pa.table({"slice": table.column("slice")[:1], "task": table.column("task")[:1], "seen": pa.array([seen.sum()]), "weights": pa.array([mean.tobytes()], pa.binary())})


def trained(docs: DataFrame, words: Vocabulary, rounds: int = 2, rate: float = 0.2) -> Network:
    """A network that has learned from every place of all texts, each in one of the rounds."""
    spark, network = docs.sparkSession, Network.untrained(words)
    schema = "slice int, task long, seen long, weights binary"
    for turn in range(rounds):
        sent = spark.sparkContext.broadcast((vars(words), network.flat))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, flat = Vocabulary.from_parts(sent.value[0]), sent.value[1]
            own, past, seen = Network(words, flat), Network(words), 0
            for rows in blocks(batches, "text", BLOCK_BYTES):
                found = split_words(rows.column("text"), lower=True)
                target = words.symbols(found.hashes)
                context = words.neighbours(target, found.first)
                for at in range(0, len(target), BATCH):
                    own.log_probabilities(context[at : at + BATCH], target[at : at + BATCH], past, rate)
                seen += len(target)
            if seen:
                parts = [own.flat[at : at + SLICE].tobytes() for at in range(0, len(own.flat), SLICE)]
                n, task = len(parts), TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays([pa.array(range(n), pa.int32()), pa.array([task] * n, pa.int64()), pa.array([seen] * n, pa.int64()), pa.array(parts, pa.binary())], ["slice", "task", "seen", "weights"])

        part = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        near = part.mapInArrow(run, schema).groupBy("slice", (F.col("task") / 64).cast("long").alias("group")).applyInArrow(averaged, schema)
        slices = near.groupBy("slice").applyInArrow(averaged, schema).orderBy("slice").collect()
        if slices:
            network = Network(words, np.concatenate([np.frombuffer(r.weights, np.float32) for r in slices]))
    return network


def known_scores(docs: DataFrame, network: Network) -> DataFrame:
    """(id, n_words, known, others): the score of all symbols, and the words that share one."""
    sent = docs.sparkSession.sparkContext.broadcast((vars(network.words), network.flat))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary.from_parts(sent.value[0])
        model = Network(words, sent.value[1])
        for rows in blocks(batches, "text", BLOCK_BYTES):
            found = split_words(rows.column("text"), lower=True)
            target = words.symbols(found.hashes)
            context, total = words.neighbours(target, found.first), np.zeros(len(target) + 1)
            for at in range(0, len(target), BATCH):
                total[at + 1 : at + 1 + BATCH] = model.log_probabilities(context[at : at + BATCH], target[at : at + BATCH])
            total = np.cumsum(total)[found.first]
            other = target == words.other
            offsets = np.append(0, np.cumsum(other))[found.first].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.hashes[other].view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(np.diff(found.first)), pa.array(np.diff(total)), others], ["id", "n_words", "known", "others"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, known double, others array<long>")


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model trained on all of them.

    Returns one row per input row: the id column, ``n_words``, ``log_likelihood`` (sum over
    the words of the natural logarithm of their probability) and ``mean_log_likelihood``.
    Documents with a low mean are unlike the rest of the corpus.

    Null and empty texts have no words, a sum of 0 and a null mean.  Repeated rows get equal
    scores up to rounding, and ids may be null.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = word_counts(docs)
    words = vocabulary(counts)
    known = store(known_scores(docs, trained(docs, words, rounds)).withColumn("row", F.monotonically_increasing_id()), "known_scores")
    chance = F.log(F.col("n") / int(words.counts[words.other]))
    rest = known.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(chance).alias("rest"))
    out = known.drop("others").join(rest, "row", "left").withColumn("log_likelihood", F.col("known") + F.coalesce("rest", F.lit(0.0)))
    return out.select(F.col("id").alias(id_col), "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("mean_log_likelihood"))
