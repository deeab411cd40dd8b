"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over runs of five bytes, which find a slur inside longer words
and need no tokenizer for any language.  The terms are those that stand out in toxic
examples.  A bounded number of examples is indexed by posting lists, cut into blocks that
keep the largest weight of each term: the bound on a block's cosine tells when no further
block can hold a nearer example, so the nearest ones found are exact.  They vote, the
nearer the more, and are returned as evidence.  An example has no vote on itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from storeboard.llm.tables import blocks
from storeboard.llm.words import LOWER, SPACE, mix, text_bytes

BLOCK_BYTES = 1 << 20
LENGTH = 5
BUCKETS = 1 << 20
EXAMPLES = 2000
INDEX_BLOCK = 64
BLOCKS_AT_ONCE = 4


def byte_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(term, text number) of each run of five bytes within a text, A-Z read as a-z."""
    data, bounds = text_bytes(texts)
    code = np.where(SPACE[data], np.uint8(32), LOWER[data]).astype(np.uint64)
    n = max(0, len(code) - LENGTH + 1)
    value = np.zeros(n, np.uint64)
    for i in range(LENGTH):
        value = (value << np.uint64(8)) | code[i : i + n]
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    within = text[:n] == text[LENGTH - 1 :] if n else np.zeros(0, bool)
    return (mix(value[within]) % np.uint64(BUCKETS)).astype(np.int32), text[:n][within]


def spans(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` to before its ``end``."""
    size = end - begin
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class Index:
    """Posting lists of the examples' unit vectors, in blocks of ``INDEX_BLOCK`` examples."""

    column: np.ndarray  # number of each term in the index, or -1
    idf: np.ndarray
    weight: np.ndarray  # documents that an example of each label stands for
    ids: np.ndarray | None = None
    toxic: np.ndarray | None = None
    lists: np.ndarray | None = None  # where each term's blocks begin
    block: np.ndarray | None = None
    largest: np.ndarray | None = None  # weight of the term within the block
    postings: np.ndarray | None = None  # where the block's postings begin
    example: np.ndarray | None = None
    value: np.ndarray | None = None

    def vector(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms, count = np.unique(columns, return_counts=True)
        weight = (1 + np.log(count)) * self.idf[terms]
        return terms, weight / max(np.sqrt((weight**2).sum()), 1e-12)

    def fill(self, rows: list) -> None:
        """Index ``rows`` of (id, label, terms, weights), like ones next to each other."""
        self.ids, self.toxic = (np.array([r[c] for r in rows], np.int64) for c in ("id", "label"))
        example = np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows])
        term = np.array([t for r in rows for t in r.terms], np.int64)
        value = np.array([w for r in rows for w in r.weights], float)
        order = np.lexsort((example, term))
        term, self.example, self.value = term[order], example[order], value[order]
        block = self.example // INDEX_BLOCK
        new = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.block, self.postings = block[new], np.append(new, len(term))
        self.largest = np.maximum.reduceat(self.value, new) if len(new) else self.value
        self.lists = np.searchsorted(term[new], np.arange(len(self.idf) + 1))

    def nearest(self, terms: np.ndarray, weight: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples that share a term, but for ``without``."""
        lists = spans(self.lists[terms], self.lists[terms + 1])
        weight, block = np.repeat(weight, self.lists[terms + 1] - self.lists[terms]), self.block[lists]
        bound = np.bincount(block, weight * self.largest[lists])
        order = np.argsort(-bound, kind="stable")
        number, cosine = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, np.count_nonzero(bound), BLOCKS_AT_ONCE):
            if len(cosine) == k and bound[order[at]] < cosine[-1]:
                break
            now = np.zeros(len(bound), bool)
            now[order[at : at + BLOCKS_AT_ONCE]] = True
            own = lists[now[block]]
            begin, end = self.postings[own], self.postings[own + 1]
            postings = spans(begin, end)
            total = np.bincount(self.example[postings], np.repeat(weight[now[block]], end - begin) * self.value[postings])
            if 0 <= without < len(total):
                total[without] = 0
            found = np.flatnonzero(total)
            number, cosine = np.concatenate([number, found]), np.concatenate([cosine, total[found]])
            best = np.lexsort((number, -cosine))[:k]
            number, cosine = number[best], cosine[best]
        return number, cosine


def document_counts(texts: DataFrame, by_label: bool) -> DataFrame:
    """(term, label, n): documents with each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for rows in blocks(batches, "text", BLOCK_BYTES):
            term, text = byte_terms(rows.column("text"))
            pairs = np.unique(text.astype(np.int64) * BUCKETS + term)
            label = rows.column("label").to_numpy(zero_copy_only=False) if by_label else np.zeros(rows.num_rows, np.int64)
            for y in (0, 1):
                total[y] += np.bincount(pairs[label[pairs // BUCKETS] == y] % BUCKETS, minlength=BUCKETS)
        label, term = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(label), pa.array(total[label, term])], ["term", "label", "n"])

    return texts.mapInArrow(run, "term long, label long, n long").groupBy("term", "label").agg(F.sum("n").alias("n"))


def fitted(docs: DataFrame, examples: DataFrame, per_label: int, lift: float, least_chi2: float, least_share: float) -> Index:
    """Index a bounded number of examples; document frequencies come from all documents.

    ``docs`` has id and text, ``examples`` id and label.
    """
    spark = docs.sparkSession
    sizes = {r.label: r.n for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("id")
    chosen = [r for y in (0, 1) for r in examples.filter(F.col("label") == y).orderBy(order, "id").limit(per_label).collect()]
    sample = F.broadcast(spark.createDataFrame(chosen, "id long, label long").dropDuplicates(["id"]))
    texts = docs.join(sample, "id")
    n = np.array([max(1, sum(r.label == y for r in chosen)) for y in (0, 1)], float)
    counts = document_counts(texts, True).groupBy("term").agg(*(F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1)))
    a, b = F.col("n1"), F.col("n0")
    share = (a + b) / float(n.sum())
    chi2 = (a - share * n[1]) ** 2 / (share * n[1] * (1 - share)) + (b - share * n[0]) ** 2 / (share * n[0] * (1 - share))
    # Terms that few examples have may come from copies of one text.
    terms = counts.filter((a / n[1] > lift * b / n[0]) & (a > n[1] * least_share) & (share < 1)).withColumn("chi2", chi2).filter(F.col("chi2") > least_chi2)
    terms = [r.term for r in terms.select("term").orderBy("term").collect()]
    column = np.full(BUCKETS, -1, np.int32)
    column[terms] = np.arange(len(terms))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows_read = np.zeros(len(terms), np.int64), 0
        for rows in blocks(batches, "text", BLOCK_BYTES):
            term, text = byte_terms(rows.column("text"))
            at = column[term]
            pairs = np.unique(text[at >= 0].astype(np.int64) * max(1, len(terms)) + at[at >= 0])
            found += np.bincount(pairs % max(1, len(terms)), minlength=len(terms))
            rows_read += rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(terms))), pa.array(np.insert(found, 0, rows_read))], ["at", "n"])

    seen = {r["at"]: r["n"] for r in docs.select("text").mapInArrow(frequencies, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()}
    idf = np.log((1 + seen.get(-1, 0)) / (1 + np.array([seen.get(i, 0) for i in range(len(terms))], float))) + 1
    index = Index(column, idf, np.array([sizes.get(y, 0) / n[y] for y in (0, 1)]))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, "text", BLOCK_BYTES):
            term, text = byte_terms(rows.column("text"))
            at = column[term]
            each = [index.vector(at[(text == d) & (at >= 0)]) for d in range(rows.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("label"), pa.array([t for t, _ in each], pa.list_(pa.int64())), pa.array([w for _, w in each], pa.list_(pa.float64()))],
                ["id", "label", "terms", "weights"],
            )

    rows = [r for r in texts.mapInArrow(vectors, "id long, label long, terms array<long>, weights array<double>").collect() if r.terms]
    rows.sort(key=lambda r: (r.terms[int(np.argmax(r.weights))], r.id))  # like examples share blocks
    index.fill(rows)
    return index


def scored(
    docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", score_col: str = "toxic_score", evidence_col: str = "toxic_evidence",
    k: int = 15, per_label: int = EXAMPLES, lift: float = 3.0, least_chi2: float = 24.0, least_share: float = 0.02, prior_weight: float = 1.0,
) -> DataFrame:
    """Add a score (0 to 1) and its evidence (ids of the nearest examples) to ``docs``.

    ``examples`` has the id column and ``label_col`` (1 toxic, 0 not); at most ``per_label``
    of each label are indexed, chosen by the hash of their id.  All columns of ``docs`` stay;
    columns that have the name of a result are replaced.

    The score is the examples' toxic share, weighted by nearness and mixed with the overall
    share at ``prior_weight``; texts without an indexed term, null and empty ones among them,
    get the overall share and no evidence.  Examples without a label, an id or a document are
    passed over, and a row's own example doesn't count for it.  Without any examples every score is 0.  Rows that repeat an id and its text get equal scores.
    """
    columns = [c for c in docs.columns if c not in (score_col, evidence_col)]
    docs = docs.select(*columns)
    examples = examples.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label")).filter("id is not null and label in (0, 1)")
    index = fitted(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), examples, per_label, lift, least_chi2, least_share)
    sent = docs.sparkSession.sparkContext.broadcast(vars(index))
    labelled = {r.label: r.n for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    prior = labelled.get(1, 0) / max(1, sum(labelled.values()))

    own = "own_" + max(docs.columns, key=len)  # a name that no column has

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(**sent.value)
        number_of = {i: number for number, i in enumerate(index.ids.tolist())}
        for rows in blocks(batches, text_col, BLOCK_BYTES):
            term, text = byte_terms(rows.column(text_col))
            at = index.column[term]
            at, text = at[at >= 0], text[at >= 0]
            score, evidence = np.full(rows.num_rows, prior), [[]] * rows.num_rows
            without = [number_of.get(i, -1) for i in rows.column(own).to_pylist()]
            cut = np.searchsorted(text, np.arange(rows.num_rows + 1))
            for d in np.flatnonzero(np.diff(cut)).tolist():
                number, cosine = index.nearest(*index.vector(at[cut[d] : cut[d + 1]]), k, without[d])
                toxic = index.toxic[number]
                vote = cosine**2 / (1.05 - cosine) * index.weight[toxic]  # far examples hardly count
                total = vote.sum() / max(index.weight[1], 1e-12)
                score[d] = ((vote * toxic).sum() / max(index.weight[1], 1e-12) + prior * prior_weight) / (total + prior_weight)
                evidence[d] = index.ids[number]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], [*columns, score_col, evidence_col])

    added = [StructField(score_col, DoubleType()), StructField(evidence_col, ArrayType(LongType()))]
    return docs.withColumn(own, F.col(id_col).cast("long")).mapInArrow(run, StructType([*docs.schema.fields, *added]))
