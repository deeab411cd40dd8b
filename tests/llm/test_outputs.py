import base64
import hashlib
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeboard.llm import decontamination, line_dedup, masked_lm, mixing, near_dedup, quality, sharding, substring_dedup, toxicity, warc
from tests.llm.samples import SCHEMA, corpus, prose, words


def test_mix_meets_the_targets_of_its_sources(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA).filter("doc_id <> 71")
    got = mixing.mixed(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed(docs.repartition(5)).collect()))
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        largest[r.source] = max(largest[r.source], r["size"])
        assert 0 <= r.copies <= 2
    weight = dict(zip(["books", "news", "web", None], (3, 1, 2, 3)))
    target, free, left = {}, set(sizes), 1.5 * sizes.total()
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * rate > 2 * sizes[s]} or free
        for s in full:
            target[s] = min(2.0 * sizes[s], weight[s] * rate)
            left -= target[s]
        free = free - full
    assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in target.items()}
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in sizes)


def test_shards_are_whole_and_balanced(spark):
    rows = corpus() * 3 + [(5000 + i, "the same text in very many rows", "en", "web", 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA).filter("n_chars = 1 and doc_id <> 72").withColumn("shard", F.lit("old"))
    got = sharding.sharded(docs, shards=4).collect()
    assert len(got) == docs.count()
    for s in range(4):
        own = [r for r in got if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    size = Counter()
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 1
    assert max(size.values()) < 1.05 * min(size.values())


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i % 300} " + "word " * (i % 7), "en", "web", 1) for i in range(1500)]
    rows += [(5000 + i, "copied often", "en", "web", 1) for i in range(80)]
    got = sharding.sharded(spark.createDataFrame(rows, SCHEMA), shards=4).collect()
    places = {}
    for r in got:
        places.setdefault(r.text, set()).add(r.shard)
    assert len(got) == len(rows) and all(len(p) == 1 for p in places.values())
    n = Counter(r.shard for r in got)
    assert len(n) == 4 and max(n.values()) < 1.05 * min(n.values())


def test_large_groups_stay_whole_while_a_shard_has_room(spark, monkeypatch):
    # Per shard there are 500 rows: three groups fill most of one each, the fourth more than one.
    rows = [(i, f"copied text {i % 3}", "en", "web", 1) for i in range(1200)] + [(2000 + i, "copied text 9", "en", "web", 1) for i in range(600)]
    rows += [(3000 + i, f"other text {i}", "en", "web", 1) for i in range(200)]
    for rows_per_part in (sharding.ROWS_PER_PART, 0.01):
        monkeypatch.setattr(sharding, "ROWS_PER_PART", rows_per_part)
        got = sharding.sharded(spark.createDataFrame(rows, SCHEMA), shards=4).collect()
        places = [{r.shard for r in got if r.text == f"copied text {k}"} for k in (0, 1, 2, 9)]
        assert [len(p) for p in places[:3]] == [1, 1, 1] and len(set.union(*places[:3])) == 3 and len(places[3]) > 1
        n = Counter(r.shard for r in got)
        assert max(n.values()) < 1.05 * min(n.values())
        assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n[s])) for s in range(4))


def test_archive_gives_every_payload_back(spark):
    pages = [
        (1, "http://a.example/x y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example/", None), (4, "http://b.example/", ""),
        (5, "http://c.example/", "head\r\n\r\nWARC/1.1\r\n\r\né\n"), (None, "http://d.example/", "<p>one</p>"), (9, "u", "<p>one</p>"),
    ]
    for least, originals in ((0, {1: 9, 2: 9, 3: 4}), (1, {1: 9, 2: 9})):
        path = tempfile.mkdtemp(prefix="archive-") + "/warc"
        warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path, least_bytes=least, compression="gzip" if least else "none")
        got = {r.page_id: r for r in warc.read_archive(spark, path, payloads=True).collect()}
        for page, _, html in pages:
            data = (html or "").encode()
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            kind = "revisit" if page in originals else "response"
            r = got[page]
            assert (bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (data, len(data), digest, kind, originals.get(page))


OPERATORS = {
    "quality": quality.judged, "masked_lm": masked_lm.scored, "lines": line_dedup.repeated_lines, "near": near_dedup.near_duplicates,
    "passages": substring_dedup.remove_repeats, "mix": mixing.mixed, "shards": sharding.sharded,
    "toxicity": lambda docs: toxicity.scored(docs, docs.sparkSession.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")),
    "leaks": lambda docs: decontamination.contaminated(docs, docs.sparkSession.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    """Empty tables, null ids, repeated rows and columns that have an operator's own names."""
    odd = [(None, "a b c", "en", "web", 1), (None, None, None, None, None), (3, "x y z", "en", "web", 1), (3, "x y z", "en", "web", 1)]
    docs = spark.createDataFrame(odd, SCHEMA)
    for c in ("id", "size", "part", "key", "target", "n_words", "words", "slot", "label"):
        docs = docs.withColumn(c, F.lit("clash"))
    assert OPERATORS[name](docs.limit(0)).collect() == []
    assert len(OPERATORS[name](docs).collect()) == {"lines": 0, "leaks": 0}.get(name, 4)


def test_pipeline_keeps_clean_documents(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    leak = " ".join(f"q{k}" for k in range(30))
    rows = corpus() + [(800, f"intro {leak}", "en", "web", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 0, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = after
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert set(range(40)) <= kept and 800 not in kept and not kept & {40, 43, 46}
    result = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in result.select("doc_id").collect()} <= kept and "shard" in result.columns
    assert len(words(leak)) == 30


@pytest.mark.parametrize("rows", [0, 1000])
def test_pipeline_on_empty_tables_and_clashing_columns(spark, rows):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame(corpus(), SCHEMA).limit(rows)
    for c in ("id", "label", "size", "copies", "target", "component_id", "item_id", "toxic_score", "shard", "slot"):
        docs = docs.withColumn(c, F.lit("clash"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").limit(rows).write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").limit(rows).write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert set(got.columns) == set(docs.columns) and (got.count() > 0) == (rows > 0)
    assert got.filter("size <> 'clash' or copies <> 'clash' or toxic_score <> 'clash'").count() == 0


def test_archive_of_an_empty_table_and_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "u", "one"), (2, "u", "one")], "page_id long, url string, html string")
    for c in ("payload", "payload_digest", "record_type", "refers_to", "size"):
        pages = pages.withColumn(c, F.lit("clash"))
    for n, expected in ((0, []), (2, [(1, "revisit", 2), (2, "response", None)])):
        path = tempfile.mkdtemp(prefix="archive-") + "/warc"
        warc.write_archive(pages.limit(n), path)
        assert sorted((r.page_id, r.record_type, r.refers_to) for r in warc.read_archive(spark, path).collect()) == expected


def test_pipeline_drops_documents_four_fifths_alike(spark):
    text = [f"w{k}" for k in range(104)]  # 100 runs of five words
    near = [*text[:50], "new", "words", *text[50:]]
    near[20] = "other"
    docs = spark.createDataFrame([(2, " ".join(near), "en", "web", 1), (1, " ".join(text), "en", "web", 1)], SCHEMA)
    runs = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in (text, near)]
    assert 0.8 <= len(runs[0] & runs[1]) / len(runs[0] | runs[1]) < 0.85
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_pipeline_judges_rows_without_an_id_of_their_own(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    leak = " ".join(f"q{k}" for k in range(30))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = [(i, prose(n, 80), "en", "web", 1) for n, i in enumerate([None, None, None, 7, 7])]
    docs = spark.createDataFrame([*clean, *clean, (None, f"intro {leak}", "en", "web", 1), (7, f"other {leak}", "en", "web", 1)], SCHEMA)
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert Counter(r.text for r in docs.collect()) == {text: 2 for _, text, *_ in clean}
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(r.text for r in docs.collect()) == sorted(text for _, text, *_ in clean)
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, folder).collect())
    assert 7 <= mixed.total() <= 8 and set(mixed.values()) == {1, 2}  # one and a half times 5 documents
