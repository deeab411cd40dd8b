import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from storeboard.llm import decontamination, masked_lm, quality, toxicity
from storeboard.llm.words import split_words
from tests.llm.samples import SCHEMA, corpus, prose, words


def test_benchmark_passages_are_found_in_any_order(spark):
    items = [(i, " ".join(f"q{i}x{k}" for k in range(40))) for i in range(3)] + [(8, None), (9, "too short")]
    a = items[1][1].split()
    reordered = " ".join([*a[20:], "between", *a[:20]]).upper()
    docs = [
        (1, f"{prose(1, 50)} {items[0][1]} {prose(2, 50)}"), (2, f"{prose(3, 30)} {reordered}"), (3, prose(4, 90)),
        (4, " ".join(a[:12])), (5, None), (6, ""), (None, items[2][1]),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.covered_words) for r in got} == {(1, 0, 40), (2, 1, 40), (None, 2, 40)}
    assert decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_benchmark_items_that_repeat_themselves_are_found(spark):
    items = [(1, "row row row your boat " * 12), (2, "0 " * 3000)]
    docs = [(1, f"{prose(1, 50)} {items[0][1]} {prose(2, 50)}"), (2, f"{prose(3, 50)} {'0 ' * 4000}"), (3, f"{prose(4, 50)} row row row your boat")]
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.covered_words) for r in got.collect()} == {(1, 1, 60), (2, 2, 3000)}


def test_quality_counts_and_verdicts(spark):
    rows = corpus() + [(900, " ".join(f"w{i}###" for i in range(100)), "en", "web", 1)]
    got = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, SCHEMA), least_docs=20).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w, r = words(text), got[i]
        lines = [x for x in (text or "").split("\n") if words(x)]
        runs = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        count = {x: runs.count(x) for x in set(runs)}
        repeated = {j for k, x in enumerate(runs) if count[x] > 1 for j in range(k, k + 8)}
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    assert not got[900].kept and not got[900].base_failed
    assert all(got[i].kept for i in range(40) if not got[i].base_failed)


def test_quality_ranges_follow_the_quantiles_of_each_source(spark):
    # Made-up texts: short words in one source and long ones in the other, some far from the rest.
    pick, rows = random.Random(5), []
    for i in range(300):
        usual = 4 if i % 2 else 9
        letters = usual + pick.choice([-1, -0.5, 0, 0, 0.5, 1]) * 0.2 + (i % 25 == 0) * pick.choice([-1.4, 1.4])
        n_long = round(40 * (letters - int(letters)))
        rows.append((i, " ".join(f"{i * 40 + k:x}".rjust(int(letters) + (k < n_long), "x")[-int(letters) - (k < n_long):] for k in range(40)), "en", f"s{i % 2}", 1))
    got = quality.judged(spark.createDataFrame(rows, SCHEMA)).collect()
    for odd in (0, 1):
        own = {r.doc_id: r.letters_per_word for r in got if r.doc_id % 2 == odd and not r.base_failed}
        low, middle, high = (sorted(own.values())[-int(-q * len(own) // 1) - 1] for q in (0.1, 0.5, 0.9))
        expected = {i for i, x in own.items() if middle - 6 * min(middle - low, 3 * (high - middle)) <= x <= middle + 6 * min(high - middle, 3 * (middle - low))}
        assert len(own) == 150 and {r.doc_id for r in got if r.kept and r.doc_id in own} == expected
        assert odd or len(expected) < len(own)


def test_toxicity_of_held_out_texts(spark):
    # Made-up texts; "vilebrute" and "grimtoad" stand for slurs.
    pick = random.Random(3)
    def text(i, toxic):
        w = words(prose(i, 60))
        return " ".join(w[:30] + [pick.choice(["Vilebrute", "grimtoads"])] * (2 * toxic) + w[30:])
    rows = [(i, text(i, i % 4 == 0), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, "x"), (1001, "", "x")], "doc_id long, text string, toxic_score string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 5] + [(5000, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.scored(docs, labels).collect()}
    assert all((got[i].toxic_score >= 0.5) == y for i, _, y in rows if i % 5 == 0)
    assert got[1000].toxic_score < 0.5 and got[1001].toxic_score < 0.5 and got[1000].toxic_evidence == []
    assert set(got[20].toxic_evidence) <= {i for i, _, y in rows if y and i % 5}
    assert all(i not in r.toxic_evidence for i, r in got.items())
    index = toxicity.fitted(docs.select(F.col("doc_id").alias("id"), "text"), labels.selectExpr("doc_id id", "toxic label").dropna(), 2000, 1.0, 1.0, 0.0)
    vectors = {}
    for i, t, _ in rows:
        at = index.column[toxicity.byte_terms(pa.array([t]))[0]]
        vectors[i] = dict(zip(*(x.tolist() for x in index.vector(at[at >= 0])), strict=True))
    for i, own in vectors.items():
        cosine = [0.0 if j == i else sum(w * vectors[j].get(t, 0.0) for t, w in own.items()) for j in index.ids.tolist()]
        without = index.ids.tolist().index(i) if i in index.ids else -1
        number, found = index.nearest(np.array(list(own), int), np.array(list(own.values())), 15, without)
        assert np.allclose(found, sorted((c for c in cosine if c > 0), reverse=True)[:15]) and np.allclose(found, [cosine[n] for n in number])
    assert len(index.ids) > 4 * toxicity.INDEX_BLOCK
    assert toxicity.scored(docs, labels.limit(0)).agg(F.max("toxic_score")).first()[0] == 0


def test_masked_model_prefers_word_order_of_the_corpus(spark):
    pick = random.Random(1)
    line = lambda: f"the {pick.choice(['cat', 'dog'])} {pick.choice(['sees', 'likes'])} the {pick.choice(['bird', 'leaf'])} in the yard"
    texts = [" . ".join(line() for _ in range(20)) for _ in range(300)]
    mixed = [" ".join(pick.sample(words(t), len(words(t)))) for t in texts[:20]]
    rows = [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(mixed)), (None, None), (2000, "")]
    got = {r.doc_id: r for r in masked_lm.scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].mean_log_likelihood > got[1000 + i].mean_log_likelihood + 0.3 for i in range(20))
    assert got[2000].log_likelihood == 0 and got[2000].mean_log_likelihood is None and got[None].n_words == 0


def test_masked_scores_equal_a_plain_loop_over_all_words(spark):
    rare = " ".join(f"rare{i // 2} w{i % 50}" for i in range(1500))  # made up: more words than the vocabulary takes
    rows = [(1000, rare)] + [(i, t) for i, t, *_ in corpus() if len(t or "") < 10_000]
    docs = spark.createDataFrame(rows, "id long, text string")
    counts = Counter(w for _, t in rows for w in words((t or "").lower()))
    stored = masked_lm.word_counts(docs)
    assert sorted(r.n for r in stored.collect()) == sorted(counts.values())
    vocabulary = masked_lm.vocabulary(stored)
    model = masked_lm.trained(docs, vocabulary)
    v, edge, others = model.views, vocabulary.edge, vocabulary.counts[vocabulary.other]
    assert len(vocabulary.words) < len(counts) and np.abs(v["word"][:, :-1]).max() > 0

    def shares(logits):
        powers = [math.exp(x) for x in logits]
        return [x / sum(powers) for x in powers]

    def chances(near):
        hidden = np.append(np.tanh(np.concatenate([v["embed"][x] for x in near]) @ v["join"] + v["bias"]), 1)
        return [k * x for c, k in enumerate(shares(v["kind"] @ hidden)) for x in shares(v["word"][edge[c] : edge[c + 1]] @ hidden)]

    got = {r.id: r.known - sum(math.log(others) for _ in r.others) for r in masked_lm.known_scores(docs, model).collect()}
    whole = {r.doc_id: r.log_likelihood for r in masked_lm.scored(docs, "id").withColumnRenamed("id", "doc_id").collect()}
    for i, text in rows[:12]:
        w = words((text or "").lower())
        hashes = split_words(pa.array([text]), lower=True).hashes
        symbols = [vocabulary.blank] * 2 + list(vocabulary.symbols(hashes)) + [vocabulary.blank] * 2
        score = rest = 0
        for k, word in enumerate(w):
            p = chances([symbols[k], symbols[k + 1], symbols[k + 3], symbols[k + 4]])
            assert abs(sum(p) - 1) < 1e-4
            score += math.log(p[symbols[k + 2]])
            if symbols[k + 2] == vocabulary.other:
                score -= math.log(others)
                rest += math.log(counts[word])
        assert abs(got[i] - score) < 1e-3 * max(1, len(w))
        assert abs(whole[i] - score - rest) < 0.05 * max(1, len(w))
