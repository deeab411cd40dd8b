import hashlib
import random

from pyspark.sql import functions as F

from storeboard.llm import line_dedup, near_dedup, substring_dedup
from tests.llm.samples import SCHEMA, corpus, prose, words


def components(rows):
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").translate(low))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if part[a] != part[b]:
                part[a] = part[b] = min(part[a], part[b])
                changed = True
    return {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rows = corpus()
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == components(rows)


def test_altered_copies_of_one_text_link_as_all_pairs_do(spark):
    # Made-up copies with few to many changed words; some are copies of altered copies.
    pick, texts = random.Random(3), [words(prose(1, 150))]
    for i in range(120):
        changed = list(pick.choice(texts[-5:]) if i % 3 == 0 else texts[0])
        for _ in range(pick.randint(1, 5)):
            changed[pick.randrange(len(changed))] = f"new{pick.randrange(60)}"
        texts.append(changed[: pick.choice([len(changed), len(changed) - 6])])
    numbers = pick.sample(range(1000), len(texts))
    rows = [(i, " ".join(t), "en", "web", 1) for i, t in zip(numbers, texts, strict=True)]
    expected = components(rows)
    assert 5 < sum(kept for *_, kept in expected.values()) < 100
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected


def test_only_wanted_documents_are_stored_when_ids_differ_in_high_bits(spark):
    docs = spark.createDataFrame([(i << 33, prose(i, 20)) for i in range(200)], "id long, text string")
    wanted = docs.filter(F.col("id") < (7 << 33)).select("id")
    assert {r.id >> 33 for r in near_dedup.stored_sets(docs, wanted, 5).collect()} == set(range(7))


def test_repeated_passages_equal_a_scan_in_order(spark):
    rows, seen, expected = corpus(), {}, {}
    for i, text, *_ in sorted(rows):
        w = words(text)
        gone = [False] * len(w)
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        for k, window in enumerate(windows):
            if seen.get(window, i) < i:
                gone[k : k + 50] = [True] * 50
        for window in windows:
            seen.setdefault(window, i)
        left = " ".join(x for x, g in zip(w, gone) if not g)
        expected[i] = (len(w), sum(gone), hashlib.sha256(left.encode()).hexdigest())
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA)).withColumn("sha", F.sha2("text", 256)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.sha) for r in got} == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_windows_all_settled_within_one_block(spark):
    text = " ".join(f"v{i}" for i in range(60))
    got = substring_dedup.remove_repeats(spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {0: 0, 1: 60, 2: 60, 3: 60}


def one_edit(a, b):
    if a == b:
        return True
    if max(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len, reverse=True)
    return any(a[:j] + a[j + 1 :] == b for j in range(len(a)))


def test_repeated_lines_equal_all_pairs(spark):
    # Made-up lines over four words, so that many are one edit apart.
    lines = [f"{'ab'[i % 2]} {'abcd'[i % 4]} {'abc'[i % 3]} {'ab'[i // 3 % 2]} {'dcba'[i // 5 % 4]}{' c' * (i % 3)}" for i in range(200)]
    rows = [(i, "\n".join(lines[i * 5 : i * 5 + 5]) + "\n\n") for i in range(40)] + [(90, None), (91, "")]
    flat = [(i, k, words(line)) for i, text in rows for k, line in enumerate((text or "").split("\n")) if words(line)]
    expected = {(i, k) for n, (i, k, w) in enumerate(flat) if any(one_edit(w, v) for *_, v in flat[:n])}
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line) for r in got} == expected
    assert all((r.first_id, r.first_line) < (r.doc_id, r.line) for r in got)


def test_lines_of_one_template_all_name_the_first(spark):
    # Made-up lines that differ in one word only, each in a document of its own.
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('order ', id, ' was sent to the shop') as text").repartition(7)
    got = line_dedup.repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.line, r.first_id, r.first_line) for r in got) == [(i, 0, 0, 0) for i in range(1, 3000)]
