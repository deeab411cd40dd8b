"""Periodic runs against a plain search over every period, on made-up texts."""

import random

import pyarrow as pa
import pytest

from storeboard.llm import periodic_runs
from storeboard.llm.words import split_words
from tests.llm.samples import prose, words


def plain_runs(w, least=24, times=3):
    found = {}
    for q in range(1, len(w) // times + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(least, times * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((b, e - b, q) for (b, e), q in found.items())


def collapsed(w, runs):
    gone = {i for b, n, q in runs for i in range(b + q, b + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def texts():
    pick = random.Random(11)
    out = [None, "", " \n", "x", "x " * 23, "x " * 24, "x y " * 12, "é\n" * 3000, prose(1, 60)]
    for i in range(60):
        parts = []
        for _ in range(pick.randint(1, 6)):
            unit = [pick.choice("ab" if i % 2 else "abcdefgh") for _ in range(pick.randint(1, 30))]
            parts += unit * pick.randint(1, 7) + unit[: pick.randrange(len(unit) + 1)]
            if i % 3 == 0:
                parts += words(prose(pick.randrange(5), 20))
        out.append(" ".join(parts))
    inner = "a b " * 12 + "c "
    out += [inner * 5, (inner * 3 + "d ") * 4, out[20] + " " + out[21], out[20]]
    fib = ["a", "a b"]
    while len(fib) < 15:
        fib.append(f"{fib[-1]} {fib[-2]}")
    return out + [fib[-1], " ".join(pick.choice("ab") for _ in range(3000))]


@pytest.mark.parametrize("least, times", [(24, 3), (6, 3), (9, 4)])
def test_runs_equal_a_search_over_every_period(least, times):
    rows = texts()
    block = split_words(pa.array(rows, pa.string()))
    begin, end, period = periodic_runs.runs_of(block, least, times)
    got = {i: [] for i in range(len(rows))}
    for b, e, q in zip(begin.tolist(), end.tolist(), period.tolist(), strict=True):
        i = int(block.text_of_word()[b])
        got[i].append((b - int(block.first[i]), e - b, q))
    expected = {i: plain_runs(words(t), least, times) for i, t in enumerate(rows)}
    assert got == expected
    assert sum(map(len, expected.values())) > 60


def test_operator_cuts_runs_to_their_first_period(spark):
    rows = [(i % 50 if i % 7 else None, t, 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.periodic_runs(docs).collect()]
    expected = []
    for i, text, _ in rows:
        runs = plain_runs(words(text))
        expected.append((i, len(words(text)), runs, collapsed(words(text), runs)))
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []
