"""Small made-up corpora and plain versions of what the operators compute."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def prose(seed, n, vocabulary=400):
    """Made-up text: lines of up to 12 invented words."""
    pick = random.Random(seed)
    out = []
    while n > 0:
        k = min(n, pick.randint(3, 12))
        out.append(" ".join(f"w{pick.randrange(vocabulary)}" for _ in range(k)))
        n -= k
    return "\n".join(out)


def corpus():
    """Copies, near copies, shared passages and odd rows, all made up for the tests."""
    pick = random.Random(7)
    texts = [prose(i, pick.choice([30, 80, 200])) for i in range(40)]
    passage = prose(99, 70)
    for i in range(8):
        changed = words(texts[i])
        changed[pick.randrange(len(changed))] = "changed"
        texts += [texts[i], " ".join(changed), f"{texts[i + 10]}\n{passage}\nend {i}"]
    texts += [None, "", "  \n\t ", "one", "One", "a b c", "x " * 300, "éß \U0001f600 " * 30, "y" * 300_000]
    rows = [(i, t, ["en", "de", None][i % 3], ["web", "books", None, "news"][i % 4], 1) for i, t in enumerate(texts)]
    pick.shuffle(rows)
    return rows
