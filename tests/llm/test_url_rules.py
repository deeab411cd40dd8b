"""URL rules against a plain loop over all of them, on made-up URLs."""

import random

from storeboard.llm import queries, url_rules

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    for c in "?#":
        path = path.split(c, 1)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def verdict(url, rules):
    host, path = parts(url)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return (host, path, best[2], best[3]) if best else (host, path, None, "allow")


def judged(spark, urls, rules):
    got = url_rules.judged(spark.createDataFrame(list(enumerate(urls)), PAGES), spark.createDataFrame(rules, RULES))
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}


def test_verdicts_equal_a_loop_over_all_rules(spark):
    pick = random.Random(5)

    def host():
        return ".".join(pick.choice(["a", "b", "ab", "é", "c"]) for _ in range(pick.randint(1, 4)))

    def path():
        return "".join(pick.choice(["/", "a", "b", "/é", "ab"]) for _ in range(pick.randint(0, 6)))

    rules = {(host(), "/" + path() if pick.random() < 0.8 else ""): pick.choice(["allow", "block"]) for _ in range(300)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{host()}/{path()}{pick.choice(['', '?q=/a', '#x'])}" for _ in range(1500)]
    urls += [None, "", "no scheme", "x://", "http://A.B", "http://a.b?x://c/d", "https://a.b/\nc", "http://c/" + "a" * 50_000, "http://a.", "http://.a/"] * 2
    urls += ["http://hot.example/" for _ in range(2000)]
    got = judged(spark, urls, rules)
    assert got == {i: verdict(u, rules) for i, u in enumerate(urls)}
    assert len({r for *_, r, _ in got.values()}) > 100


def test_many_pages_under_one_rule_are_swept_in_several_ranges(spark):
    # The rules hold from before the first range to behind the last.
    rules = [("com", "", "block"), ("com", "/", "allow"), ("com", "/m/", "block")]
    urls = [f"http://s{i}.com/{'m/' if i % 3 else ''}{i}" for i in range(3000)] + [f"http://s{i}.com/" for i in range(2000)]
    assert judged(spark, urls, rules) == {i: verdict(u, rules) for i, u in enumerate(urls)}


def test_odd_tables(spark):
    assert judged(spark, [], [("a", "/", "block")]) == {}
    assert judged(spark, ["http://a/b"], []) == {0: ("a", "/b", None, "allow")}
    rules = [("A.b", "/", "allow"), ("a.B", "/", "block"), (None, "/", "block"), ("", "", "block"), ("b", None, "block")]
    assert judged(spark, ["http://x.a.b/", None], rules) == {0: ("x.a.b", "/", "a.b/", "block"), 1: ("", "", None, "allow")}
    clashing = spark.createDataFrame([(1, "http://a/b", "old", 7)], "page_id long, url string, rule string, key int")
    got = url_rules.judged(clashing, spark.createDataFrame([("a", "/b", "block")], RULES))
    assert got.columns == ["page_id", "url", "key", "host", "path", "rule", "verdict"]
    assert tuple(got.first()) == (1, "http://a/b", 7, "a", "/b", "a/b", "block")


def test_query_judges_every_page(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, sf0001).collect()}
    assert got == {p.page_id: verdict(p.url, queries.URL_RULES) for p in pages}
