"""Url parsing, host rules and learned templates on small hand-made urls."""

from pyspark.sql import functions as F

from kargo.llm import urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]


def judged(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, ok boolean, host string")
    return urls.judge_urls(df, RULES, F.col("ok")).select("row.page_id", "host", "path", "rule", "verdict", "template").collect()


def test_parts_and_rules(spark):
    cases = {
        "HTTP://A.Example.ORG/en/12?x=/es/": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://myexample.org/es/#top": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://É.com?u=http://b.org/": ("É.com", "", None, "allow"),
        "no scheme/at all": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    names = list(cases)
    got = judged(spark, [(i, u, None, "clash") for i, u in enumerate(names)])
    assert {names[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    assert judged(spark, []) == []


def test_impure_templates_are_blocked(spark):
    rows = []
    for i in range(300):
        title = "t" + "".join(chr(97 + int(c)) for c in str(i))
        rows.append((len(rows), f"http://h.net/news/{i}", True if i % 3 == 0 else None, None))
        rows.append((len(rows), f"http://h.net/spam/{title}", False if i % 3 == 0 else None, None))
        rows.append((len(rows), f"http://h.net/blog/{title}/x", i % 10 != 0 if i % 3 == 0 else None, None))
    got = judged(spark, rows)
    assert len(got) == len(rows)
    assert {(r.template, r.verdict) for r in got} == {
        ("h.net/news/#", "allow"), ("h.net/spam/*", "block"), ("h.net/blog/*/x", "allow"),
    }


def test_siblings_of_graded_purity_are_judged_apart(spark):
    rows = [(i, f"http://h.net/main/{i}", True, None) for i in range(600)]
    for tenths in range(2, 10):
        rows += [(len(rows) + i, f"http://h.net/part/{'abcdefghij'[tenths]}?{i}", i % 10 < tenths, None) for i in range(100)]
    verdicts = {r.path.split("/")[2]: r.verdict for r in judged(spark, rows) if r.path.startswith("/part")}
    assert {k: verdicts[k] for k in "cdehij"} == {"c": "block", "d": "block", "e": "block", "h": "allow", "i": "allow", "j": "allow"}


def test_small_and_deep_sections_keep_their_own_verdict(spark):
    rows = [(i, f"http://h.net/{'abcdefghij'[i % 10]}{'abcdefghij'[i // 10 % 10]}/x", i % 100 != 42, None) for i in range(2000)]
    rows += [(2000 + i, f"http://h.net/aa/b/c/d/e/{'bad' if i % 4 == 0 else 'fine'}/{i}", i % 4 != 0, None) for i in range(200)]
    got = judged(spark, rows)
    assert len(got) == len(rows)
    assert {r.template for r in got if r.verdict == "block"} == {"h.net/ce/x", "h.net/aa/b/c/d/e/bad/#"}
    assert sum(r.verdict == "block" for r in got) == 70
