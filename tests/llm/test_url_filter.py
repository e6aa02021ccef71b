from pyspark.sql import functions as F

from eavlake.llm.url_filter import judge

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def slow_verdict(url, rules):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:end], rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = tail[:min([tail.index(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [(len(r), r.index("/"), r, v) for r, v in rules
            if (host == r[:r.index("/")] or host.endswith("." + r[:r.index("/")])) and path.startswith(r[r.index("/"):])]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_match_brute_force(spark):
    urls = [None, "", "no scheme", "http://", "http://EXAMPLE.org", "https://a.example.org/es/x?y#z", "x://example.org/en/12",
            "x://badexample.org/es/1", "x://example.org/en/2", "x://a.b.com/fr/", "x://a.com/de/\nq", "x://com/de/", "x://É.com/de/1",
            "x://a.com?de/", "x://a.com#/de/", "x://y.com/frx", "x://u:p@example.org:80/es/", "x://a..com/de/", "x://org/://b"]
    urls += [f"http://h{i % 61}.example.{'org' if i % 2 else 'com'}/{('en', 'de', 'fr', 'es')[i % 4]}/{i}" for i in range(4000)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "rules long, url string")
    for rules in (RULES, [(f"h{i}.example.org/", "block") for i in range(0, 60, 3)] + [("example.org/e", "allow")]):
        got = judge(pages, "url", spark.createDataFrame(rules, "rule string, verdict string")).collect()
        assert {r.rules: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: slow_verdict(u, rules) for i, u in enumerate(urls)}


def test_no_rules_or_pages(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    page = spark.createDataFrame([("http://a.org/x",)], "url string")
    assert judge(page, "url", none, "block").select("rule", "verdict").first() == (None, "block")
    assert judge(page.where(F.lit(False)), "url", spark.createDataFrame(RULES, none.schema)).count() == 0


def test_input_columns_of_added_names_give_way(spark):
    pages = spark.createDataFrame([("http://a.org/x", "old", "old")], "url string, host string, verdict string")
    judged = judge(pages, "url", spark.createDataFrame([("org/", "block")], "rule string, verdict string"))
    assert judged.columns == ["url", "host", "path", "rule", "verdict"] and judged.first().verdict == "block" and judged.first().host == "a.org"
