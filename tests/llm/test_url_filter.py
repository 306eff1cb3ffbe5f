"""Web addresses: rules by hand, and a model that learns what the rules had in common."""

from marketlens.llm.url_filter import filter_urls

RULES = [("bad.org", "/", "block"), ("good.org", "/", "allow"), ("bad.org", "/docs/", "allow")]


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "0 AS score")
    return {r.page_id: r for r in filter_urls(pages, RULES).collect()}


def test_hosts_paths_and_rules(spark):
    urls = ["http://A.Bad.ORG/X?q", "https://bad.org/docs/1#a", "http://notbad.org/", "http://bad.org", "bad.org/", None, "", "x://é.good.org/Ü"]
    got = [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(judged(spark, urls).items())]
    assert got == [
        ("a.bad.org", "/X", "bad.org/", "block"),
        ("bad.org", "/docs/1", "bad.org/docs/", "allow"),
        ("notbad.org", "/", None, got[2][3]),
        ("bad.org", "", None, got[3][3]),
        ("", "", None, got[4][3]),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("é.good.org", "/Ü", "good.org/", "allow"),
    ]


def test_model_judges_what_no_rule_fits(spark):
    # Made up: blocked addresses speak of pills and casinos, accepted ones of science.
    bad, good = ["cheap-pills", "casino-win", "pills-casino"], ["physics-paper", "biology-notes", "paper-notes"]
    urls = [f"http://bad.org/{bad[i % 3]}/{i}" for i in range(150)] + [f"http://good.org/{good[i % 3]}/{i}" for i in range(150)]
    new = ["http://new.net/casino-pills", "http://new.net/win-cheap", "http://new.net/physics-notes", "http://new.net/biology"]
    found = judged(spark, urls + new + new[:1])
    assert [found[300 + i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "block"]


def test_without_rules_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (1, "http://a.b/c")], "page_id long, url string")
    assert [r.verdict for r in filter_urls(pages, []).collect()] == ["allow", "allow"]
    assert filter_urls(pages.limit(0), RULES).count() == 0
