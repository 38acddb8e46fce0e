from __future__ import annotations

from cartwheel.llm.jobs import URL_RULES
from cartwheel.llm.url_reputation import host_reputation, judge_pages


def test_parts_and_longest_rule(spark):
    urls = ["HTTP://WWW.Example.com/en/a?x=/b#c", "https://example.com/en/", "https://badexample.com/en/", "x://a.net/es/1",
            "x://com", "no scheme", None, "x://É.org:80/p#://q/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in judge_pages(pages, URL_RULES).collect()}
    assert [(got[i]["host"], got[i]["path"]) for i in range(8)] == [
        ("www.example.com", "/en/a"), ("example.com", "/en/"), ("badexample.com", "/en/"), ("a.net", "/es/1"),
        ("com", ""), ("", ""), ("", ""), ("É.org:80", "/p")]
    assert [got[i]["rule"] for i in range(5)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None]
    assert [got[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "block"]
    assert judge_pages(pages.limit(0), URL_RULES).count() == 0


def test_little_evidence_is_shrunk_to_the_domain(spark):
    outcomes = [("a.bad.net", 1)] * 60 + [("b.bad.net", 1)] * 60 + [("new.bad.net", 0)] + [("bare.bad.net", None)]
    outcomes += [("a.good.net", 0)] * 80 + [("b.good.net", 0)] * 80 + [("new.good.net", 1), ("x.org", None)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert found["a.bad.net"]["lower_bound"] > 0.8
    assert found["a.bad.net"]["share"] > found["new.bad.net"]["share"] > 0.5 > found["new.good.net"]["share"]
    assert found["bare.bad.net"]["share"] > 0.8 > 0.5 > found["x.org"]["lower_bound"]


def test_hosts_without_evidence_are_allowed(spark):
    pages = spark.createDataFrame([(1, "x://a.org/"), (1, "x://a.org/")], "page_id long, url string")
    assert [r["verdict"] for r in judge_pages(pages, URL_RULES).collect()] == ["allow", "allow"]
