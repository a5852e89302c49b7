"""Judging made-up addresses."""

from flowgauge.llm.urls import judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.net/en/ads/")]
TERMS = {"spam": 2, "win": 1, "cash": 1, "now": 1}


def test_rules_and_terms(spark):
    cases = [
        ("https://Example.NET/en/1?x=/ads/", "example.net", "/en/1", "example.net/en/", "allow"),
        ("https://m.example.net/en/ads/2#top", "m.example.net", "/en/ads/2", "example.net/en/ads/", "block"),
        ("http://a.net/spam", "a.net", "/spam", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.com?next=http://b.net/", "a.com", "", None, "allow"),
        ("http://a.com/spam-list", "a.com", "/spam-list", None, "block"),
        ("http://a.com/spammer", "a.com", "/spammer", None, "allow"),
        ("http://a.com/win/win/WIN", "a.com", "/win/win/WIN", None, "allow"),
        ("http://win.com/cash%20now", "win.com", "/cash%20now", None, "block"),
        ("http://É.com/\nb", "É.com", "/\nb", None, "allow"),
        ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("http://a.com/" + "x" * 100_000 + "/spam", "a.com", "/" + "x" * 100_000 + "/spam", None, "block"),
    ]
    rows = [(n, url, "x", "y") for n, (url, *_) in enumerate(cases)] + [(0, cases[0][0], "x", "y"), (None, None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    found = judge_urls(pages, RULES, TERMS).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.page_id is not None:
            assert tuple(row)[1:] == cases[row.page_id][1:]
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], {}).collect()} == {"allow"}
