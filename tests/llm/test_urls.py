import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from patrolstat.llm import urls
from patrolstat.sources.tables import read_table


def plain(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    _, mark, rest = (url or "").partition("://")
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]) if mark else ""
    path = rest[cut:].split("?")[0].split("#")[0] if mark else ""
    fitting = []
    for text, verdict in rules:
        at = text.index("/")
        if host and (host == text[:at] or host.endswith("." + text[:at])) and path.startswith(text[at:]):
            fitting.append((len(text), at, text, verdict))
    return (host, path, *(max(fitting)[2:] if fitting else (None, urls.OTHERWISE)))


ODD = [
    None, "", "example.org/en/1", "http://", "http://ORG/", "http://org", "https://a.b.Example.org/en/12?x#y", "x://org/?a",
    "http://example.org/es/a", "http://notexample.org/es/a", "http://a.com/de/\n://b", "http://é.com/fr/é", "http://a.net/de/",
    "http://.org/", "http://example.org/en/" + "1" * 50_000, "ftp://q://example.org/es/", "http://example.org#/es/",
]


def test_odd_rows_and_sample(spark, sf001):
    pages = spark.createDataFrame([(i // 2, u, "x") for i, u in enumerate(ODD)], "page_id long, url string, rule string")
    found = urls.judge_urls(pages, urls.SITE_RULES).collect()
    assert [tuple(r) for r in found] == [(i // 2, *plain(u, urls.SITE_RULES)) for i, u in enumerate(ODD)]
    assert urls.judge_urls(pages.limit(0), []).collect() == []
    assert {r.verdict for r in urls.judge_urls(pages, []).collect()} == {urls.OTHERWISE}
    given_urls = {r.page_id: r.url for r in read_table(spark, sf001, "pages").collect()}
    rows = urls.pages_judged(spark, sf001).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: plain(u, urls.SITE_RULES) for i, u in given_urls.items()}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", len)
    path = tmp_path / "rules"
    path.write_bytes(urls.RuleFile.content([("aa/", "block"), ("bb/", "allow"), ("cc/", "block")]))
    assert urls.RuleFile(path).find(["aa", "x.cc", "dd"], ["/"] * 3) == (["aa/", "cc/", None], ["block", "block", "allow"])


@given(st.lists(st.text("ab.", min_size=1, max_size=4), max_size=6), st.text("ab.", max_size=6), st.text("/ab", max_size=4))
def test_agrees_with_trying_every_rule(tmp_path_factory, hosts, host, path):
    rules = [(f"{h}/{h[:2]}", "block") for h in hosts]
    file = tmp_path_factory.mktemp("rules") / "rules"
    file.write_bytes(urls.RuleFile.content(rules))
    url = f"http://{host}/{path}"
    expected = plain(url, rules)
    assert urls.RuleFile(file).find([expected[0]], [expected[1]]) == ([expected[2]], [expected[3]])
    assert np.all(np.diff(urls.RuleFile(file).digests.astype(object)) > 0)
