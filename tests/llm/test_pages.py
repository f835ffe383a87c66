"""Url rules, main texts and archives of web pages."""

from __future__ import annotations

import html
import re

import pytest

from contrail.llm import pages, queries, urls, warc

PAGE = "page_id long, url string, html string"


def plain_verdict(url):
    found = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [
        (len(rule), rule, verdict)
        for rule, verdict in queries.URL_RULES.items()
        if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts(spark, odd):
    rows = spark.read.parquet(f"{odd}/pages.parquet").collect()
    want = sorted((r.page_id, *plain_verdict(r.url)) for r in rows)
    assert sorted(map(tuple, queries.url_verdicts(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def test_odd_urls(spark):
    given = [None, "", "net/", "http://", "http://NET/", "x://a.b.net/en/x?y", "http://example.net/en", "http://EXAMPLE.net/en/#f",
             "http://anet/", "http://www.example.com/de/a/b/c", "a://b://net/", "http://org/fr/", "http://net", "http://É.net/"]
    table = spark.createDataFrame([(k, u, "x") for k, u in enumerate(given)] + [(0, None, "x")], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(list(queries.URL_RULES.items()), "rule string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(table, rules).collect()}
    assert got == {k: plain_verdict(u) for k, u in enumerate(given)}
    assert urls.judge(table, rules.limit(0)).where("verdict = 'allow'").count() == len(given) + 1
    with pytest.raises(ValueError):
        urls.judge(table, spark.createDataFrame([("net/a", "block")], "rule string, verdict string"))


def test_article_texts(spark, sf001):
    """The pages of the data mark their article, so a pattern finds the same text."""
    got = {r.page_id: r for r in queries.page_texts(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/pages.parquet").collect():
        inner = re.search(r"(?s)<article>(.*)</article>", r.html)[1]
        text = " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", " ", inner).replace("<b>", "").replace("</b>", "")).split())
        assert got[r.page_id].text == text
        assert got[r.page_id].n_chars == len(text)


def test_furniture_goes(spark):
    """Made-up pages of one site: the same slogan on each, in markup that does not say so."""
    page = "<body><div>Buy   more</div><div class='cookie-notice'>ok?</div><section>Story {0} <i>of</i>\n{0}</section><form>x</form></body>"
    rows = [(k, "http://a.org/", page.format(k)) for k in range(8)]
    rows += [(90, None, None), (91, "http://a.org/", ""), (92, "http://b.org/", "<p>a<p>b &lt;c&gt;<br>d<script>x</script><b>e"), (93, None, "<main>a<aside>b</aside><div id=comments>c</div></main>d")]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, PAGE).selectExpr("*", "1 as host", "2 as low")).collect()}
    assert got == {k: f"Story {k} of {k}" for k in range(8)} | {90: "", 91: "", 92: "a b <c> d e", 93: "a"}
    assert pages.main_texts(spark.createDataFrame([], PAGE)).count() == 0


def test_articles_are_weighed(spark):
    """Made-up sites: one uses articles for teasers only, one repeats a blurb in every article, one has copies of one page."""
    teaser = "<div>Long story {0} told outside</div><article>More {0}</article>"
    blurb = "<article><p>Story {0}</p><div>Sign up now</div></article>"
    copy = "<article>The only story</article><div>Buy more</div>"
    forms = {"a": teaser, "b": blurb, "c": copy}
    rows = [(10 * n + k, f"http://{host}.org/{k}", form.format(k)) for n, (host, form) in enumerate(forms.items()) for k in range(8)]
    rows.append((90, "http://d.org/", teaser.format(90)))
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, PAGE)).collect()}
    want = {k: f"Long story {k} told outside More {k}" for k in [*range(8), 90]}
    assert got == want | {10 + k: f"Story {k}" for k in range(8)} | {20 + k: "The only story" for k in range(8)}


def test_recurring_headings_stay(spark):
    """Made-up reports that share their title and section titles."""
    page = "<h2>Our site</h2><article><h1>Daily weather report</h1><p>Story {0} unique</p><h2>Summary</h2><p>It was {0}</p></article>"
    table = spark.createDataFrame([(k, "http://a.org/", page.format(k)) for k in range(10)], PAGE)
    got = {r.page_id: r.text for r in pages.main_texts(table).collect()}
    assert got == {k: f"Daily weather report Story {k} unique Summary It was {k}" for k in range(10)}


def test_broken_markup_is_read_as_far_as_it_goes(spark):
    """Made-up pages with declarations that no parser knows, deep nesting and a very long text."""
    bodies = ["<![foo[x]]>a story", "<p>a<![ x]> story", "<![CDATA[x]]>a story<![", "<!x>a story<!", "</>a story<a href='",
              "<div class=menu><div class=nav>" * 5000 + "a story", "<p>" + "word " * 300_000]
    table = spark.createDataFrame([(k, f"http://{k}.org/", body) for k, body in enumerate(bodies)], PAGE)
    got = {r.page_id: r.text for r in pages.main_texts(table).collect()}
    assert all(got[k].startswith("a story") for k in range(5))
    assert len(got) == len(bodies) and len(got[6]) == 5 * 300_000 - 1


def test_names_of_layouts_are_hints(spark):
    """Made-up pages whose main text lies in elements that are named after something else."""
    bodies = [
        "<div class='layout no-sidebar'><p>A long story</p><div class=sidebar>b</div></div>",
        "<div class='has-header'><article>A long story<div class=ad>b</div></article></div><div class=ad>c</div>",
        "<article><div class='w1 elementor-widget widget-title'>A long</div><div class='w2 elementor-widget'>story</div></article>",
        "<article></article><div class=ad>b</div>",
        "<article>A long story</article><div id=comments>One comment that is longer than all of the story</div>",
    ]
    table = spark.createDataFrame([(k, f"http://{k}.org/", body) for k, body in enumerate(bodies)], PAGE)
    got = {r.page_id: r.text for r in pages.main_texts(table).collect()}
    assert got == dict.fromkeys(range(5), "A long story") | {3: ""}


def test_archives_hold_every_page(spark, odd):
    rows = spark.read.parquet(f"{odd}/pages.parquet").collect()
    stored = {}
    for r in rows:
        stored[r.html or ""] = max(stored.get(r.html or "", r.page_id), r.page_id)
    want = []
    for r in rows:
        payload, first = (r.html or "").encode(), stored[r.html or ""]
        kind = ("response", None) if first == r.page_id else ("revisit", first)
        want.append((r.page_id, len(payload), warc.digest(payload), *kind, None))
    assert sorted(map(tuple, queries.archived_pages(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def test_archive_round_trip(spark, work):
    rows = [(1, "http://a/%20 b\n", "x" * 300_000), (2, None, "é\r\n\r\n"), (3, "u", "é\r\n\r\n"), (None, "u", None), (4, "v", "")]
    warc.write_archives(spark.createDataFrame(rows, PAGE), f"{work}/a", "2026-01-01T00:00:00Z", least_bytes=1)
    got = {r.page_id: r for r in warc.read_archives(spark, f"{work}/a").collect()}
    assert {k: (r.url, r.payload and bytes(r.payload).decode(), r.refers_to) for k, r in got.items()} == {
        1: (rows[0][1], rows[0][2], None), 2: (None, None, 3), 3: ("u", "é\r\n\r\n", None), None: ("u", b"", None), 4: ("v", b"", None)
    }
    assert all(r.problem is None for r in got.values())
    warc.write_archives(spark.createDataFrame([], PAGE), f"{work}/b", "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{work}/b").count() == 0


def test_broken_records_are_reported():
    """Made-up damage: a wrong length, a changed payload, and no header at all."""
    whole = warc._record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    assert "problem" not in warc.parse(whole)
    assert "length" in warc.parse(whole[:-6])["problem"]
    assert "digest" in warc.parse(whole.replace(b"\r\n\r\npayload", b"\r\n\r\npayloaf"))["problem"]
    assert "header" in warc.parse(b"nothing")["problem"]
