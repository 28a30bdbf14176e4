"""Extraction and url decisions on built pages; their content is made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from takedown_lens.llm import pages, urls

SHELL = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
    "<header>Site {0}</header><nav><ul><li><a href='/x'>Home</a></li></ul></nav><!-- ad --><div class=\"ad box\">Buy {0}</div>{1}"
    "<div id='comments'><p>Nice {0}</p></div><aside>More</aside><form>Mail <input></form><footer>&copy; {0}</footer></body></html>"
)


def test_marked_article():
    body = "<article><header><h1>Big &amp; new</h1></header><p><b>One\n  two.<br>three<p>a < b &lt;i&gt;</p><div class='share'>Share</div></article>"
    assert pages.main_text(SHELL.format(1, body), set()) == "Big & new\nOne two. three\na < b <i>"
    assert pages.main_text("<article><h1>Cut</h1><p>off <scr", set()) == "Cut\noff < scr".replace("< scr", "<scr")


def test_template_of_a_host_without_marked_articles(spark):
    rows = [
        (i, f"http://site.example/{i}", SHELL.format(i, f"<div class='box'><p>Read our rules first, all of them, before you go on</p></div>"
         f"<div class='body'><h2>Title {i}</h2><p>Text {i} of some length</p><p>Second {i}</p></div>"), "x")
        for i in range(12)
    ] + [(50, None, None, "x"), (51, "http://site.example/51", "", "x"), (52, "other", "<p>Plain " + "word " * 30_000, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, TEMPLATE string")
    found = {r["page_id"]: r for r in pages.extract_main_text(frame).collect()}
    for i in range(12):
        assert found[i]["text"] == f"Title {i}\nText {i} of some length\nSecond {i}"
        assert found[i]["n_chars"] == len(found[i]["text"])
    assert found[50]["text"] == found[51]["text"] == ""
    assert found[52]["text"] == ("Plain " + "word " * 30_000).strip()
    assert pages.extract_main_text(frame.where(F.lit(False))).count() == 0


def test_template_of_a_host_with_marked_articles(spark):
    rules = "<div class='box'><p>Read our rules first, all of them</p></div>"
    rows = [(i, f"http://site.example/{i}", SHELL.format(i, f"<article><h1>Title {i}</h1>{rules}<p>Text {i}</p><div class='end'><p>End {i}</p></div></article>")) for i in range(8)]
    # The longest slot of these pages is not in what they mark: a teaser.
    rows += [(i, f"http://other.example/{i}", SHELL.format(i, f"<article>Teaser {i}</article><div class='body'><p>Story {i} {'goes on ' * 9}</p></div>")) for i in range(10, 18)]
    rows += [(i, f"http://same.example/{i}", SHELL.format(i, f"<article><p>One text for all</p></article><div class='at'>Seen {i}</div>")) for i in range(20, 28)]
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert found[i] == f"Title {i}\nText {i}\nEnd {i}"
        assert found[10 + i] == f"Story {10 + i} {'goes on ' * 9}".strip()
        assert found[20 + i] == "One text for all"


def test_url_rules_and_aliases(spark):
    rows = [
        (1, "http://a.org/x", ""),
        (2, "HTTPS://Shop.Example.COM/en/7?q#f", None),
        (3, "https://www.example.com/en/", ""),
        (4, "http://m.site.net/es/1", "<link href='http://a.org/x?utm_source=y' rel='canonical'>"),
        (5, "http://b.org/y", '<meta http-equiv="refresh" content="0; url=/z">'),
        (6, "http://b.org/z/", '<link rel="canonical" href="http://c.net/fr/2">'),
        (7, "http://c.net/fr/2", ""),
        (8, "http://d.org/", "<link rel=canonical href=http://c.net/fr/3>"),
        (9, "http://c.net/fr/3", "<link rel=canonical href=http://e.com/>"),
        (10, "http://e.com/", ""),
        (11, None, None), (12, "no url", ""), (13, "http://host.net?x", ""),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows] + [(1, "http://a.org/x", "", "x")], "page_id long, url string, html string, RULE string")
    rules = spark.createDataFrame(urls.DEFAULT_RULES, "host string, path string, verdict string")
    result = urls.judge_urls(frame, rules).collect()
    found = {r["page_id"]: tuple(r)[1:] for r in result}
    assert len(result) == len(rows) + 1
    assert found[2] == ("shop.example.com", "/en/7", "example.com/en/", "block")
    assert found[3] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[1] == ("a.org", "/x", None, "block")
    assert found[5][3] == found[6][3] == "block"
    assert found[8] == ("d.org", "/", None, "allow") and found[9][3] == "block"
    assert found[11] == found[12] == ("", "", None, "allow") and found[13] == ("host.net", "", None, "allow")
    assert urls.judge_urls(frame.where(F.lit(False)), rules).count() == 0


def test_every_link_carries_decisions_also_from_pages_not_given(spark):
    moved = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://a.org/x", "<link rel=canonical href=http://c.net/fr/2>"),
        (2, "http://b.org/y", "<link rel=canonical href=http://b.org/y>" + moved.format("http://c.net/es/2")),
        (3, "http://d.org/in/y", moved.format("next?a=1&amp;b=2")),
        (4, "http://d.org/in/next?a=1&b=2", moved.format("http://c.net/es/3")),
        (5, "http://e.org/", "<link rel=canonical href=http://e.org/z>"),
        (6, None, moved.format("http://c.net/es/4")),
        (7, "http://f.org/", moved.format("http://c.net/es/5") + moved.format("http://f.com/")),
    ]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.DEFAULT_RULES, "host string, path string, verdict string")
    found = {r["page_id"]: r["verdict"] for r in urls.judge_urls(frame, rules).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}


def test_only_links_carry_decisions(spark):
    """Without links, a page isn't judged by one whose url differs in a slash."""
    rows = [(1, "http://a.net/es", "<p>"), (2, "http://a.net/es/", "<p>"), (3, "http://b.org/1", "<link rel=canonical href='http://a.net/es/2'>")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.DEFAULT_RULES, "host string, path string, verdict string")
    assert {r["page_id"]: r["verdict"] for r in urls.judge_urls(frame, rules).collect()} == {1: "allow", 2: "block", 3: "block"}


def test_headings_that_all_articles_share_stay(spark):
    """Also when the table holds every page twice."""
    page = (
        "<html><body><div class='top'><p>Site name</p></div><div class='text'><h1>Title {0}</h1><h2>Summary</h2><p>Short text {0}.</p>"
        "<h2>Details</h2><p>Much longer text {0} with more words.</p><div class='box'><p>Follow us</p></div></div></body></html>"
    )
    rows = [(i, f"http://one.example/{i}", page.format(i)) for i in range(8)]
    for given in (rows, rows * 2):
        found = pages.extract_main_text(spark.createDataFrame(given, "page_id long, url string, html string")).collect()
        assert len(found) == len(given)
        for row in found:
            i = row["page_id"]
            assert row["text"] == f"Title {i}\nSummary\nShort text {i}.\nDetails\nMuch longer text {i} with more words."
