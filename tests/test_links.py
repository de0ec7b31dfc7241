"""Link rules on small hand-made rows, including odd spellings."""

from pyspark.sql import functions as F

from larder.functions import urls
from larder.operators import frontier, links


def _seed(spark, root):
    req = spark.createDataFrame([(1, 7, root, 0)], "crawl_id long, issue_id long, root_url string, page_limit long")
    return frontier.seed_frontier(req).collect()[0]


def test_seed_and_scope(spark):
    row = _seed(spark, "  https://H.example:443/r/ \n")
    assert row.url == "https://h.example/r"
    assert row.scope_prefix == "https://h.example/r/"
    assert row.depth == 0
    bare = _seed(spark, "https://h.example")
    assert bare.url == "https://h.example/" and bare.scope_prefix == "https://h.example/"
    query = _seed(spark, "https://h.example/a/./b/../c/?x=1")
    assert query.url == "https://h.example/a/c"


def test_prepare_exclusions(spark):
    rows = [(1, " https://h/r/promo// "), (1, "promo"), (1, ""), (1, "htp:/x/"), (1, "https://H/X"),
            (1, "https://h/r/promo"), (2, "\thttps://h/a b/ ")]
    ex = spark.createDataFrame(rows, "crawl_id long, prefix_text string")
    got = sorted(tuple(r) for r in frontier.prepare_exclusions(ex).collect())
    assert got == [(1, "htp:/x"), (1, "https://H/X"), (1, "https://h/r/promo"), (2, "https://h/a b")]


def _resolve(spark, hrefs, root="https://h/r"):
    crawls = spark.createDataFrame([(1, root)], "crawl_id long, scope_prefix string")
    anchors = spark.createDataFrame([(1, i, h) for i, h in enumerate(hrefs)], "crawl_id long, pos int, href string")
    got = {r.pos: r.url for r in links.resolve_links(anchors, crawls).collect()}
    return [got.get(i) for i in range(len(hrefs))]


def test_resolve_examples(spark):
    got = _resolve(spark, ["/r/1?x", "/r/é", "next.html", "", " /r/2", "HTTPS://H:443/r/../q",
                           "//other/x", "mailto:a@b", "/r/a b#c"])
    assert got == [
        "https://h/r/1%3Fx", "https://h/r/%C3%A9", None, None, None, "https://h/q",
        "https://h//other/x", "mailto:a@b", "https://h/r/a%20b%23c",
    ]


def test_crawlable_examples(spark):
    cases = {
        "https://h/a.html?x=1": True, "https://h/a.html%3Fx=1": False, "https://h/r/1": True,
        "https://h/v1.2/": False, "https://h/end.": False, "https://h/.hidden": True,
        "https://h/a.HTML": False, "https://h/a.htm": True, "http://h/a": True, "ftp://h/a": False,
        "https://10.0.0.1/a": False, "https://[::1]/a": False, "mailto:a@b": False, "https://h/x.pdf": False,
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: r.ok for r in df.select("url", links.crawlable(F.col("url")).alias("ok")).collect()}
    assert got == cases


def test_canonical_examples(spark):
    cases = {
        "https://h/r/1/?ref=x": "https://h/r/1", "https://h/r/1#top": "https://h/r/1#top",
        "https://h/r/1%23top": "https://h/r/1%23top", "https://h/r/1%3Fa=b": "https://h/r/1",
        "https://h/?q": "https://h/", "https://h//": "https://h/", "https://h/r/1\n": "https://h/r/1",
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.src: r.url for r in urls.with_canonical_link(df.withColumn("src", F.col("url")), "url", "url").collect()}
    assert got == cases


def test_scope_and_exclusions_are_plain_text(spark):
    rows = [(1, "https://h/rice"), (1, "https://h/r/promo/1"), (1, "http://h/r/x"), (1, "https://h/r/ok")]
    df = spark.createDataFrame(rows, "crawl_id long, url string").withColumn("scope_prefix", F.lit("https://h/r"))
    ex = spark.createDataFrame([(1, "https://h/r/promo"), (1, "https://H/r/ok")], "crawl_id long, prefix string")
    kept = links.drop_excluded(links.filter_scope(df), ex)
    assert sorted(r.url for r in kept.collect()) == ["https://h/r/ok", "https://h/rice"]


def test_every_link_rule_is_counted_in_one_pass(spark):
    """Made-up links of two crawls, one of them without exclusions."""
    hrefs = ["", "/a/x.pdf", "https://other.example/p", "/a/no/1", "/a/yes"]
    anchors = spark.createDataFrame([(c, h) for c in (1, 2) for h in hrefs], "crawl_id long, href string")
    crawls = spark.createDataFrame([(c, "https://site.example/a") for c in (1, 2)], "crawl_id long, scope_prefix string")
    exclusions = spark.createDataFrame([(1, "https://site.example/a/no"), (1, "https://site.example/b")], "crawl_id long, prefix string")
    got = links.link_outcomes(anchors, crawls, exclusions)
    rules = ["unresolved", "not_crawlable", "out_of_scope", "excluded", "kept"]
    want = [(1, h, o) for h, o in zip(hrefs, rules)] + [(2, h, o) for h, o in zip(hrefs, [*rules[:3], "kept", "kept"])]
    assert sorted((r.crawl_id, r.href, r.outcome) for r in got.collect()) == sorted(want)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Union") == 0


def test_plain_addresses_are_taken_as_they_are(spark, monkeypatch):
    hrefs = ["/", "/a/b.html", "//a//b/", "/a/../b", "/a/.", "/.x", "/a b", "/a%2e/", "/a?b=1", "/a\\b", "/a\n", "/é", None, "",
             "http://a.example/", "https://a.example/b.html", "http://a.example", "http://A.example/", "http://a.example:80/b",
             "http://u@a.example/b", "http://a.example/b/../c", "http://a.example/b?c=d", " http://a.example/b", "http:///b",
             "http://a.example/b\n", "http://a.example/b#c", "mailto:a@a.example", "a/b"]
    df = spark.createDataFrame([(h,) for h in hrefs], "href string")
    plain = {r.href: (r._rooted_path, r._absolute) for r in links.with_href_forms(df).collect()}
    for pattern in ("_PLAIN_PATH", "_PLAIN_URL"):
        monkeypatch.setattr(urls, pattern, "(?!)")
    assert plain == {r.href: (r._rooted_path, r._absolute) for r in links.with_href_forms(df).collect()}
