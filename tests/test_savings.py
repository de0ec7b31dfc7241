"""Savings by excluded folders, compared with crawls that leave each folder out."""

import random

from larder.operators import savings


def replay(links, seed, folder=None):
    """Pages that a search from ``seed`` reaches without entering ``folder``."""
    reached, open_ = {seed}, [seed]
    while open_:
        page = open_.pop()
        for src, url in links:
            if src == page and url not in reached and not (folder and url.startswith(folder)):
                reached.add(url)
                open_.append(url)
    return reached


def test_savings_equal_separate_crawls(spark):
    draw = random.Random(5)
    seeds = {1: "https://a.test/r", 2: "https://b.test/", 3: "https://c.test/alone"}
    rows, want, admitted = [], {}, []
    names = ["soup", "soup-2", "soup/hot", "soup/hot/1", "soup-2/x", "cake/1", "cake/2", "cake/Big/3", "about", "tea//x/y"]
    for crawl_id, seed in list(seeds.items())[:2]:
        urls = [seed, *(f"{seed.rstrip('/')}/{n}" for n in names)]
        links = {(draw.choice(urls), draw.choice(urls)) for _ in range(22)} | {(seed, urls[3]), (urls[3], urls[8]), (urls[8], seed)}
        rows += [(crawl_id, *link) for link in links]
        pages = replay(links, seed)
        admitted += [(crawl_id, u) for u in pages]
        recipes = {u for u in pages if u[-1].isdigit()}
        cuts = {u[:i] for u in pages for i, c in enumerate(u) if c == "/"}
        for folder in (c for c in cuts if c.startswith(seed) and c != seed and not c.endswith("/")):
            left = replay(links, seed, folder)
            want[crawl_id, folder] = (len(pages - left), len(recipes - left), len(left), len(recipes & left))
    admitted.append((3, seeds[3]))
    got = savings.exclusion_savings(
        spark.createDataFrame(admitted, "crawl_id long, url string"),
        spark.createDataFrame(rows, "crawl_id long, src_url string, url string"),
        spark.createDataFrame(list(seeds.items()), "crawl_id long, url string"),
        spark.createDataFrame([(u,) for _, u in admitted if u[-1].isdigit()], "url string"),
    )
    assert len(want) > 5
    assert {(r.crawl_id, r.folder): tuple(r)[2:] for r in got.collect()} == want
