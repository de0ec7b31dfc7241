"""Archived answers: redirects, character sets and the rules of robots.txt files. All rows are made up for the test."""

from datetime import datetime

import pytest

from larder import schemas
from larder.operators import robots

HTML = [("Content-Type", "text/html")]


def answers(spark, rows):
    """Rows of (url, status, headers, body), the later ones received later."""
    full = [(i, u, datetime(2026, 3, 1, 0, i), s, h, b) for i, (u, s, h, b) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW_RESPONSES)


RULES = """User-agent: *
Disallow: /

user-agent: other
User-Agent: Cook-Bot/2.0
Disallow: /tag*/x$   # note
Disallow:
Sitemap: https://h.test/map
Allow: /tag/b
Disallow: /tag/b
disallow: /с
Disallow: /%61dmin
Disallow: /*.html$
Disallow: /cost$5

User-agent: cook-bot
Disallow: /last/*/
"""


def test_rules_decide_by_length(spark):
    rows = [("https://h.test/robots.txt", 301, [("Location", "/rules")], b""),
            ("https://h.test/rules", 200, [], RULES.encode()),
            ("https://down.test/robots.txt", 503, [], b""),
            ("https://free.test/robots.txt", 404, [], b"User-agent: *\nDisallow: /")]
    want = {
        "https://h.test/": True, "https://h.test/tag/x": False, "https://h.test/tag/x/y": True,
        "https://h.test/tags/x/x": False, "https://h.test/tag/b": True, "https://h.test/%D1%81up": False,
        "https://h.test/admin": False, "https://h.test/Admin": True, "https://h.test/a.html": False,
        "https://h.test/a.html.htm": True, "https://h.test/cost$5": False, "https://h.test/last/a": True,
        "https://h.test/last/a/b": False, "https://down.test/a": False, "https://free.test/a": True,
        "https://unknown.test/a": True, "http://h.test/admin": True,
    }
    links = spark.createDataFrame([(u,) for u in want], "url string")
    got = {r.url: r.allowed for r in robots.with_allowed(links, answers(spark, rows), "cook-bot").collect()}
    assert got == want
