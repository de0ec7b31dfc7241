"""What sites allow crawlers to load, by their ``robots.txt`` files (RFC 9309)."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import urls
from larder.functions.columns import computed_once
from larder.operators.joins import lookup_side
from larder.operators.responses import final_answers
from larder.session import work_dir

_PRODUCT = re.compile(r"\*|[A-Za-z_-]*")
_RULE = pa.struct([("allow", pa.bool_()), ("pattern", pa.string())])

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rules_for(text: str, crawler: str) -> list[dict]:
    """The rules of all groups that name ``crawler``, or of those for all crawlers if none does."""
    rules: dict[str, list] = {}
    named, open_group = [], False
    for line in re.split(r"[\r\n]+", text):
        key, colon, value = line.partition("#")[0].partition(":")
        key, value = key.strip().lower(), value.strip()
        if key == "user-agent" and colon:
            named = named if open_group else []
            open_group = True
            named.append(_PRODUCT.match(value)[0].lower())
            rules.setdefault(named[-1], [])
        elif key in ("allow", "disallow") and colon:
            open_group = False
            for name in set(named) if value else ():
                rules[name].append({"allow": key == "allow", "pattern": value})
    return rules.get(crawler.lower(), rules.get("*", []))


def parsed_rules(body: Column, crawler: str) -> Column:
    """``array<struct<allow, pattern>>`` of a ``robots.txt`` body, read as UTF-8."""

    @F.arrow_udf("array<struct<allow boolean, pattern string>>")
    def parse(bodies: pa.Array) -> pa.Array:
        texts = ((b.as_py() or b"").decode("utf-8-sig", "replace") for b in bodies)
        return pa.array([rules_for(t, crawler) for t in texts], pa.list_(_RULE))

    return parse(body)


def prepared(rule: Column) -> Column:
    """A rule with its length and the texts between its wildcards, in order.

    ``to_end`` tells that the last text must end the path.
    """
    pattern = urls.uniform_escapes(rule["pattern"])
    to_end = pattern.endswith("$") & ~pattern.rlike(r"\*\$$")
    body = F.regexp_replace(F.regexp_replace(pattern, r"\$$", ""), r"\$", "%24")
    pieces = F.split(body, r"\*")
    return F.struct(
        F.length(pattern).alias("length"), rule["allow"].alias("allow"), to_end.alias("to_end"),
        F.get(pieces, F.lit(0)).alias("start"),
        F.filter(F.slice(pieces, 2, F.size(pieces)), lambda p: p != "").alias("rest"),
    )


def fits(rule: Column, path: Column) -> Column:
    """Whether a prepared rule matches ``path``: each text is looked for behind the one before."""
    loose = F.when(rule["to_end"], F.slice(rule["rest"], 1, F.greatest(F.size(rule["rest"]) - 1, F.lit(0))))
    found = F.aggregate(
        F.coalesce(loose, rule["rest"]), F.length(rule["start"]) + 1,
        lambda at, piece: F.when(at == 0, 0).otherwise(
            F.when(F.call_function("locate", piece, path, at) == 0, 0)
            .otherwise(F.call_function("locate", piece, path, at) + F.length(piece))
        ),
    )
    last = F.get(rule["rest"], F.size(rule["rest"]) - 1)
    ended = F.when(F.size(rule["rest"]) == 0, path == rule["start"]).otherwise(
        path.endswith(last) & (found > 0) & (found + F.length(last) <= F.length(path) + 1)
    )
    return path.startswith(rule["start"]) & F.when(rule["to_end"], ended).otherwise(found > 0)


def site_rules(responses: DataFrame, crawler: str) -> DataFrame:
    """``site, closed, rules`` for each site with an archived ``robots.txt``.

    A site is a scheme with host and port. Redirects are followed. ``closed`` sites
    answered with a server error; only answers of status 200 to 299 give rules.
    """
    files = final_answers(responses).withColumn("site", urls.origin(F.col("url"))).where(
        F.col("url") == F.concat("site", F.lit("/robots.txt"))
    )
    bodies = responses.select("response_id", "body").join(
        lookup_side(files.select("response_id").distinct()), "response_id", "left_semi"
    )
    rules = computed_once(bodies.select("response_id", parsed_rules(F.col("body"), crawler).alias("rules")))
    given = F.when(F.col("http_status").between(200, 299), F.transform("rules", prepared))
    return files.join(rules, "response_id", "left").select(
        "site", F.coalesce(F.col("http_status").between(500, 599), F.lit(False)).alias("closed"), given.alias("rules")
    )


def with_allowed(links: DataFrame, responses: DataFrame, crawler: str) -> DataFrame:
    """Add ``allowed``: whether ``crawler`` may load ``url`` by its site's archived ``robots.txt``.

    The longest matching rule decides, and permission wins a tie. Sites without an
    answer, or with another than success or a server error, allow everything.
    """
    out = work_dir(links.sparkSession, "site-rules")
    site_rules(responses, crawler).write.parquet(out)
    rules = lookup_side(links.sparkSession.read.parquet(out))
    rest = F.regexp_extract("url", r"^[a-z][a-z0-9+.\-]*://[^/?#]*([^#]*)", 1)
    path = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    plain = F.replace(F.replace(urls.uniform_escapes(path), F.lit("*"), F.lit("%2A")), F.lit("$"), F.lit("%24"))
    joined = computed_once(links.withColumns({"site": urls.origin(F.col("url")), "_path": plain})).join(rules, "site", "left")
    matching = F.filter("rules", lambda r: fits(r, F.col("_path")))
    decisive = F.array_max(F.transform(matching, lambda r: F.struct(r["length"], r["allow"].alias("allow"))))
    allowed = ~F.coalesce("closed", F.lit(False)) & F.coalesce(decisive["allow"], F.lit(True))
    return joined.withColumn("allowed", allowed).drop("site", "closed", "rules", "_path")
