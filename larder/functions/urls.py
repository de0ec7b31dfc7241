"""URL parsing and canonicalisation as Spark column expressions.

The rules follow the WHATWG URL standard as far as crawl links need it:
surrounding C0 controls and spaces are ignored and tabs and line breaks are
removed, scheme and host are lower-cased, a default port is dropped, dot
segments are resolved, and characters outside the allowed sets are
percent-encoded as UTF-8. Everything runs in the JVM; per-character work is
only done for the rare values that need encoding. Multi-step parses are
DataFrame transforms with one projection per step, so that no intermediate
expression is copied into the steps that use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import computed_once

SPECIAL_PORTS = {"http": "80", "https": "443", "ws": "80", "wss": "443", "ftp": "21"}

# Unicode White_Space at either end.
_UNICODE_TRIM = r"(?U)^\s+|\s+$"
_SCHEME = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*):(.*)$"
_AUTHORITY = r"(?s)^[/\\]*([^/\\?#]*)(.*)$"
_FORBIDDEN_HOST = r"[\x00-\x20#%/:<>?@\[\\\]^|\x7f]"
# Characters each URL component percent-encodes, besides non-ASCII ones.
PATH_SET = r"[\x00-\x20\"<>`{}\x7f]"
SETTER_PATH_SET = r"[\x00-\x20\"#<>?`{}\x7f]"
QUERY_SET = r"[\x00-\x20\"#<>'\x7f]"
FRAGMENT_SET = r"[\x00-\x20\"<>`\x7f]"
OPAQUE_SET = r"[\x00-\x1f\x7f]"
# Paths and web addresses that parsing leaves as they are, unless a part of their path begins with a dot.
_PLAIN_PATH = r"^/[A-Za-z0-9_~!$&()*+,;=:@./-]*\z"
_PLAIN_URL = r"^https?://[a-z0-9.-]+/[A-Za-z0-9_~!$&()*+,;=:@./-]*\z"


def trim_unicode(col: Column) -> Column:
    """Trim Unicode White_Space from both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col, _UNICODE_TRIM, "")


def percent_encode(col: Column, char_set: str) -> Column:
    """UTF-8 percent-encode characters in ``char_set`` and all non-ASCII characters."""
    needs = "[^\\x00-\\x7e]|" + char_set
    encoded = F.array_join(
        F.transform(
            F.split(col, ""),
            lambda c: F.when(c == " ", F.lit("%20"))
            .when(c.rlike(needs), F.url_encode(c))
            .otherwise(c),
        ),
        "",
    )
    return F.when(col.rlike(needs), encoded).otherwise(col)


def _is_dot(seg: Column) -> Column:
    return F.lower(seg).isin(".", "%2e")


def _is_double_dot(seg: Column) -> Column:
    return F.lower(seg).isin("..", ".%2e", "%2e.", "%2e%2e")


def with_resolved_path(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the absolute path in ``src`` with ``.`` and ``..`` segments resolved."""
    path = F.col(src)
    df = df.withColumn("_segs", F.split(F.substring(path, 2, 1 << 30), "/"))
    kept = F.aggregate(
        F.col("_segs"),
        F.array().cast("array<string>"),
        lambda acc, s: F.when(_is_double_dot(s), F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(_is_dot(s), acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(F.col("_segs"), -1)
    df = df.withColumn("_kept", kept).withColumn(
        "_trailing", (_is_dot(last) | _is_double_dot(last)) & (F.size("_kept") > 0)
    )
    resolved = F.concat(F.lit("/"), F.array_join("_kept", "/"), F.when(F.col("_trailing"), "/").otherwise(""))
    has_dots = path.rlike(r"(?i)(^|/)(\.|%2e){1,2}(/|$)")
    return df.withColumn(out, F.when(has_dots, resolved).otherwise(path)).drop("_segs", "_kept", "_trailing")


def with_absolute_url(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: ``src`` parsed as an absolute URL and serialised, or null when it fails.

    Special schemes (http, https, ws, wss, ftp) get an authority: the host is
    lower-cased and checked, the port validated and dropped when it is the
    default, the path resolved and percent-encoded. Other schemes keep their
    text, with the scheme lower-cased and controls and non-ASCII encoded. Each
    step is its own projection so no intermediate is evaluated twice.
    """
    df = df.withColumn("_plain", F.col(src).rlike(_PLAIN_URL) & ~F.col(src).contains("/."))
    # A plainly written address is its own result, so the steps below get null for it.
    stripped = F.regexp_replace(F.when(~F.col("_plain"), F.col(src)), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    df = df.withColumn("_s", F.regexp_replace(stripped, r"[\t\n\r]", ""))
    s = F.col("_s")
    df = df.withColumns({
        "_scheme": F.lower(F.regexp_extract(s, _SCHEME, 1)),
        "_rest": F.regexp_extract(s, _SCHEME, 2),
        "_matched": s.rlike(_SCHEME),
    })
    rest = F.col("_rest")
    df = df.withColumns({
        "_auth": F.regexp_extract(rest, _AUTHORITY, 1),
        "_remainder": F.regexp_extract(rest, _AUTHORITY, 2),
    })
    auth, remainder = F.col("_auth"), F.col("_remainder")
    df = df.withColumns({
        "_userinfo": F.regexp_extract(auth, r"^(.*)@", 1),
        "_hostport": F.regexp_replace(auth, r"^.*@", ""),
        "_raw_path": F.regexp_replace(F.regexp_extract(remainder, r"^([^?#]*)", 1), r"\\", "/"),
        "_query": percent_encode(F.regexp_extract(remainder, r"^[^?#]*(\?[^#]*)", 1), QUERY_SET),
        "_fragment": percent_encode(F.regexp_extract(remainder, r"^[^#]*(#.*)$", 1), FRAGMENT_SET),
    })
    hostport, scheme = F.col("_hostport"), F.col("_scheme")
    df = df.withColumns({
        "_host": F.lower(F.regexp_extract(hostport, r"^(\[[^\]]*\]|[^:]*)", 1)),
        "_port_text": F.regexp_extract(hostport, r"^(?:\[[^\]]*\]|[^:]*):(.*)$", 1),
        "_path0": F.when(F.col("_raw_path") == "", "/").otherwise(F.col("_raw_path")),
    })
    port_text, host = F.col("_port_text"), F.col("_host")
    port_ok = port_text.rlike(r"^[0-9]{0,5}$") & ((port_text == "") | (port_text.try_cast("int") <= 65535))
    port_num = F.regexp_replace(port_text, r"^0+(?=\d)", "")
    default_port = F.coalesce(*[F.when(scheme == k, F.lit(v)) for k, v in SPECIAL_PORTS.items()], F.lit(None))
    df = df.withColumns({
        "_port": F.when((port_text == "") | (port_num == default_port), "").otherwise(F.concat(F.lit(":"), port_num)),
        "_ok": (host != "") & (host.startswith("[") | ~host.rlike(_FORBIDDEN_HOST)) & port_ok,
    })
    df = with_resolved_path(df, "_path0", "_path1")
    df = df.withColumn("_path", percent_encode(F.col("_path1"), PATH_SET))
    special_url = F.concat(
        scheme, F.lit("://"),
        F.when(F.col("_userinfo") != "", F.concat(F.col("_userinfo"), F.lit("@"))).otherwise(""),
        host, F.col("_port"), F.col("_path"), F.col("_query"), F.col("_fragment"),
    )
    other_url = F.concat(scheme, F.lit(":"), percent_encode(rest, OPAQUE_SET))
    is_special = scheme.isin(*SPECIAL_PORTS)
    value = (
        F.when(F.col("_plain"), F.col(src))
        .when(~F.col("_matched") | F.col(src).isNull(), F.lit(None))
        .when(is_special & F.col("_ok"), special_url)
        .when(is_special, F.lit(None))
        .otherwise(other_url)
    )
    temps = ["_plain", "_s", "_scheme", "_rest", "_matched", "_auth", "_remainder", "_userinfo", "_hostport",
             "_raw_path", "_query", "_fragment", "_host", "_port_text", "_path0", "_port", "_ok",
             "_path1", "_path"]
    return computed_once(df.withColumn(out, value).drop(*temps))


def origin(url: Column) -> Column:
    """``scheme://host[:port]`` of a parsed URL."""
    return F.regexp_extract(url, r"^([a-z][a-z0-9+.\-]*://[^/?#]*)", 1)


def with_rooted_path(df: DataFrame, href: str, out: str) -> DataFrame:
    """Add ``out``: ``href`` as the new path of a URL, the way a path setter stores it.

    ``?``, ``#``, spaces, controls and non-ASCII text are percent-encoded and a
    leading ``//`` stays part of the path. The result does not depend on the
    URL it is set on, so it can be computed once per link.
    """
    df = df.withColumn("_plain", F.col(href).rlike(_PLAIN_PATH) & ~F.col(href).contains("/."))
    written = F.when(~F.col("_plain"), F.col(href))
    df = df.withColumn("_setter", F.regexp_replace(F.regexp_replace(written, r"[\t\n\r]", ""), r"\\", "/"))
    df = with_resolved_path(df, "_setter", "_setter_path")
    value = F.when(F.col("_plain"), F.col(href)).otherwise(percent_encode(F.col("_setter_path"), SETTER_PATH_SET))
    return computed_once(df.withColumn(out, value).drop("_plain", "_setter", "_setter_path"))


def with_path_set(df: DataFrame, root: str, href: str, out: str) -> DataFrame:
    """Add ``out``: the URL ``root`` with its path replaced by ``href``, as a path setter does."""
    df = with_rooted_path(df, href, "_rooted_path")
    return df.withColumn(out, F.concat(origin(F.col(root)), F.col("_rooted_path"))).drop("_rooted_path")


def with_followed(df: DataFrame, base: str, ref: str, out: str) -> DataFrame:
    """Add ``out``: the web address that ``ref`` names on the page ``base``, without fragment, or null.

    ``ref`` may be absolute or leave out the scheme, the host or leading folders. An
    empty one, one that doesn't parse and one of another scheme than http(s) give null.
    """
    r = F.regexp_replace(F.col(ref), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    page = F.regexp_extract(F.col(base), r"^([^?#]*)", 1)
    folder = F.concat(origin(F.col(base)), F.regexp_extract(url_path(F.col(base)), r"^(.*/)", 1))
    text = (
        F.when(r.rlike(_SCHEME), r)
        .when(r.rlike(r"^[/\\]{2}"), F.concat(url_scheme(F.col(base)), F.lit(":"), r))
        .when(r.rlike(r"^[/\\]"), F.concat(origin(F.col(base)), r))
        .when(r.startswith("?"), F.concat(page, r))
        .when(r.startswith("#"), page)
        .when(r != "", F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), r))
    )
    df = with_absolute_url(df.withColumn("_ref", text), "_ref", "_followed")
    url = F.regexp_extract("_followed", r"^(https?://[^#]*)", 1)
    return df.withColumn(out, F.when(url != "", url)).drop("_ref", "_followed")


# Percent-encoded letters, digits, "-", ".", "_" and "~", which mean the same as the plain characters.
_PLAIN_ESCAPE = r"^%(?:2[DEde]|3[0-9]|[46][1-9A-Fa-f]|[57][0-9Aa]|5[Ff]|7[Ee])$"


_UNSAFE = r"[\x00-\x20\"<>`{}|\\^\x7f]"


def uniform_escapes(text: Column) -> Column:
    """``text`` with each character either plain or percent-encoded by one rule, so that equal paths are equal text."""
    parts = F.transform(
        F.regexp_extract_all(text, F.lit(r"(?s)%[0-9A-Fa-f]{2}|%|[^%]+"), 0),
        lambda p: F.when(p.rlike(_PLAIN_ESCAPE), F.char(F.conv(F.substring(p, 2, 2), 16, 10).cast("long")))
        .when(p.startswith("%"), F.upper(p))
        .otherwise(p),
    )
    return percent_encode(F.when(text.contains("%"), F.array_join(parts, "")).otherwise(text), _UNSAFE)


def url_path(url: Column) -> Column:
    """The path component of a serialised URL with an authority."""
    return F.regexp_extract(url, r"^[a-z][a-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def url_scheme(url: Column) -> Column:
    return F.regexp_extract(url, r"^([a-z][a-z0-9+.\-]*):", 1)


def url_host(url: Column) -> Column:
    return F.regexp_extract(url, r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)


def path_extension(path: Column) -> Column:
    """Extension of the last path segment, ignoring one trailing ``/``; null if none.

    The extension is the text after the last dot, unless the only dot leads the
    segment. ``end.`` has the empty extension.
    """
    segment = F.substring_index(F.regexp_replace(path, r"/$", ""), "/", -1)
    has_ext = segment.rlike(r"^.+\.") | segment.rlike(r"^\..*\.")
    return F.when(has_ext, F.substring_index(segment, ".", -1))


def is_ip_host(host: Column) -> Column:
    """True for IPv6 literals and for hosts a URL parser reads as IPv4 numbers."""
    last_label = F.substring_index(F.regexp_replace(host, r"\.$", ""), ".", -1)
    return host.startswith("[") | last_label.rlike(r"^(0[xX][0-9a-fA-F]*|[0-9]+)$")


def bare_host_slash(url: Column) -> Column:
    """Give a URL that has an authority but no path the path ``/``."""
    return F.when(url.rlike(r"^[a-z][a-z0-9+.\-]*://[^/?#]*$"), F.concat(url, F.lit("/"))).otherwise(url)


def with_canonical_link(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the seen-set form of a kept link.

    Cut at the first ``?``, then at the first ``%3F``; drop one trailing line
    break and all trailing slashes; a bare host then gets ``/`` back.
    """
    cut = F.substring_index(F.substring_index(F.col(src), "?", 1), "%3F", 1)
    cut = F.regexp_replace(F.regexp_replace(cut, r"(\r\n|\n|\r)$", ""), r"/+$", "")
    return computed_once(df.withColumn("_cut", cut).withColumn(out, bare_host_slash(F.col("_cut"))).drop("_cut"))


def with_seed_and_scope(df: DataFrame, root_url: str, seed: str, scope: str) -> DataFrame:
    """Add the canonical seed and the scope prefix of a typed root URL.

    The scope prefix is the trimmed, parsed text, keeping a typed trailing
    slash; the seed is that URL cut at ``?`` without trailing slashes, a bare
    host keeping ``/``.
    """
    df = df.withColumn("_root", trim_unicode(F.col(root_url)))
    df = with_absolute_url(df, "_root", scope)
    cut = F.regexp_replace(F.substring_index(F.col(scope), "?", 1), r"/+$", "")
    return df.withColumn("_cut", cut).withColumn(seed, bare_host_slash(F.col("_cut"))).drop("_cut", "_root")
