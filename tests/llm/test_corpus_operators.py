"""Corpus operators against brute-force versions on small tables made up for the tests."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import (
    contamination,
    curve_shards,
    language,
    line_dedup,
    page_templates,
    queries,
    shingle_join,
    source_mix,
    spot_fingerprints,
    toxicity,
    url_rules,
)
from larder.llm.work import connected_groups
from larder.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, copies int, id long, position int"


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies in chains, exact copies, nulls, blanks, one long text and shared lines."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", " \t\n ", "one", "One two", "one TWO", "!!! ???", "É é straße 1"]
    for _ in range(6):
        base = [rng.choice(words) for _ in range(rng.randint(20, 120))]
        for _ in range(8):
            out.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randint(0, 2)):
                base[rng.randrange(len(base))] = rng.choice(words)
    out += ["\n".join([" Terms APPLY\t", f"text {i}", "", "terms apply"]) for i in range(12)]
    out.append(" ".join(rng.choice(words) for _ in range(60_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, and columns whose names the operators use themselves."""
    rows = [
        (i * 3, t, [None, "en", "de"][i % 3], [None, "a", "b", "hot", "hot"][i % 5], 1, "k", 5, 9, 2)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_groups(docs, texts, width, percent):
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^ \t-\r]+", ascii_lower(t))
        sets[3 * i] = {tuple(w[j : j + width]) for j in range(max(1, len(w) - width + 1))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            n = len(sets[a] & sets[b])
            if a < b and n and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs, width, percent).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


def test_tiles_do_not_change_the_groups(docs, monkeypatch):
    want = sorted(map(tuple, shingle_join.similar_groups(docs).collect()))
    monkeypatch.setattr(shingle_join, "TILE_DOCUMENTS", 3)
    monkeypatch.setattr(shingle_join, "TILE_SHINGLES", 200)
    assert sorted(map(tuple, shingle_join.similar_groups(docs).collect())) == want


def test_parts_of_sets_leave_the_disk(spark, docs):
    root = checkpoint_root(spark)
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    shingle_join.similar_groups(docs).collect()
    left = [name for name in os.listdir(root) if name.startswith("shingle-") and name not in before]
    assert left and not [name for name in left if "parts" in spark.read.parquet(os.path.join(root, name)).columns]


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(3)
    for _ in range(2_000):
        percent = int(rng.choice([80, 85, 90]))
        a = np.unique(rng.integers(1, 1 << 63, int(np.exp(rng.uniform(0, 6))), dtype=np.uint64))
        b = np.unique(np.append(a[: max(1, int(len(a) * rng.uniform(0.8, 1)))], rng.integers(1, 1 << 63, rng.integers(0, 1 + len(a) // 6), dtype=np.uint64)))
        both = len(np.intersect1d(a, b))
        if 100 * both >= percent * (len(a) + len(b) - both):
            assert np.intersect1d(shingle_join.part_keys(a, percent), shingle_join.part_keys(b, percent)).size


def test_connected_groups_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 101)]
    got = {r.id: r.group_id for r in connected_groups(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("block", [16 << 20, 300])
def test_benchmark_matches(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    long = texts[10].split()
    items = [(1, " ".join(long[3:19])), (2, " ".join(long[5:18])), (3, "one, two"), (4, None), (5, ""), (6, "terms apply"), (6, "w1")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[j : j + 13])].add(str(i))
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[tuple(w[j : j + n])]
        want[3 * i] = (len(w), len(hit), sorted(found))
    rows = contamination.benchmark_matches(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
    assert next(r for r in rows if r.doc_id == 30).longest_words == 16


def test_suffix_array_is_sorted():
    words = np.random.default_rng(1).integers(0, 3, 500).astype(np.uint64)
    order = contamination.suffix_array(words, 13)
    beginnings = [tuple(words[i : i + 13]) for i in order]
    assert sorted(order) == list(range(500)) and beginnings == sorted(beginnings)


def test_common_lines(docs, texts):
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\f\r"))
    lines = {3 * i: (t or "").split("\n") for i, t in enumerate(texts)}
    count = collections.Counter(k for ls in lines.values() for k in {key(x) for x in ls} if k)
    want = {}
    for d, ls in lines.items():
        kept = [x for x in ls if count[key(x)] < 10]
        want[d] = (len(ls), len(ls) - len(kept), "\n".join(kept))
    got = {r[0]: tuple(r[1:]) for r in line_dedup.drop_common_lines(docs).collect()}
    assert got == want and any(v[1] for v in want.values())


def test_source_targets_and_copies(docs, texts):
    rows = source_mix.document_copies(docs).collect()
    size = {3 * i: len(re.findall(r"[^ \t-\r]+", t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == size
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(size.values()))
    assert all(t <= 3 * s + 1e-6 for s, t in targets.values())
    open_ = {s: t for s, (n, t) in targets.items() if t < 3 * n - 1e-6}
    weight = dict(zip(["a", "b", "hot", None], [5, 2, 1, 5], strict=True))
    assert len({round(t / weight[s], 3) for s, t in open_.items()}) == 1
    assert all(0 <= r.copies <= 3 for r in rows)
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_an_id_under_two_sources_is_mixed_row_by_row(spark):
    rows = [(1, "a b c", "x"), (1, "d e f", "y"), (2, "g h i", "x"), (None, "j k l", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {(r.doc_id, r.source): r.copies for r in source_mix.document_copies(docs).collect()}
    got = collections.Counter((r.doc_id, r.source) for r in source_mix.mix_sources(docs).collect())
    assert got == collections.Counter(want) and sum(want.values()) > 0


def test_hilbert_index_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    index = curve_shards.hilbert_index(cells, bits=3)
    assert sorted(index) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_shards_are_even_and_slots_gapless(docs):
    doubled = docs.unionByName(docs.where("doc_id < 60"))
    rows = queries.sharded(doubled).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == doubled.count() and set(slots) == set(range(16))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in spot_fingerprints.compare_with_edits(docs).collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        q = len(t) // 4
        edited = t[: len(t) - q] + after[:q]
        assert rows[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[3 * i].n_chars == len(t)
    same = collections.defaultdict(set)
    for i, t in enumerate(texts):
        same[t or ""].add(rows[3 * i].fingerprint)
    assert all(len(v) == 1 for v in same.values())


def test_long_texts_of_any_language_have_many_signatures(spark):
    """Made-up words in two scripts; all texts of a script begin alike."""
    rng = random.Random(6)
    latin = lambda: "qq zz " + " ".join("".join(rng.choices("kvxjw", k=6)) for _ in range(80))
    han = lambda: "".join(map(chr, [0x4E00, 0x4E01, *rng.choices(range(0x5000, 0x9000), k=80)]))
    docs = spark.createDataFrame([(20 * k + i, text()) for k, text in enumerate((latin, han)) for i in range(20)], "doc_id long, text string")
    for r in spot_fingerprints.compare_with_edits(docs).collect():
        assert len(r.fingerprint.split()) >= 8 and r.near_next < 0.2 < r.near_edited < 1 and r.near_class == r.doc_id


def test_near_copies_are_found_anywhere(spark):
    rng = random.Random(4)
    sets = []
    for _ in range(12):
        base = set(rng.sample(range(500), rng.randint(1, 40)))
        for _ in range(12):
            sets.append(sorted(base))
            base = base ^ set(rng.sample(range(500), rng.randint(0, 3)))
    sets += [[], []]
    rng.shuffle(sets)
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 5 * len(set(x) & set(y)) >= 4 * len(set(x) | set(y)) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = spark.createDataFrame(list(enumerate(sets)), "doc_id long, own array<int>")
    assert {r.doc_id: r.near_class for r in spot_fingerprints.near_copy_classes(found).collect()} == dict(enumerate(group))
    assert 12 < len(set(group)) < len(sets) - 12


def test_signatures_are_ranked_for_a_share_of_the_sets_at_a_time(spark, monkeypatch):
    found = spark.createDataFrame([(i, [7, *range(100 * i, 100 * i + 4)]) for i in range(200)], "doc_id long, own array<int>")
    ranked, write = [], spot_fingerprints.written

    def counted(df, name):
        df = write(df, name)
        if name == "spot-buckets":
            ranked.append(df.select("set_id").distinct().count())
        return df

    monkeypatch.setattr(spot_fingerprints, "written", counted)
    assert spot_fingerprints.near_copy_classes(found, 0.1).count() == 200
    assert sum(ranked) == 200 and max(ranked) < 100


def test_next_sets_are_compared_by_document(spark):
    rows = [(1, [1, 2]), (2, [1, 2, 3, 4]), (3, None), (3, [1]), (3, [1])]
    found = spark.createDataFrame(rows, "doc_id long, own array<int>").select("doc_id", F.coalesce("own", F.array().cast("array<int>")).alias("own"))
    following = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "doc_id long, next_id long")
    near = spot_fingerprints.likeness_to_next(found, following)
    assert sorted((r.doc_id, r.near_next) for r in near.collect()) == [(1, 0.5), (2, 0.25), (3, 0.0), (3, 0.5)]


def test_texts_with_one_template_are_not_paired(spark, monkeypatch):
    """300 sets that share seven tenths of their signatures, and so are similar by less than 0.8."""
    draw, seen = random.Random(3), []
    rows = [(i, sorted(list(range(70)) + [draw.randrange(1000, 1 << 30) for _ in range(8)] + draw.sample(range(100, 125), 22))) for i in range(300)]
    near_pairs = spot_fingerprints._near_pairs
    monkeypatch.setattr(spot_fingerprints, "_near_pairs", lambda pairs, *rest: seen.append(pairs.count()) or near_pairs(pairs, *rest))
    found = spark.createDataFrame(rows, "doc_id long, own array<int>")
    got = {r.doc_id: r.near_class for r in spot_fingerprints.near_copy_classes(found).collect()}
    sets = {i: set(own) for i, own in rows}
    alike = [(a, b) for a in sets for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert all(got[a] == got[b] for a, b in alike)
    assert sum(seen) < 300 * 299 / 2


def test_bitmaps_tell_sets_apart_but_never_near_copies(spark):
    """Signatures are multiples of four here, as those of chains chosen by their hash are."""
    draw = random.Random(8)
    some = lambda n: [4 * draw.randrange(-(1 << 29), 1 << 29) for _ in range(n)]
    rows = []
    for _ in range(60):
        own = some(60)
        rows += [(own, own[draw.randrange(8) :] + some(draw.randrange(8))), (own, some(60))]
    sets = spark.createDataFrame([(sorted(a), sorted(b)) for a, b in rows], "a array<int>, b array<int>")
    for r in sets.select("a", "b", spot_fingerprints.bitmap(F.col("a")).alias("x"), spot_fingerprints.bitmap(F.col("b")).alias("y")).collect():
        differ = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(r.x, r.y, strict=True))
        assert differ <= len(set(r.a) ^ set(r.b))
        assert differ > 50 or set(r.a) & set(r.b)


@pytest.mark.parametrize("percent", [70, 80, 85, 90])
def test_similar_small_sets_share_a_key(percent):
    draw = random.Random(percent)
    for _ in range(3_000):
        a = {draw.randrange(1, 1 << 63) for _ in range(draw.randint(1, 25))}
        b = set(draw.sample(sorted(a), draw.randint(max(len(a) - 3, 1), len(a)))) | {draw.randrange(1, 1 << 63) for _ in range(draw.randint(0, 2))}
        if a != b and 100 * len(a & b) >= percent * len(a | b):
            keys = [shingle_join.part_keys(np.array(sorted(s), np.uint64), percent) for s in (a, b)]
            assert set(keys[0].tolist()) & set(keys[1].tolist())


def test_short_texts_do_not_meet():
    draw = np.random.default_rng(2)
    for n in (1, 2, 5, 7, 10):
        keys = np.concatenate([shingle_join.part_keys(np.sort(draw.integers(1, 1 << 62, n).astype(np.uint64)), 85) for _ in range(5_000)])
        assert len(np.unique(keys)) == len(keys)


def test_samples_take_copies_once_and_pieces_from_anywhere(spark):
    notice = "common notice " * 100
    rows = [(i, notice + f"own{i} " * 300, "en") for i in range(40)] + [(100 + i, "copied text", "en") for i in range(200)]
    sample = language.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["en"]
    assert sample.count(b"copied text") == 1
    assert sample.count(b"own") > sample.count(b"common")


def test_digits_of_any_kind_are_no_letters():
    has = lambda text: language.has_letter(np.frombuffer(text.encode(), np.uint8))
    assert not any(map(has, ("5\u00b2", "\u00bd", "\u2460", "12 _ !", "")))
    assert all(map(has, ("a", "\u00e9", "5\u00b2 \u4e2d")))


def test_toxicity_learns_from_examples_and_unlabelled_text(spark):
    """Made-up texts: a few marker words stand in for insults."""
    rng = random.Random(5)
    clean = lambda: [f"w{rng.randrange(300)}" for _ in range(30)]
    rows = [(i, " ".join(clean() + (["grobian", rng.choice(["luemmel", "flegel"])] if i % 5 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 400"), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = range(400, 600)
    assert sum((scores[i] >= 0.7) == (i % 5 == 0) for i in held_out) >= 198
    assert scores[600] == scores[601] < 0.7


def test_language_held_out_accuracy(spark):
    """Made-up words of two languages, from syllables of their own."""
    rng = random.Random(2)
    parts = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schu", "ble", "ngo", "ez"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(rng.randint(3, 60)))
    rows = [(i, text(lang), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(200, None, "aa"), (201, "12 !!", "bb")], "doc_id long, text string, lang string")
    samples = language.language_samples(docs.where("doc_id < 100"))
    got = {r.doc_id: r.lang_pred for r in language.identify_language(docs, samples).collect()}
    assert sum(got[i] == ("aa", "bb")[i % 2] for i in range(100, 200)) >= 98
    assert got[200] == got[201] == "und"


def test_main_text():
    page = (
        '<html><head><title>T</title></head><body class="has-sidebar"><header>H</header><nav>N</nav><article><h1>T &amp; t</h1>'
        '<script>"</p>"</script><p>One<br>two <b>th</b>ree<!-- c --><p>Four&nbsp;\n five<ul><li>a<li>b</ul>'
        '<div class="comments"><p>c</p></div><form>f</form></article><aside>s</aside><footer>F</footer>'
    )
    assert page_templates.main_text(page) == "T & t\nOne two three\nFour five\na\nb"
    assert page_templates.main_text(None) == page_templates.main_text("") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body><form><nav>n</nav><article><p>Text</article></form>", "Text"),
        ('<div class="layout has-sidebar"><article><p>Text</article><div class="site-sidebar">s</div></div>', "Text"),
        ('<div class="page no-comments"><p>Text</p></div>', "Text"),
        ("<main><p>A long text that makes up the page</p><article>Teaser</article></main>", "A long text that makes up the page\nTeaser"),
        ("<article>Teaser</article><main><p>A long text that makes up the page</p></main>", "A long text that makes up the page"),
        ('<article><p>Text<section class="related-work"><p>Work</section><div class="related-posts">r</div></article>', "Text\nWork"),
        ("<article><header><h1>Title</h1></header><p>Text</p><header>h</header></article>", "Title\nText"),
        ('<article><p>Text</p><article class="comment">c</article></article>', "Text"),
        ("<article><p don't>Text</p><p title=\"a > b\">More</p></article>", "Text\nMore"),
    ],
)
def test_page_layouts_keep_their_article(page, text):
    assert page_templates.main_text(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<b>", "<li><b>", "<div>", '<a b="', "<a b='c\" ", "<!", "<script", "</i><b>", "<b></i>x"])
def test_markup_left_open_takes_time_by_length_only(piece):
    page = piece * (200_000 // len(piece))
    began = time.process_time()
    elements, _ = page_templates.read_page(page)
    page_templates.subtree_hashes(page, elements)
    page_templates.main_text(page, frozenset({1}))
    assert time.process_time() - began < 3


def test_site_template_goes_and_repeated_articles_stay(spark):
    page = lambda i: f"<body><div>Site name</div><div><p>Text {i} of its own, longer than the rest</p></div></body>"
    same = "<body><article><p>The same article</p></article></body>"
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(12)] + [(20 + i, f"https://a.example/s{i}", same) for i in range(12)]
    pages = spark.createDataFrame(rows + [(50, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_templates.extract_main_text(pages).collect()}
    assert got[3] == "Text 3 of its own, longer than the rest"
    assert got[25] == "The same article" and got[50] == ""


def test_copies_of_a_page_keep_their_text(spark):
    blocks = "<p>First part</p><p>Second part</p><ul><li>one</li><li>two</li></ul><p>Third part</p>"
    bodies = [f"<div>{blocks}</div>", blocks, f"<article>{blocks}</article>"]
    rows = [(100 * k + i, f"https://{k}.example/{i}", f"<title>{i}</title><body>{b}</body>") for k, b in enumerate(bodies) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.text for r in page_templates.extract_main_text(pages).collect()}
    assert got == {"First part\nSecond part\none\ntwo\nThird part"}


def test_url_verdicts(spark):
    urls = [
        ("HTTP://WWW.Example.com/en/x?q", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("https://x.com", "x.com", "", None, "allow"),
        ("https://x.com/", "x.com", "/", "com/", "allow"),
        ("https://x.net/fr/1#a", "x.net", "/fr/1", "net/fr/", "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    mined = [(f"https://bad.org/spam/{i}", "bad.org", f"/spam/{i}", None, "block") for i in range(30)]
    mined += [(f"https://good.org/text/{i}", "good.org", f"/text/{i}", None, "allow") for i in range(60)]
    rows = urls + mined
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int("good" in r[1])) for i, r in enumerate(rows) if i >= 7], "doc_id long, quality int")
    got = {r.page_id: tuple(r)[1:5] for r in url_rules.judge_urls(pages, labels, queries.URL_RULES).collect()}
    assert got == {i: r[1:] for i, r in enumerate(rows)}


def test_a_small_bad_site_is_blocked_in_a_large_table(spark):
    urls = [f"https://bad.example.org/x/{i}" for i in range(10)] + [f"https://good.example.org/x/{i}" for i in range(6_000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = pages.select(F.col("page_id").alias("doc_id"), (F.col("page_id") >= 10).cast("int").alias("quality"))
    got = url_rules.judge_urls(pages, labels, []).where("verdict = 'block'").collect()
    assert {(r.page_id, r.mined) for r in got} in ({(i, m) for i in range(10)} for m in ("name:bad", "host:bad.example.org"))


JOBS = [
    queries.similar_documents, queries.benchmark_overlap, queries.common_lines, queries.source_mixture,
    queries.metadata_shards, queries.text_fingerprints, queries.toxicity_scores, queries.document_languages,
    queries.page_url_verdicts, queries.page_texts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, odd, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{odd}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_terms_are_chosen_by_evidence_alone(spark):
    rows = [(1, 90, 5), (2, 20, 180), (3, 9, 0), (4, 1, 0), (5, 0, 50)] + [(t, 1, 1) for t in range(10, 2_000)]
    counts = spark.createDataFrame(rows, "term long, in_toxic long, in_other long")
    assert {r.term for r in toxicity.telling_terms(counts, 100, 900).collect()} == {1, 3}


def test_words_shared_with_clean_texts_do_not_make_a_text_toxic():
    draw = np.random.default_rng(5)
    shared, telling = 7, 11

    def texts(n, *terms):
        return [np.unique(np.append(draw.integers(100, 1 << 62, 20), terms).astype(np.uint64)) for _ in range(n)]

    toxic = texts(60, shared, telling) + texts(40, shared)
    clean = texts(90, shared) + texts(810)
    terms = np.array([shared, telling], np.uint64)
    places = lambda found: [np.flatnonzero(np.isin(terms, text)) for text in found]
    model = toxicity.fit_terms(places(toxic), places(clean), terms, prior=0.1, known=0.1)
    weights = dict(zip(model.terms.tolist(), model.weights.tolist(), strict=True))
    score = lambda *terms: 1 / (1 + np.exp(-model.bias - sum(weights.get(t, 0) for t in terms)))
    assert score() < score(shared) < 0.7 < score(shared, telling)
