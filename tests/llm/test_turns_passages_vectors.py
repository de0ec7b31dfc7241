"""Turn repair, passage removal and vector codes against plain versions. All rows are made up here."""

import heapq
import random
import re

import numpy as np
import pytest

from larder.llm import passage_dedup, turn_repair, vector_codes

TURNS = "conv_id long, turn long, role string, text string"


def _next_state(state, initial):
    return {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}.get((state, initial))


def _cheapest(turns):
    """Search of all edits, cheapest first and then by their letters. ``turns``: (initial, fault)."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, audit
        for new in "ua":
            if _next_state(state, new) and audit[-4:] != "IIII":
                heapq.heappush(heap, (cost + 2, audit + "I", at, new))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            if fault in "kt":
                extra = fault == "t"
                if _next_state(state, initial):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, _next_state(state, initial)))
                for new in "ua":
                    if _next_state(state, new):
                        heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, new))


@pytest.mark.parametrize("seed", range(150))
def test_repair_is_the_cheapest_and_first(seed):
    draw = random.Random(seed)
    turns = [(draw.choice("uuaasx"), draw.choice("kkkktdb")) for _ in range(draw.randint(0, 7))]
    cost, edits = turn_repair.repair("".join(fault + initial for initial, fault in turns))
    audit = edits.replace("|", "").translate(str.maketrans("uaUA", "IIRR"))
    assert (cost, audit) == _cheapest(turns)


def test_long_runs_are_repaired_like_short_ones():
    cost, edits = turn_repair.repair("ku" * 100_001)
    # Every second user turn becomes the assistant's, or an answer is inserted: both cost 2.
    assert cost == 2 * 50_001
    assert edits.count("|") == 100_001
    cost, edits = turn_repair.repair("ku" + "du" * 1_000_000 + "ka")
    assert (cost, edits) == (3_000_000, "K|" + "D|" * 1_000_000 + "K|")


def test_conversations_and_their_digests(spark):
    import hashlib

    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", " \t"),
        (2, None, "user", "No end"), (5, 1, "user", "So?"), (3, 5, None, None), (4, 0, "system", "Be kind."), (4, 1, "assistant", "Yes!"),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS position", "'x' AS edit")
    report, repaired = turn_repair.repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (2, 1, 1, 0, 1, 6, "KKDD"),
        2: (0, 0, 0, 1, 0, 3, "D"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 2, "KIK"),
        5: (0, 0, 0, 0, 0, 2, "KI"),
    }
    text = {1: "user:Hello?\nassistant:Hello.", 5: "user:So?\nassistant:", 4: "system:Be kind.\nuser:\nassistant:Yes!"}
    digests = {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in text.items()}
    empty = turn_repair.repair_conversations(turns.where("conv_id > 9"))
    assert [df.count() for df in empty] == [0, 0]


def _without_repeats(docs, width):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            gone.update(range(i, i + width) if window in seen else [])
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("group_bytes", [20 << 20, 300])
def test_passages_match_a_plain_search(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(passage_dedup, "GROUP_BYTES", group_bytes)
    draw = random.Random(5)
    shared = [" ".join(draw.choice("abcdefgh") for _ in range(n)) for n in (6, 9, 30)]
    docs = [(i, "  ".join(draw.choice([*shared, "x y", f"Z{i}\tq\n", "a b c"]) for _ in range(draw.randint(0, 12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "a a a a a a a a a a"), (103, "  é é é é é é"), (104, docs[7][1]), (105, docs[7][1].upper())]
    draw.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS starts", "2 AS n_words").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passage_dedup.remove_repeated_passages(df, 5).collect()}
    assert got == _without_repeats(docs, 5)


def test_repeated_rows_do_not_repeat_each_other(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert [r.n_removed for r in passage_dedup.remove_repeated_passages(df, 5).collect()] == [0, 0, 0]
    assert passage_dedup.remove_repeated_passages(df.limit(0), 5).count() == 0


def _plain_codes(vectors, parts, entries, rounds):
    steps = np.floor(np.array(vectors) * 256).astype(int)
    cut = np.split(steps, parts, axis=1)
    books = [c[:entries].copy() for c in cut]
    for turn in range(rounds + 1):
        far = [((c[:, None] - b) ** 2).sum(2) for c, b in zip(cut, books, strict=True)]
        codes = [f.argmin(1) for f in far]
        if turn < rounds:
            for b, c, code in zip(books, cut, codes, strict=True):
                for e in set(code.tolist()):
                    b[e] = c[code == e].sum(0) // (code == e).sum()
    return np.stack(codes, 1), np.sum([f.min(1) for f in far], axis=0), books


def test_codes_match_plain_k_means(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(500, 8)).round(1)
    rows = [(i, [float(x) for x in v], i % 3 or None) for i, v in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, 1), (900, [1.0], 1), (901, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS codes").repartition(5)
    coded, books = vector_codes.compress_vectors(df, parts=4, entries=16, rounds=3)
    codes, errors, want = _plain_codes(vectors, 4, 16, 3)
    assert [b.tolist() for b in books] == [b.tolist() for b in want]
    got = {r.vec_id: r for r in vector_codes.with_label_errors(coded).collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == {
        i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(500)
    }
    assert got[0].label_error == errors[::3].sum() and got[1].label_error == errors[1::3].sum()


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(df)
    assert (vector_codes.with_label_errors(coded).count(), books) == (0, [])
