"""Fingerprints from chains of words: those after common words, and others chosen by hash."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import computed_once
from larder.llm.work import connected_groups, numbered, written
from larder.operators.joins import lookup_side

# A word is common, and an anchor of chains, if it is this share of all words of its script.
COMMON = 0.002
# Of all pairs of neighbouring words, one in so many is a chain of its own.
ONE_IN = 4

# Content words in a chain.
CHAIN = 2
# Sets of sizes that may be this similar lie in the same or neighbouring partitions.
SIMILAR = 0.8
# Signatures are ranked for one such share of all sets after another, which bounds the room that takes.
SHARES = 4

_MARK = "\u0001"
_IN_WORD = r"\p{L}\p{M}\p{N}"
# Scripts written without blanks, such as Thai, Khmer, Japanese and Chinese: each character is a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"


def all_words(text: Column) -> Column:
    """The lower-cased words of ``text`` in order. Null counts as empty."""
    low, between = F.lower(F.coalesce(text, F.lit(""))), rf"[^{_IN_WORD}]+"
    # Looking for unspaced characters at every place is slow, and most texts have none. Those of ASCII can't.
    unspaced = (F.octet_length(low) > F.length(low)) & low.rlike(f"[{_UNSPACED}]")
    each = F.split(low, rf"{between}|(?<=[{_UNSPACED}])|(?=[{_UNSPACED}])")
    return F.array_remove(F.when(unspaced, each).otherwise(F.split(low, between)), "")


def common_words(docs: DataFrame) -> list[str]:
    """The words that are at least ``COMMON`` of all words of their script in ``docs``: some hundreds per script at most."""
    first = F.ascii("word")
    script = F.when(first < 0x250, 0).when(first < 0x3000, F.floor(first / 0x100)).when(first < 0xAC00, 0x30).otherwise(0xAC)
    counts = docs.select(F.explode(all_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = written(counts.withColumn("script", script.cast("int")), "spot-words")
    totals = counts.groupBy("script").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "script").where(F.col("n") >= F.col("total") * COMMON)
    return sorted(row["word"] for row in common.select("word").collect())


def content_words(words: Column, anchors: list[str]) -> Column:
    """``words`` without anchors; a mark before a word tells that an anchor precedes it."""
    kept = F.transform(
        words,
        lambda w, i: F.when(~w.isin(anchors), F.when(F.get(words, i - 1).isin(anchors), F.concat(F.lit(_MARK), w)).otherwise(w)),
    )
    return F.array_compact(kept)


def chain_hashes(words: Column, content: Column) -> Column:
    """Sorted distinct hashes of a text's chains.

    They are the chains of content words that begin at marked ones, the pairs of
    neighbouring words chosen by their hash, and the beginning of the text. So long
    texts have many chains in any language, and every text with a word has one.
    """
    spots = F.transform(
        content,
        lambda w, i: F.when(w.startswith(_MARK), F.hash(*[F.ltrim(F.get(content, i + k), F.lit(_MARK)) for k in range(CHAIN)])),
    )
    pairs = F.transform(words, lambda w, i: F.hash(w, F.get(words, i + 1)))
    chosen = F.filter(pairs, lambda h, i: (i == 0) | (F.pmod(h, F.lit(ONE_IN)) == 0))
    return F.array_sort(F.array_distinct(F.concat(F.array_compact(spots), chosen)))


def with_signatures(df: DataFrame, texts: dict[str, str], anchors: list[str]) -> DataFrame:
    """``df`` with the signature set of each text column of ``texts`` in place of it, under its new name.

    The words are computed once per row, before the chains look them up by position.
    """
    words = computed_once(df.withColumns({name: all_words(F.col(name)) for name in texts}))
    both = computed_once(words.withColumns({f"_{name}": content_words(F.col(name), anchors) for name in texts}))
    found = both.withColumns({out: chain_hashes(F.col(name), F.col(f"_{name}")) for name, out in texts.items()})
    return found.drop(*texts, *[f"_{name}" for name in texts])


def length_partition(found: Column) -> Column:
    """Partition of a signature set by its size; sets similar by ``SIMILAR`` are at most one apart."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1)).cast("double")) / -F.log(F.lit(SIMILAR))).cast("int")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike.

    Pairs whose sizes alone keep them below ``least`` are 0 without a comparison.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < least * large), 0.0)
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
    )


def bitmap(found: Column) -> Column:
    """Four words of bits that tell whether an odd number of signatures fell on each.

    Chains chosen by their hash agree in its lowest bits, so higher ones are mixed in.
    """
    place = lambda h: h.bitwiseXOR(F.shiftright(h, 8)).bitwiseAND(F.lit(63))
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), place(h))
    inside = lambda i: F.filter(found, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(3)) == i)
    return F.array(*[F.aggregate(inside(i), F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(bit(h))) for i in range(4)])


def may_be_near(least: float) -> Column:
    """Whether two sets of sizes ``n`` and ``n2`` and bitmaps ``bits`` and ``bits2`` can be similar by ``least``.

    Sets differ in at least as many signatures as their bitmaps do in bits.
    """
    differ = sum((F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("bits2", F.lit(i)))) for i in range(4)), F.lit(0))
    both = F.col("n") + F.col("n2")
    return (F.least("n", "n2") >= least * F.greatest("n", "n2")) & (both - differ >= least * (both + differ) - 1e-6)


def as_text(found: Column) -> Column:
    """A signature set as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))), " ")


def with_next_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id``: the following id in ascending order, the first after the last."""
    ids = written(numbered(docs.select("doc_id").distinct(), ["doc_id"], "spot-ids"), "spot-ids")
    n = F.lit(max(ids.count(), 1))
    after = ids.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("position") - 1, n).alias("position"))
    return written(ids.join(after, "position").select("doc_id", "next_id"), "spot-next")


def near_copy_classes(found: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``doc_id, near_class``: the smallest id that near copies lead to, for every id of ``found`` (``doc_id, own``).

    Two documents are near copies when their signature sets have a Jaccard similarity
    of ``least`` or more. Such sets share one of their rarest signatures, and their
    length partitions are at most one apart, so only sets that meet in such a bucket
    are compared. Documents without signatures are near copies of nothing.

    Each bucket first compares its sets with one of them, which connects most of a
    large group of copies. Of the sets that are still apart, those whose sizes and
    bitmaps allow it are compared pair by pair, so neither a group of copies nor texts
    that share a template yield all their pairs.
    """
    keyed = found.select("doc_id", F.when(F.size("own") > 0, F.xxhash64("own")).alias("set_id"))
    first = found.where(F.size("own") > 0).groupBy(F.xxhash64("own").alias("set_id")).agg(F.min("doc_id").alias("id"), F.first("own").alias("own"))
    sets = written(first, "spot-sets")
    each = sets.select("set_id", F.explode("own").alias("signature"))
    counts = written(each.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1"), "spot-counts")
    ranks = lookup_side(counts)
    rare = [
        written(_rarest(sets.where(F.pmod("set_id", F.lit(SHARES)) == i), ranks, least), "spot-buckets") for i in range(SHARES)
    ]
    rare = reduce(DataFrame.unionByName, rare)
    lead = rare.groupBy("bucket").agg(F.min_by("set_id", F.xxhash64("set_id", "bucket")).alias("lead"), F.count("*").alias("sets")).where("sets > 1")
    stars = rare.join(lookup_side(written(lead, "spot-leads")), "bucket").where("set_id <> lead")
    links = _near_pairs(stars.select(F.col("set_id").alias("a"), F.col("lead").alias("b")), sets, least)
    groups = written(connected_groups(links, "spot-groups"), "spot-groups")

    placed = rare.join(lookup_side(groups), F.col("set_id") == F.col("id"), "left").select("bucket", "set_id", F.coalesce("group_id", "set_id").alias("group"))
    placed = written(placed, "spot-placed")
    sizes = placed.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    open_ = written(placed.join(lookup_side(written(main.select("bucket", "main"), "spot-open")), "bucket"), "spot-open")
    open_ = written(open_.join(sets.select("set_id", F.size("own").alias("n"), bitmap(F.col("own")).alias("bits")), "set_id"), "spot-open")
    apart = open_.where("group <> main").select("bucket", F.col("set_id").alias("a"), F.col("group").alias("group_a"), F.col("n").alias("n2"), F.col("bits").alias("bits2"))
    # Of two sets outside the largest group, one order is enough.
    pairs = apart.join(open_, "bucket").where(may_be_near(least) & (F.col("group") != F.col("group_a")) & ((F.col("group") == F.col("main")) | (F.col("a") < F.col("set_id"))))
    links = links.unionByName(_near_pairs(pairs.select("a", F.col("set_id").alias("b")), sets, least))

    ids = sets.select("set_id", "id")
    edges = links.join(ids.toDF("a", "x"), "a").join(ids.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    joined = written(connected_groups(edges, "spot-classes"), "spot-classes").withColumnRenamed("id", "_id")
    classes = ids.join(lookup_side(joined), F.col("id") == F.col("_id"), "left").select("set_id", F.coalesce("group_id", "id").alias("near_class"))
    return keyed.join(classes, "set_id", "left").groupBy("doc_id").agg(F.coalesce(F.min("near_class"), F.col("doc_id")).alias("near_class"))


def _rarest(sets: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """``set_id, bucket``: the buckets of each set's rarest signatures; ``counts`` has those of several sets."""
    each = sets.select("set_id", F.explode("own").alias("signature"))
    sizes = sets.select("set_id", F.size("own").alias("n"), length_partition(F.col("own")).alias("part"))
    # The rarest signatures come first. Those of one set only lead to no other, but take their places.
    shared = each.join(counts, "signature").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("ranked")
    ).join(sizes, "set_id")
    places = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1 - (F.col("n") - F.size("ranked"))
    prefix = F.slice("ranked", 1, F.greatest(places, F.lit(0)).cast("int"))
    rare = shared.select("set_id", "part", F.explode(prefix["signature"]).alias("signature"))
    # A bucket holds two neighbouring partitions, so every set is in two buckets for each signature.
    return rare.select("set_id", F.explode(F.array(F.xxhash64("signature", "part"), F.xxhash64("signature", F.col("part") + 1))).alias("bucket"))


def _near_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The distinct pairs ``a, b`` of set ids whose signature sets are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    own = sets.select("set_id", "own")
    both = pairs.join(own.toDF("a", "own_a"), "a").join(own.toDF("b", "own_b"), "b")
    return written(both.where(likeness(F.col("own_a"), F.col("own_b"), least) >= least).select("a", "b"), "spot-links")


def likeness_to_next(found: DataFrame, following: DataFrame) -> DataFrame:
    """``doc_id, _set, near_next``: how alike each signature set of ``found`` and that of the next document are.

    The next document's set moves to the one before it, so all is compared and gathered by ``doc_id``.
    """
    after = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.max("own").alias("after")).join(following, "next_id")
    near = found.select("doc_id", "own").join(after.select("doc_id", "after"), "doc_id")
    return near.groupBy("doc_id", F.xxhash64("own").alias("_set")).agg(F.max(likeness(F.col("own"), F.col("after"))).alias("near_next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter comes from the next document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, length_partition, near_class``; documents of one ``near_class`` are
    near copies, wherever they stand in ``docs``. The quarter is rounded down; a shorter next text
    is taken whole. Only the beginnings that are needed move to the documents
    before them. Of rows that repeat an id, the largest text counts as the next one.
    """
    following = with_next_ids(docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    needs = written(texts.groupBy("doc_id").agg(F.max(quarter).alias("need")), "spot-needs")
    needs = following.join(needs, "doc_id").select(F.col("doc_id").alias("_for"), "next_id", "need")
    heads = texts.join(lookup_side(written(needs, "spot-needs")), F.col("doc_id") == F.col("next_id")).groupBy("_for").agg(
        F.max(F.left("text", F.col("need"))).alias("head")
    )
    joined = texts.join(heads, F.col("doc_id") == F.col("_for"))
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("head", quarter))
    pairs = joined.select("doc_id", "text", edited.alias("edited")).withColumns(
        {"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)}
    )
    found = written(with_signatures(pairs, {"text": "own", "edited": "other"}, common_words(docs)), "spot-signatures")
    near = written(likeness_to_next(found, following), "spot-next")
    classes = written(near_copy_classes(found.select("doc_id", "own")), "spot-near")
    near = written(near.join(lookup_side(classes), "doc_id"), "spot-near")
    # Besides ids, only these few figures are joined to the signatures.
    return found.withColumn("_set", F.xxhash64("own")).join(lookup_side(near), ["doc_id", "_set"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        "near_next",
        length_partition(F.col("own")).alias("length_partition"),
        "near_class",
    )
