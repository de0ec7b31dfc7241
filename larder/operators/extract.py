"""Recipe extraction: from a page's selected nodes to a validated nested record.

Each page is one row. The HTML helper returns the profile's nodes as an array
on that row, and every later step (sections, splitting, quantities, bold
markup, continuation merging, assembly and validation) is a JVM-side array
expression on the same row. Extraction therefore needs no shuffle and no
per-page group; only collapsing redelivered copies shuffles, and then only the
small record rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import text
from larder.functions.columns import computed_once
from larder.functions.dom import page_dom
from larder.operators import pagestore
from larder.profiles import RECIPE_PROFILE, SiteProfile
from larder.schemas import RECIPE_COLUMNS

# Quantity forms: "name (200 g)" and "name - 200 g"; amounts are whole numbers
# and a unit starts with a letter.
BRACKET_FORM = r"(?sU)^(.*\S)\s*\(\s*([0-9]+)\s*(\p{L}[^)]*?)\s*\)$"
DASH_FORM = r"(?sU)^(.*?[^0-9\s])\s*-+\s*([0-9]+)\s*(\p{L}[^)]*?)\s*$"
NO_VALUE = "none"
# Bold markup: the last "**" whose following non-blank run is closed by "**".
BOLD_FORM = r"(?sU)^(.*)\*\*(\S+)\*\*(.*)$"


def page_nodes(pages: DataFrame, profile: SiteProfile = RECIPE_PROFILE) -> DataFrame:
    """Page rows with a body plus ``nodes``: the profile's nodes in document order."""
    return pagestore.spread_for_parsing(pages.where(F.col("html").isNotNull())).select(
        *[c for c in pages.columns if c != "html"],
        page_dom(F.col("html"), profile, anchors=False)["nodes"].alias("nodes"),
    )


def select_elements(parsed: DataFrame) -> DataFrame:
    """One row per selected node: ``task_id, field, pos, idx, value``."""
    return parsed.select("task_id", F.inline("nodes")).select("task_id", "field", "pos", "idx", "value")


def nodes_of(nodes: Column, field: str) -> Column:
    return F.filter(nodes, lambda n: n["field"] == field)


def title_of(nodes: Column) -> Column:
    """Normalised text of the first title node, or ''."""
    first = F.get(nodes_of(nodes, "title"), 0)["value"]
    return F.coalesce(text.normalize(first), F.lit(""))


def image_of(nodes: Column) -> Column:
    """``src`` of the last image node, as written; null when there is none."""
    images = nodes_of(nodes, "image")
    return F.get(images, F.size(images) - 1)["value"]


def with_paragraph_slots(df: DataFrame, profile: SiteProfile) -> DataFrame:
    """Add ``_slots``: raw text of the page's first ``step_cap`` paragraphs and of one more slot.

    There are slots for the whole ingredient scan at least; those the page has no paragraph for are ''.
    The paragraphs leave ``nodes``, so that later steps don't carry them twice.
    """
    paras = nodes_of(F.col("nodes"), "paragraph")
    by_idx = F.map_from_arrays(F.transform(paras, lambda n: n["idx"]), F.transform(paras, lambda n: n["value"]))
    df = computed_once(df.withColumn("_by_idx", by_idx))
    last = F.greatest(F.array_max(F.map_keys("_by_idx")) + 1, F.lit(profile.ingredient_cap))
    slots = F.transform(F.sequence(F.lit(1), F.least(last, F.lit(profile.step_cap))),
                        lambda i: F.coalesce(F.try_element_at(F.col("_by_idx"), i), F.lit("")))
    others = F.filter("nodes", lambda n: n["field"] != "paragraph")
    return computed_once(df.withColumns({"_slots": slots, "nodes": others}).drop("_by_idx"))


def with_ingredient_section(df: DataFrame, profile: SiteProfile = RECIPE_PROFILE) -> DataFrame:
    """Add ``stop_index`` and ``ingredient_paragraphs`` from paragraph slots 1..9 (``_slots``).

    The first header paragraph is skipped; the stop marker ends the scan. Both
    tests look at the trimmed, lower-cased text before inner clean-up.
    """
    first = F.transform(F.slice("_slots", 1, profile.ingredient_cap),
                        lambda t, i: F.struct((i + 1).alias("i"), text.trim_unicode(t).alias("t")))
    df = computed_once(df.withColumn("_first", first))

    def first_index(marker):
        hits = F.filter("_first", lambda p: F.lower(p["t"]) == marker)
        return F.array_min(F.transform(hits, lambda p: p["i"]))

    df = computed_once(df.withColumns({
        "stop_index": F.coalesce(first_index(profile.ingredient_stop), F.lit(0)).cast("int"),
        "_header": first_index(profile.ingredient_header),
    }))
    stop, header = F.col("stop_index"), F.col("_header")
    kept = F.filter("_first", lambda p: ((stop == 0) | (p["i"] < stop)) & (header.isNull() | (p["i"] != header)))
    return df.withColumn(
        "ingredient_paragraphs", F.transform(kept, lambda p: text.clean_inner(p["t"]))
    ).drop("_first", "_header")


def split_ingredients(paragraphs: Column) -> Column:
    """Items of the ingredient paragraphs: text after the first ':' split on ','; blanks skipped."""
    return F.flatten(F.transform(
        paragraphs,
        lambda p: F.filter(
            F.transform(F.split(F.regexp_replace(p, r"^[^:]*:", ""), ","), text.trim_unicode),
            lambda x: x != "",
        ),
    ))


def extract_quantity(item: Column) -> Column:
    """``struct<name, unit, amount>`` of one item; ``'none'`` for both when no form matches."""
    def form(pattern):
        return (F.regexp_extract(item, pattern, 1),
                F.regexp_extract(item, pattern, 3),
                F.regexp_extract(item, pattern, 2))

    bn, bu, ba = form(BRACKET_FORM)
    dn, du, da = form(DASH_FORM)
    bracket = item.contains("(") & item.rlike(BRACKET_FORM)
    dash = item.contains("-") & item.rlike(DASH_FORM)
    return F.struct(
        F.when(bracket, text.trim_unicode(bn)).when(dash, text.trim_unicode(dn)).otherwise(item).alias("name"),
        F.when(bracket, text.trim_unicode(bu)).when(dash, text.trim_unicode(du)).otherwise(NO_VALUE).alias("unit"),
        F.when(bracket, ba).when(dash, da).otherwise(NO_VALUE).alias("amount"),
    )


def with_step_section(df: DataFrame, profile: SiteProfile = RECIPE_PROFILE) -> DataFrame:
    """Add ``step_paragraphs``: ``array<struct<idx, text>>`` of step paragraphs, normalised.

    The scan runs from ``stop_index`` to the last paragraph slot. The first
    paragraph containing the start marker opens the section and is skipped;
    the first empty paragraph or footer after it closes it.
    """
    first = F.greatest(F.col("stop_index"), F.lit(1))
    # Most slots are empty and need no cleaning.
    seq = F.transform(
        F.slice("_slots", first, F.lit(profile.step_cap)),
        lambda t, i: F.struct((first + i).alias("idx"), F.when(t == "", t).otherwise(text.normalize(t)).alias("text")),
    )
    df = computed_once(df.withColumn("_seq", seq))
    starts = F.filter("_seq", lambda p: F.instr(F.lower(p["text"]), profile.steps_start) > 0)
    df = computed_once(df.withColumn("_opened", F.array_min(F.transform(starts, lambda p: p["idx"]))))
    opened = F.col("_opened")

    def ends(p):
        cond = p["text"] == ""
        for footer in profile.steps_footers:
            cond = cond | F.lower(p["text"]).startswith(footer)
        return cond

    closers = F.filter("_seq", lambda p: (p["idx"] > opened) & ends(p))
    df = computed_once(df.withColumn("_closed", F.array_min(F.transform(closers, lambda p: p["idx"]))))
    closed = F.col("_closed")
    steps = F.filter("_seq", lambda p: (p["idx"] > opened) & (closed.isNull() | (p["idx"] < closed)))
    return computed_once(df.withColumn("step_paragraphs", steps).drop("_seq", "_opened", "_closed"))


def strip_bold(paragraph: Column) -> Column:
    """Remove the asterisks of the last ``**word**`` pair, unless the paragraph is a continuation."""
    stripped = F.regexp_replace(paragraph, BOLD_FORM, "$1$2$3")
    return F.when(~paragraph.contains("**") | text.starts_lowercase(paragraph), paragraph).otherwise(stripped)


def merge_continuations(paragraphs: Column) -> Column:
    """Join a paragraph starting in lower case to the previous step, after one space."""
    def step(acc, p):
        last = F.element_at(acc, -1)
        joined = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.concat(last, F.lit(" "), p)))
        return F.when(text.starts_lowercase(p) & (F.size(acc) > 0), joined).otherwise(F.concat(acc, F.array(p)))

    return F.aggregate(paragraphs, F.array().cast("array<string>"), step)


def recipe_parts(parsed: DataFrame, profile: SiteProfile = RECIPE_PROFILE) -> DataFrame:
    """Adds the intermediate per-page columns every extraction query reads."""
    df = with_paragraph_slots(parsed, profile)
    df = with_ingredient_section(df, profile)
    df = computed_once(df.withColumn("items", split_ingredients(F.col("ingredient_paragraphs"))))
    return with_step_section(df, profile)


def recipe_fields(parts: DataFrame) -> list:
    """title, ingredients, steps and image_url of a page from its extraction parts."""
    stripped = F.transform(F.col("step_paragraphs"), lambda p: strip_bold(p["text"]))
    return [
        title_of(F.col("nodes")).alias("title"),
        F.transform(F.col("items"), extract_quantity).alias("ingredients"),
        merge_continuations(stripped).alias("steps"),
        image_of(F.col("nodes")).alias("image_url"),
    ]


def assemble_recipes(parts: DataFrame) -> DataFrame:
    """Candidate records: id, issue_id, url, title, ingredients, steps, image_url."""
    return parts.select(
        F.col("task_id").alias("id"),
        "issue_id",
        "url",
        *recipe_fields(parts),
        *[c for c in ("crawl_id", "fetched_at") if c in parts.columns],
    )


def reject_reason(candidates: DataFrame) -> Column:
    title, ingredients, steps = F.col("title"), F.col("ingredients"), F.col("steps")
    return (
        F.when(title.isNull() | (title == ""), "empty title")
        .when(ingredients.isNull() | (F.size(ingredients) == 0), "empty ingredients")
        .when(steps.isNull() | (F.size(steps) == 0), "empty steps")
    )


def validate_recipes(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into accepted records and rejects with the first failing reason."""
    reasoned = candidates.withColumn("reason", reject_reason(candidates))
    recipes = reasoned.where(F.col("reason").isNull()).drop("reason")
    rejects = reasoned.where(F.col("reason").isNotNull()).select(
        F.col("id").alias("task_id"), "url", "reason", *[c for c in ("crawl_id",) if c in candidates.columns]
    )
    return recipes, rejects


def extract_recipes(pages: DataFrame, profile: SiteProfile = RECIPE_PROFILE) -> tuple[DataFrame, DataFrame]:
    """Validated recipe records and rejects of every distinct page load with a body.

    Redelivered copies of a load carry the same id and identical content, so
    they collapse on the record rows.
    """
    candidates = assemble_recipes(recipe_parts(page_nodes(pages, profile), profile))
    candidates = candidates.dropDuplicates(["id"])
    recipes, rejects = validate_recipes(candidates)
    return recipes, rejects


def recipe_records(recipes: DataFrame) -> DataFrame:
    return recipes.select(*RECIPE_COLUMNS)


def article_text(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    """Title and non-empty paragraphs of pages that have a node on the title path."""
    parsed = page_nodes(pages, profile).dropDuplicates(["task_id"])
    titles = nodes_of(F.col("nodes"), "title")
    paras = F.transform(nodes_of(F.col("nodes"), "paragraph"), lambda n: text.normalize(n["value"]))
    return parsed.where(F.size(titles) > 0).select(
        "task_id", "url",
        text.normalize(F.get(titles, 0)["value"]).alias("title"),
        F.filter(paras, lambda p: p != "").alias("paragraphs"),
    )


LATEST_COLUMNS = ["versions", "fetched_at", *RECIPE_COLUMNS]


def merge_latest_recipes(store: DataFrame | None, batch: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge a batch of records (with ``fetched_at``) into the one-per-URL store.

    The store keeps, per URL, the record of the latest fetch (ties to the larger
    id) and the number of accepted versions. The merge is associative, so
    folding the records in any split into batches gives the same store. With
    columns ``per``, such as the day, it keeps one record per URL and their values.
    """
    rows = batch.select(F.lit(1).cast("long").alias("versions"), "fetched_at", *RECIPE_COLUMNS, *per)
    if store is not None:
        rows = store.select(*LATEST_COLUMNS, *per).unionByName(rows)
    kept = [c for c in LATEST_COLUMNS if c not in ("versions", "url")]
    best = F.max_by(F.struct(*kept), F.struct("fetched_at", "id")).alias("_r")
    merged = rows.groupBy("url", *per).agg(F.sum("versions").alias("versions"), best)
    return merged.select(*per, "versions", "_r.fetched_at", "_r.id", "_r.issue_id", "url",
                         *[f"_r.{c}" for c in ("title", "ingredients", "steps", "image_url")])
