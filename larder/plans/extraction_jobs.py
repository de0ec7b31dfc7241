"""Recipe extraction jobs: element selection, each extraction step, records and reports.

Every job parses each stored load once (the HTML helper runs on the page row
where it lies) and then works on small per-page arrays. Redelivered copies are
collapsed on those small rows, so page bodies are never shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import text
from larder.functions.dom import page_dom
from larder.operators import daily_refresh, extract, links, url_scores
from larder.operators.joins import lookup_side
from larder.plans import inputs
from larder.profiles import ARTICLE_PROFILE, RECIPE_PROFILE, SiteProfile
from larder.schemas import RECIPE_COLUMNS
from larder.session import work_dir
from larder.sources import file_tree, mirror, recipe_store


def _parsed(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct load with a body: its columns and the profile's nodes."""
    return extract.page_nodes(inputs.pages(spark, table_dir)).dropDuplicates(["task_id"])


def _parts(spark: SparkSession, table_dir: str) -> DataFrame:
    return extract.recipe_parts(_parsed(spark, table_dir))


def select_elements(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title, image and paragraph nodes of every distinct load, by the recipe profile."""
    return extract.select_elements(_parsed(spark, table_dir))


def normalize_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title and paragraph node text cleaned as every recipe field is."""
    nodes = select_elements(spark, table_dir).where(F.col("field").isin("title", "paragraph"))
    return nodes.select("task_id", "field", "idx", text.normalize(F.col("value")).alias("value"))


def extract_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each load's title: the first title node, normalised, or ''."""
    return _parsed(spark, table_dir).select("task_id", extract.title_of(F.col("nodes")).alias("title"))


def extract_images(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each load's main image: the src of its last image node, as written."""
    return (
        _parsed(spark, table_dir)
        .select("task_id", extract.image_of(F.col("nodes")).alias("image_url"))
        .where(F.col("image_url").isNotNull())
    )


def ingredient_section(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingredient paragraphs among the first nine and the stop marker's index."""
    return _parts(spark, table_dir).select(
        "task_id", "stop_index", F.col("ingredient_paragraphs").alias("paragraphs")
    )


def split_ingredients(spark: SparkSession, table_dir: str) -> DataFrame:
    """Single ingredient items numbered across the page."""
    return _parts(spark, table_dir).select("task_id", F.posexplode("items").alias("item_pos", "item")).select(
        "task_id", (F.col("item_pos") + 1).cast("int").alias("item_pos"), "item"
    )


def extract_quantities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Items split into name, unit and integer amount where they state them."""
    items = split_ingredients(spark, table_dir)
    q = extract.extract_quantity(F.col("item"))
    return items.select("task_id", "item_pos", q["name"].alias("name"), q["unit"].alias("unit"),
                        q["amount"].alias("amount"))


def _step_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return _parts(spark, table_dir).select("task_id", F.inline("step_paragraphs")).select(
        "task_id", F.col("idx").cast("int").alias("idx"), "text"
    )


def step_section(spark: SparkSession, table_dir: str) -> DataFrame:
    """Step paragraphs between the steps marker and the first footer or empty paragraph."""
    return _step_rows(spark, table_dir)


def strip_bold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Step paragraphs with one bold pair removed, unless they continue a step."""
    return _step_rows(spark, table_dir).select("task_id", "idx", extract.strip_bold(F.col("text")).alias("text"))


def merge_continuations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each page's ordered step list, continuation paragraphs joined to their step."""
    parts = _parts(spark, table_dir).where(F.size("step_paragraphs") > 0)
    stripped = F.transform(F.col("step_paragraphs"), lambda p: extract.strip_bold(p["text"]))
    return parts.select("task_id", extract.merge_continuations(stripped).alias("steps"))


def _candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    return extract.assemble_recipes(_parts(spark, table_dir))


def assemble_recipes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Candidate records of every distinct load with a body, before validation."""
    return _candidates(spark, table_dir).select(*RECIPE_COLUMNS)


def validate_recipes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected candidates with the first failing reason."""
    _, rejects = extract.validate_recipes(_candidates(spark, table_dir))
    return rejects.select("task_id", "url", "reason")


def extract_recipes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validated recipe records; records and rejects are written as two tables.

    Each run writes into a folder of its own and replaces what it writes, so a
    rerun never duplicates records.
    """
    out = work_dir(spark, "recipes")
    # Written once, so that pages are parsed once for both tables.
    candidates = os.path.join(out, "candidates")
    _candidates(spark, table_dir).write.parquet(candidates)
    recipes, rejects = extract.validate_recipes(spark.read.parquet(candidates))
    recipe_store.write_recipes(recipes, os.path.join(out, "recipes"))
    rejects.write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    return recipe_store.read_recipes(spark, os.path.join(out, "recipes"))


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    recipes, _ = extract.validate_recipes(_candidates(spark, table_dir))
    return recipes


def write_recipes(spark: SparkSession, table_dir: str, fmt: str = "json") -> DataFrame:
    """Recipes written to a folder as JSON lines (or Parquet) and read back."""
    folder = os.path.join(work_dir(spark, "recipe-files"), "recipes")
    records = _records(spark, table_dir).select(*RECIPE_COLUMNS)
    recipe_store.write_recipes(records, folder, fmt)
    return recipe_store.read_recipes(spark, folder, fmt)


def recipes_from_files(spark: SparkSession, root: str, profile: SiteProfile = RECIPE_PROFILE) -> DataFrame:
    """What each HTML file under ``root`` holds of a recipe, and whether that makes one.

    Every file is a page, whatever its name. ``outcome`` is 'recipe' or what is missing.
    """
    files = file_tree.list_files(spark, root).repartition(spark.sparkContext.defaultParallelism, "path")
    nodes = page_dom(file_tree.file_text(root, F.col("path")), profile, anchors=False)["nodes"]
    parts = extract.recipe_parts(files.select("path", nodes.alias("nodes")), profile)
    found = parts.select("path", *extract.recipe_fields(parts))
    outcome = F.coalesce(extract.reject_reason(found), F.lit("recipe"))
    return found.select("path", outcome.alias("outcome"), "title", "ingredients", "steps", "image_url")


def recipes_from_mirror_tree(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipes on the pages of a mirror tree, which is written from the page store first."""
    root = os.path.join(work_dir(spark, "mirror"), "tree")
    mirror.write_mirror(inputs.pages(spark, table_dir), root)
    return recipes_from_files(spark, root)


def _with_fetched_at(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accepted records with the fetch time of their load."""
    return _records(spark, table_dir).select(*RECIPE_COLUMNS, "fetched_at")


def latest_recipe_per_url(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current recipe of every URL, merged into a store table by URL."""
    store = os.path.join(work_dir(spark, "recipe-store"), "current")
    merged = extract.merge_latest_recipes(None, _with_fetched_at(spark, table_dir))
    merged.write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def refresh_recipe_store(spark: SparkSession, table_dir: str, store: str | None = None) -> DataFrame:
    """What each day's loads added to a lasting store of recipes and seen links, or changed in it.

    Pass the ``store`` folder of earlier calls to go on after their last day.
    """
    return daily_refresh.refresh(
        spark, inputs.pages(spark, table_dir), inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir),
        store or work_dir(spark, "daily-store"),
    )


def recipe_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which fields changed between successive fetches of the same URL."""
    recs = _with_fetched_at(spark, table_dir)
    w = Window.partitionBy("url").orderBy("fetched_at", "id")
    prev = recs.select(
        "url", "id", "title", "ingredients", "steps", "image_url",
        F.lag("id").over(w).alias("prev_id"),
        F.lag("title").over(w).alias("_pt"),
        F.lag("ingredients").over(w).alias("_pi"),
        F.lag("steps").over(w).alias("_ps"),
        F.lag("image_url").over(w).alias("_pm"),
    ).where(F.col("prev_id").isNotNull())
    return prev.select(
        "url", "id", "prev_id",
        (F.col("title") != F.col("_pt")).alias("title_changed"),
        (F.col("ingredients") != F.col("_pi")).alias("ingredients_changed"),
        (F.col("steps") != F.col("_ps")).alias("steps_changed"),
        (~F.col("image_url").eqNullSafe(F.col("_pm"))).alias("image_changed"),
    )


def recipe_url_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each stored URL gives a recipe, and the chance of it by its text and the other crawls."""
    pages = inputs.pages(spark, table_dir)
    current = os.path.join(work_dir(spark, "url-recipes"), "current")
    versions = links.current_versions(pages).select("crawl_id", "url", "task_id")
    # Only the current loads are parsed; of the pages, no more than ids are shuffled.
    bodies = pages.join(lookup_side(versions.select("task_id")), "task_id", "left_semi")
    recipes = extract.extract_recipes(bodies)[0].select(F.col("id").alias("task_id"), F.lit(True).alias("is_recipe"))
    known = versions.join(recipes, "task_id", "left").select("crawl_id", "url", F.coalesce("is_recipe", F.lit(False)).alias("is_recipe"))
    known.write.parquet(current)
    return url_scores.score_urls(spark.read.parquet(current))


def reject_reason_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected pages per crawl and reason."""
    _, rejects = extract.validate_recipes(_candidates(spark, table_dir))
    return rejects.groupBy("crawl_id", "reason").agg(F.countDistinct("task_id").alias("pages"))


def ingredient_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipes, mentions and distinct units of each lower-cased ingredient name."""
    items = _records(spark, table_dir).select("id", F.explode("ingredients").alias("i"))
    return items.groupBy(F.lower(F.col("i.name")).alias("name")).agg(
        F.countDistinct("id").alias("recipes"),
        F.count("*").alias("mentions"),
        F.countDistinct(F.when(F.col("i.unit") != extract.NO_VALUE, F.col("i.unit"))).alias("units"),
    )


def extract_article_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title and paragraphs of article pages, by the article profile."""
    return extract.article_text(inputs.pages(spark, table_dir), ARTICLE_PROFILE)
