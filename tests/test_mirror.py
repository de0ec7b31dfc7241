"""The mirror file tree lies under its target and reads back unchanged."""

import os

from pyspark.sql import functions as F

from larder import schemas
from larder.plans import extraction_jobs, inputs
from larder.sources import mirror


def test_tree_under_a_uri_reads_back(spark, tmp_path):
    rows = [
        (1, "https://a.example/x", "<p>old"),
        (2, "https://a.example/x", "<p>näw"),
        (3, "https://a.example/y.html", "<p>y"),
        (4, "https://b.example/", ""),
    ]
    blank = {f.name: F.lit(None).cast(f.dataType) for f in schemas.FETCHED_PAGES.fields}
    pages = spark.createDataFrame(rows, "task_id long, url string, html string")
    pages = pages.withColumns({k: v for k, v in blank.items() if k not in pages.columns})
    pages = pages.withColumn("fetched_at", F.timestamp_seconds("task_id")).withColumn("crawl_id", F.lit(1).cast("long"))
    root = f"file://{tmp_path}/tree"
    for _ in range(2):  # a rerun overwrites
        paths = sorted(r.path for r in mirror.write_mirror(pages, root).collect())
    found = sorted(os.path.relpath(os.path.join(d, n), tmp_path / "tree") for d, _, names in os.walk(tmp_path / "tree") for n in names if not n.endswith(".crc"))
    assert found == paths == ["a.example/x/index.html", "a.example/y.html", "b.example/index.html"]
    frontier = pages.select("url").distinct().unionByName(spark.createDataFrame([("https://a.example/none",)], "url string"))
    got = {r.url: (r.html, r.error) for r in mirror.read_tree(spark, frontier, root).collect()}
    assert got["https://a.example/x"] == ("<p>näw", None)
    assert got["https://a.example/none"] == (None, "not found")


# Names that Spark's own readers skip or decode.
ODD_PATHS = ["/_next/x", "/.well-known/a.html", "/%D1%80/", "/a%20b.html", "/deep/er/and/_er/p", "/plus+and=sign.htm", ""]


def test_files_of_any_name_are_read(spark, tmp_path, sf001):
    recipe = inputs.pages(spark, sf001).join(extraction_jobs.extract_recipes(spark, sf001), F.col("task_id") == F.col("id"), "left_semi").first()
    rows = [(i, "https://a.example" + path, recipe.html if i % 2 else "") for i, path in enumerate(ODD_PATHS)]
    blank = {f.name: F.lit(None).cast(f.dataType) for f in schemas.FETCHED_PAGES.fields}
    pages = spark.createDataFrame(rows, "task_id long, url string, html string")
    pages = pages.withColumns({k: v for k, v in blank.items() if k not in pages.columns})
    written = mirror.write_mirror(pages, str(tmp_path / "tree")).collect()
    assert len(written) == len(ODD_PATHS)
    got = {r.path: r for r in extraction_jobs.recipes_from_files(spark, str(tmp_path / "tree")).collect()}
    assert {path: r.outcome for path, r in got.items()} == {r.path: "recipe" if r.bytes else "empty title" for r in written}
    assert all(r.title and r.steps and r.ingredients for r in got.values() if r.outcome == "recipe")
    back = mirror.read_tree(spark, pages.select("url"), str(tmp_path / "tree")).collect()
    assert {(r.url, r.html) for r in back} == {(r[1], r[2]) for r in rows}


def test_tree_gives_the_recipes_of_the_store(spark, sf001):
    got = {r.path: r.outcome for r in extraction_jobs.recipes_from_mirror_tree(spark, sf001).collect()}
    manifest = mirror.manifest(inputs.pages(spark, sf001)).where("safe")
    rejected = extraction_jobs.validate_recipes(spark, sf001).dropDuplicates(["task_id"]).select("task_id", "reason")
    want = manifest.join(rejected, "task_id", "left").select("path", F.coalesce("reason", F.lit("recipe")))
    assert got == {r[0]: r[1] for r in want.collect()}


def test_escaping_paths_are_refused(spark):
    paths = spark.createDataFrame([("a.example/../../x",), ("/etc/x",), ("a.example/x",)], "path string")
    assert [r.path for r in paths.where(mirror.safe_path(F.col("path"))).collect()] == ["a.example/x"]
