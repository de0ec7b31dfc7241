"""Recipe extraction on pages built here with the recipe site layout (made up for the tests)."""

import re

from pyspark.sql import functions as F

from larder.functions import html_tree, text
from larder.operators import extract
from larder.profiles import RECIPE_PROFILE

LAYOUT = """<html><head><meta charset="utf-8"><title>t</title></head><body>
<div>top</div>
<div><section><div>x</div><div><h2>{title}</h2></div>
<div><div><div><picture><img src="{img1}"></picture>{img2}</div><div></div><div></div><div></div>
<div><div><div>{paras}</div></div></div></div></div>
</section></div></body></html>"""


def page(title="Суп", img1="/a.jpg", img2="", paras=()):
    body = "".join(f"<p>{p}</p>" for p in paras)
    return LAYOUT.format(title=title, img1=img1, img2=img2, paras=body)


def run(spark, html):
    pages = spark.createDataFrame([(1, 9, 3, "https://h/r/1", html)],
                                  "task_id long, crawl_id long, issue_id long, url string, html string")
    return extract.assemble_recipes(extract.recipe_parts(extract.page_nodes(pages))).collect()[0]


def test_full_page(spark):
    paras = ["В наборе", "Вам понадобится", "Соус: масло, , соль", "рис (200 г), молоко (1,5 л)",
             "На вашей кухне", "Как готовить", "Сварите **рис**.", "и посолите", "Подавайте",
             "Если к вам попал овощ не лучшего качества", "Лишнее"]
    rec = run(spark, page(title="  Суп\n дня ", img2='<img src="/b.jpg">', paras=paras))
    assert rec.title == "Суп дня"
    assert rec.image_url == "/a.jpg"
    assert [tuple(i) for i in rec.ingredients] == [
        ("В наборе", "none", "none"), ("масло", "none", "none"), ("соль", "none", "none"),
        ("рис", "г", "200"), ("молоко (1", "none", "none"), ("5 л)", "none", "none"),
    ]
    assert rec.steps == ["Сварите рис. и посолите", "Подавайте"]


def test_no_stop_marker_overlaps_sections(spark):
    paras = ["Как готовить", "Шаг один", "Шаг два"]
    rec = run(spark, page(paras=paras))
    assert [i.name for i in rec.ingredients] == paras
    assert rec.steps == ["Шаг один", "Шаг два"]


def test_quantities(spark):
    cases = {
        "рис (200 г)": ("рис", "г", "200"), "рис (200г)": ("рис", "г", "200"),
        "рис - 200 г": ("рис", "г", "200"), "рис -200 г": ("рис", "г", "200"),
        "рис (200)": ("рис (200)", "none", "none"), "рис (1.5 кг)": ("рис (1.5 кг)", "none", "none"),
        "яйца 2-3 шт": ("яйца 2-3 шт", "none", "none"), "(200 г)": ("(200 г)", "none", "none"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "item string")
    got = {r.item: tuple(r.q) for r in df.select("item", extract.extract_quantity(F.col("item")).alias("q")).collect()}
    assert got == cases


def test_strip_bold_and_merge(spark):
    df = spark.createDataFrame([("Use **a** and **b**",), ("Use **two words**",), ("mix **it**",)], "t string")
    got = [r.s for r in df.select(extract.strip_bold(F.col("t")).alias("s")).collect()]
    assert got == ["Use **a** and b", "Use **two words**", "mix **it**"]
    arr = spark.createDataFrame([(["Mix", "and **stir**", "5 minutes"],), (["mix", "well"],)], "a array<string>")
    got = [r.m for r in arr.select(extract.merge_continuations(F.col("a")).alias("m")).collect()]
    assert got == [["Mix and **stir**", "5 minutes"], ["mix well"]]


def test_normalize(spark):
    df = spark.createDataFrame([("a\nb",), ("a\n   b",), ("a\t\tb",), ("  x  y  ",)], "t string")
    got = [r.n for r in df.select(text.normalize(F.col("t")).alias("n")).collect()]
    assert got == ["ab", "a b", "a\t\tb", "x y"]


def test_rejects_in_order(spark):
    rec_rows = [
        (1, 9, "u1", "", [("a", "none", "none")], ["s"], None),
        (2, 9, "u2", "T", [], ["s"], None),
        (3, 9, "u3", "T", [("a", "none", "none")], [], None),
        (4, 9, "u4", "T", [("a", "none", "none")], ["s"], None),
    ]
    schema = ("id long, issue_id long, url string, title string, "
              "ingredients array<struct<name:string,unit:string,amount:string>>, steps array<string>, image_url string")
    cands = spark.createDataFrame(rec_rows, schema)
    recipes, rejects = extract.validate_recipes(cands)
    assert [r.id for r in recipes.collect()] == [4]
    assert sorted((r.task_id, r.reason) for r in rejects.collect()) == [
        (1, "empty title"), (2, "empty ingredients"), (3, "empty steps")]


def test_pages_get_no_more_slots_than_they_need(spark):
    nodes = "array<struct<field:string,pos:int,idx:int,value:string>>"
    rows = [(n, [("paragraph", i, i, f"p{i}") for i in range(1, n + 1)]) for n in (0, 3, 12, 99)]
    got = extract.with_paragraph_slots(spark.createDataFrame(rows, f"n int, nodes {nodes}"), RECIPE_PROFILE)
    slots = {r.n: r._slots for r in got.collect()}
    assert {n: len(s) for n, s in slots.items()} == {0: 9, 3: 9, 12: 13, 99: 99}
    assert slots[3] == ["p1", "p2", "p3", "", "", "", "", "", ""] and slots[12][-2:] == ["p12", ""]


def test_paragraphs_are_not_carried_twice(spark):
    nodes = [("title", 1, 1, "Soup"), ("paragraph", 2, 1, "Salt"), ("image", 3, 1, "/a.png")]
    parsed = spark.createDataFrame([(nodes,)], "nodes array<struct<field string, pos int, idx int, value string>>")
    row = extract.recipe_parts(parsed).select("nodes", *extract.recipe_fields(extract.recipe_parts(parsed))).first()
    assert [n.field for n in row.nodes] == ["title", "image"]
    assert (row.title, row.image_url) == ("Soup", "/a.png")


def test_normalising_only_where_needed_changes_nothing(spark):
    texts = ["", " ", "a", " a", "a\u00a0", "\u2003a b\n", "a\nb", "a\r\n  b", "a  b", "a\tb", "a\u0085", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(text.normalize(F.col("t")).alias("a"), text.clean_inner(text.trim_unicode(F.col("t"))).alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]


def test_plain_and_odd_spelling_give_the_same_tree():
    """Tags in capitals take the general way through the parser, plain ones the short way."""
    plain = ('<html><head><title>t</title></head><body><div class="a" id="b" class="c">x &amp; y<p>one<p>two</p></div>'
             '<ul><li>1<li><b>2</li></ul>tail<a href="/1">in<div>block</a>after</div><h2>h</h3></p><script>1 &lt; 2</script>&lt;end</body></html>')
    odd = re.sub(r"<(/?)([a-z0-9]+)", lambda m: m[0].upper(), plain)

    def shape(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [shape(c) for c in node.children])

    assert shape(html_tree.build_tree(plain)) == shape(html_tree.build_tree(odd))
