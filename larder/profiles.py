"""Site profiles: where a site keeps its record fields, as plain data.

A profile lists positional paths on the HTML5 tree of a page. The recipe
profile describes the layout of the crawled recipe sites; the article profile
reads plain article pages. Markers are the section headings of the recipe
layout, compared after lower-casing.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FieldPath:
    name: str
    path: str
    attr: str | None = None
    numbered: int = 0


@dataclass(frozen=True)
class SiteProfile:
    fields: tuple[FieldPath, ...]
    ingredient_header: str = ""
    ingredient_stop: str = ""
    steps_start: str = ""
    steps_footers: tuple[str, ...] = field(default_factory=tuple)
    ingredient_cap: int = 9
    step_cap: int = 99


# The default recipe layout: title, main image and numbered content paragraphs.
# Markers: "you will need", "in your kitchen", "how to cook", and the two footers
# "if you got a vegetable of poor quality" and "adjust the cooking time".
RECIPE_PROFILE = SiteProfile(
    fields=(
        FieldPath("title", "/html/body/div[2]/section/div[2]/h2"),
        FieldPath("image", "/html/body/div[2]/section/div[3]/div/div[1]/picture/img", attr="src"),
        FieldPath("paragraph", "/html/body/div[2]/section/div[3]/div/div[5]/div[1]/div[1]/p",
                  numbered=99),
    ),
    ingredient_header="вам понадобится",
    ingredient_stop="на вашей кухне",
    steps_start="как готовить",
    steps_footers=(
        "если к вам попал овощ не лучшего качества",
        "корректируйте время приготовления",
    ),
)

# Plain article pages: a heading and the paragraphs of the article element.
ARTICLE_PROFILE = SiteProfile(
    fields=(
        FieldPath("title", "/html/body/article/h1"),
        FieldPath("paragraph", "/html/body/article/p"),
    ),
)
