"""Per-page HTML5 tree building and positional path selection.

Real-world pages are not XML: paragraphs are left open, ``</br>`` and ``<hr>``
sit inside paragraphs, ``<b>`` is never closed and scripts contain markup.
Positional paths such as ``div[5]/p[3]`` only mean something on the tree an
HTML5 parser builds, so this module applies the HTML5 tree-construction rules
that decide element nesting (implied ``html``/``head``/``body``, implied end
tags, ``</p>`` without an open paragraph, void elements, active formatting
elements and the adoption agency) on top of the standard library tokenizer.

It is a small per-row helper: Spark calls :func:`page_nodes` once per page
inside an Arrow batch (see :mod:`larder.functions.dom`); everything that is
done with the selected nodes afterwards is Spark work.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Text and the tag after it, as nearly all pages write tags: an end tag, or a start tag and its
# attributes. Others, and those whose content isn't markup, are left to the standard library.
PLAIN = re.compile(r'([^<]*+)<(?:/([a-z][a-z0-9]*+)>|([a-z][a-z0-9]*+)((?: [a-z][a-z-]*+="[^"&]*+")*+)>)')
PLAIN_ATTR = re.compile(r' ([a-z-]+)="([^"]*)"')
TEXT_ONLY = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())

VOID = frozenset(
    "area base basefont bgsound br col embed hr img input keygen link meta "
    "param source track wbr".split()
)
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br "
    "button caption center col colgroup dd details dir div dl dt embed fieldset "
    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html iframe img input keygen li link listing main marquee menu meta "
    "nav noembed noframes noscript object ol p param plaintext pre script search "
    "section select source style summary table tbody td template textarea tfoot "
    "th thead title tr track ul wbr xmp".split()
)
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer header hgroup main menu nav ol p search section "
    "summary ul".split()
)
BLOCK_END = (CLOSES_P - {"p"}) | frozenset("button listing pre form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that their end tag simply closes when nothing else was opened in them.
OWN_END = BLOCK_END | HEADINGS | {"p", "li", "dd", "dt"}
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes script style template title".split())
SCOPE = frozenset("applet caption html table td th marquee object template".split())
LIST_SCOPE = SCOPE | {"ol", "ul"}
BUTTON_SCOPE = SCOPE | {"button"}
TABLE_PARTS = frozenset("caption col colgroup tbody td tfoot th thead tr".split())
TABLE_SECTIONS = frozenset({"tbody", "thead", "tfoot"})
CELLS = frozenset({"td", "th", "caption"})
FOREIGN = frozenset({"svg", "math"})
WHITESPACE = " \t\n\r\f"

MARKER = None


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "order")

    def __init__(self, tag, attrs=None):
        self.tag = tag
        self.attrs = attrs or {}
        self.children = []
        self.parent = None
        self.order = 0

    def append(self, child):
        if child.parent is not None:
            child.parent.children.remove(child)
        child.parent = self
        self.children.append(child)

    def text(self):
        out = []
        todo = [self]
        while todo:
            n = todo.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                todo.extend(reversed(n.children))
        return "".join(out)


class TreeBuilder(HTMLParser):
    """Feeds HTMLParser tokens through a subset of the HTML5 tree-construction rules."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = Node("#document")
        self.html = self.head = self.body = None
        self.stack = []
        self.afe = []
        self.mode = "initial"
        self.raw_tag = None

    # -- tokenizer -----------------------------------------------------------
    def updatepos(self, i, j):
        """Line numbers aren't needed."""
        return j

    def parse_starttag(self, i):
        end = self.plain_markup(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        end = self.plain_markup(i) if self.cdata_elem is None else i
        return end if end > i else super().parse_endtag(i)

    def plain_markup(self, i):
        """Handle the plainly written tags from ``i`` on with the text between them; return where they end."""
        data, match, start, end, characters = self.rawdata, PLAIN.match, self.start, self.end, self.characters
        while m := match(data, i):
            text, closed, opened, written = m.groups()
            if opened in TEXT_ONLY:
                break
            if text:
                characters(unescape(text) if "&" in text else text)
            if closed:
                end(closed)
            else:
                # The first of equal names counts.
                start(opened, dict(reversed(PLAIN_ATTR.findall(written))) if written else {})
            i = m.end()
        return i

    # -- tokenizer callbacks -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        seen = {}
        for k, v in attrs:
            if k not in seen:
                seen[k] = "" if v is None else v
        self.start(tag, seen)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas know elements that close themselves.
        if self.stack and self.current.tag == tag and any(n.tag in FOREIGN for n in self.stack):
            self.stack.pop()

    def handle_endtag(self, tag):
        self.end(tag)

    def handle_data(self, data):
        self.characters(data)

    # -- helpers -------------------------------------------------------------
    @property
    def current(self):
        return self.stack[-1]

    def insert(self, tag, attrs=None, push=True):
        node = Node(tag, attrs)
        node.parent = parent = self.stack[-1]
        parent.children.append(node)
        if push:
            self.stack.append(node)
        return node

    def in_scope(self, tag, boundary=SCOPE):
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
            if node.tag in boundary:
                return False
        return False

    def any_in_scope(self, tags, boundary=SCOPE):
        for node in reversed(self.stack):
            if node.tag in tags:
                return True
            if node.tag in boundary:
                return False
        return False

    def implied_end(self, exclude=None):
        while self.stack and self.current.tag in IMPLIED_END and self.current.tag != exclude:
            self.stack.pop()

    def pop_until(self, tags):
        while self.stack:
            if self.stack.pop().tag in tags:
                return

    def close_p(self):
        self.implied_end("p")
        self.pop_until({"p"})

    def close_p_if_open(self):
        if self.in_scope("p", BUTTON_SCOPE):
            self.close_p()

    def reconstruct(self):
        afe = self.afe
        if not afe:
            return
        i = len(afe) - 1
        if afe[i] is MARKER or afe[i] is self.stack[-1] or afe[i] in self.stack:
            return
        while i > 0:
            i -= 1
            if afe[i] is MARKER or afe[i] in self.stack:
                i += 1
                break
        while i < len(afe):
            old = afe[i]
            afe[i] = self.insert(old.tag, dict(old.attrs))
            i += 1

    def push_formatting(self, node):
        same = 0
        for j in range(len(self.afe) - 1, -1, -1):
            e = self.afe[j]
            if e is MARKER:
                break
            if e.tag == node.tag and e.attrs == node.attrs:
                same += 1
                if same == 3:
                    del self.afe[j]
                    break
        self.afe.append(node)

    def adoption(self, subject):
        stack, afe = self.stack, self.afe
        if stack and stack[-1].tag == subject:
            if afe and afe[-1] is stack[-1]:
                afe.pop()
                stack.pop()
                return True
            if stack[-1] not in afe:
                stack.pop()
                return True
        for _ in range(8):
            fe = None
            for j in range(len(afe) - 1, -1, -1):
                if afe[j] is MARKER:
                    break
                if afe[j].tag == subject:
                    fe = afe[j]
                    break
            if fe is None:
                return False
            if fe not in stack:
                afe.remove(fe)
                return True
            if not self.in_scope(fe.tag):
                return True
            fi = stack.index(fe)
            fb = next((n for n in stack[fi + 1:] if n.tag in SPECIAL), None)
            if fb is None:
                while stack.pop() is not fe:
                    pass
                afe.remove(fe)
                return True
            ancestor = stack[fi - 1]
            bookmark = afe.index(fe)
            node = last = fb
            ni = stack.index(fb)
            inner = 0
            while True:
                inner += 1
                ni -= 1
                node = stack[ni]
                if node is fe:
                    break
                if inner > 3 and node in afe:
                    k = afe.index(node)
                    del afe[k]
                    if k < bookmark:
                        bookmark -= 1
                if node not in afe:
                    del stack[ni]
                    continue
                clone = Node(node.tag, dict(node.attrs))
                afe[afe.index(node)] = clone
                stack[ni] = clone
                node = clone
                if last is fb:
                    bookmark = afe.index(clone) + 1
                node.append(last)
                last = node
            ancestor.append(last)
            clone = Node(fe.tag, dict(fe.attrs))
            for child in fb.children:
                if not isinstance(child, str):
                    child.parent = clone
            clone.children, fb.children = fb.children, []
            fb.append(clone)
            afe.remove(fe)
            afe.insert(min(bookmark, len(afe)), clone)
            stack.remove(fe)
            stack.insert(stack.index(fb) + 1, clone)
        return True

    # -- insertion modes -----------------------------------------------------
    def ensure_html(self):
        if self.html is None:
            self.html = Node("html")
            self.doc.append(self.html)
            self.stack.append(self.html)
            self.mode = "before head"

    def ensure_head(self):
        self.ensure_html()
        if self.head is None:
            self.head = self.insert("head")
            self.mode = "in head"

    def leave_head(self):
        if self.head is not None and self.head in self.stack:
            self.pop_until({"head"})
        self.mode = "after head"

    def ensure_body(self):
        self.ensure_head()
        if self.mode == "in head":
            self.leave_head()
        if self.body is None:
            self.body = self.insert("body")
        self.mode = "in body"

    def characters(self, data):
        if self.raw_tag is not None:
            self.current.children.append(data)
            return
        if self.mode == "in body":
            pass
        elif self.mode in ("initial", "before head", "in head", "after head"):
            stripped = data.lstrip(WHITESPACE)
            if not stripped:
                if self.mode in ("in head", "after head"):
                    self.current.children.append(data)
                return
            if self.mode == "in head" and len(stripped) < len(data):
                self.current.children.append(data[: len(data) - len(stripped)])
            data = stripped
            self.ensure_body()
        elif data.strip(WHITESPACE):
            self.mode = "in body"
        if self.afe:
            self.reconstruct()
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] = children[-1] + data
        else:
            children.append(data)

    def start(self, tag, attrs):
        if self.raw_tag is not None:
            return
        mode = self.mode
        if mode == "in body":
            self.body_start(tag, attrs)
            return
        if mode == "initial":
            if tag == "html":
                self.html = Node("html", attrs)
                self.doc.append(self.html)
                self.stack.append(self.html)
                self.mode = "before head"
                return
            self.ensure_html()
            mode = self.mode
        if mode == "before head":
            if tag == "html":
                return
            if tag == "head":
                self.head = self.insert("head", attrs)
                self.mode = "in head"
                return
            self.ensure_head()
            mode = self.mode
        if mode == "in head":
            if tag in HEAD_CONTENT or tag == "noscript":
                self.raw_start(tag, attrs)
                return
            if tag in ("head", "html"):
                return
            self.leave_head()
            mode = self.mode
        if mode == "after head":
            if tag == "body":
                self.body = self.insert("body", attrs)
                self.mode = "in body"
                return
            if tag == "html":
                return
            if tag in HEAD_CONTENT:
                self.stack.append(self.head)
                self.raw_start(tag, attrs)
                self.stack.remove(self.head)
                return
            if tag == "head":
                return
            self.ensure_body()
        elif mode in ("after body", "after after body"):
            self.mode = "in body"
        self.body_start(tag, attrs)

    def raw_start(self, tag, attrs):
        if tag in VOID:
            self.insert(tag, attrs, push=False)
            return
        node = self.insert(tag, attrs, push=False)
        if tag in ("script", "style", "title", "textarea", "noframes", "noscript",
                   "xmp", "iframe", "noembed"):
            self.raw_tag = (tag, node, self.stack[-1])
            self.stack.append(node)
        else:
            self.stack.append(node)

    def close_table_parts(self, stop):
        """Close open elements up to one of ``stop``; a cell takes its open formatting with it."""
        while self.current.tag not in stop:
            if self.stack.pop().tag in CELLS:
                while self.afe and self.afe.pop() is not MARKER:
                    pass

    def table_start(self, tag, attrs):
        """Open a part of the innermost table, with the section and row it needs."""
        if not self.in_scope("table", {"html", "template"}):
            return
        if tag in ("td", "th", "tr"):
            self.close_table_parts({"table", *TABLE_SECTIONS} | ({"tr"} if tag != "tr" else set()))
            if self.current.tag == "table":
                self.insert("tbody")
            if tag != "tr" and self.current.tag != "tr":
                self.insert("tr")
        else:
            self.close_table_parts({"table", "colgroup"} if tag == "col" else {"table"})
        self.insert(tag, attrs, push=tag != "col")
        if tag in CELLS:
            self.afe.append(MARKER)

    def body_start(self, tag, attrs):
        # The tags that pages have most of come first.
        if tag in CLOSES_P:
            self.close_p_if_open()
            self.insert(tag, attrs)
            return
        if tag in ("html", "body", "head", "frame"):
            return
        if tag in TABLE_PARTS:
            self.table_start(tag, attrs)
            return
        if tag in HEAD_CONTENT:
            self.raw_start(tag, attrs)
        elif tag in HEADINGS:
            self.close_p_if_open()
            if self.current.tag in HEADINGS:
                self.stack.pop()
            self.insert(tag, attrs)
        elif tag in ("pre", "listing", "form", "plaintext"):
            self.close_p_if_open()
            self.insert(tag, attrs)
        elif tag == "li" or tag in ("dd", "dt"):
            names = {"li"} if tag == "li" else {"dd", "dt"}
            for node in reversed(self.stack):
                if node.tag in names:
                    self.implied_end(node.tag)
                    self.pop_until({node.tag})
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
            self.close_p_if_open()
            self.insert(tag, attrs)
        elif tag == "button":
            if self.in_scope("button"):
                self.implied_end()
                self.pop_until({"button"})
            self.reconstruct()
            self.insert(tag, attrs)
        elif tag == "a":
            for j in range(len(self.afe) - 1, -1, -1):
                e = self.afe[j]
                if e is MARKER:
                    break
                if e.tag == "a":
                    self.adoption("a")
                    if e in self.afe:
                        self.afe.remove(e)
                    if e in self.stack:
                        self.stack.remove(e)
                    break
            self.reconstruct()
            self.push_formatting(self.insert(tag, attrs))
        elif tag == "nobr":
            self.reconstruct()
            if self.in_scope("nobr"):
                self.adoption("nobr")
                self.reconstruct()
            self.push_formatting(self.insert(tag, attrs))
        elif tag in FORMATTING:
            self.reconstruct()
            self.push_formatting(self.insert(tag, attrs))
        elif tag in ("applet", "marquee", "object"):
            self.reconstruct()
            self.insert(tag, attrs)
            self.afe.append(MARKER)
        elif tag == "table":
            self.close_p_if_open()
            self.insert(tag, attrs)
        elif tag in ("area", "br", "embed", "img", "image", "keygen", "wbr", "input"):
            self.reconstruct()
            self.insert("img" if tag == "image" else tag, attrs, push=False)
        elif tag in ("param", "source", "track"):
            self.insert(tag, attrs, push=False)
        elif tag == "hr":
            self.close_p_if_open()
            self.insert(tag, attrs, push=False)
        elif tag in ("textarea", "iframe", "noembed", "xmp", "noscript"):
            if tag == "xmp":
                self.close_p_if_open()
                self.reconstruct()
            self.raw_start(tag, attrs)
        elif tag in ("option", "optgroup"):
            if self.current.tag == "option":
                self.stack.pop()
            self.reconstruct()
            self.insert(tag, attrs)
        elif tag in VOID:
            self.insert(tag, attrs, push=False)
        else:
            self.reconstruct()
            self.insert(tag, attrs)

    def end(self, tag):
        if self.raw_tag is not None:
            raw, node, _ = self.raw_tag
            if tag != raw:
                return
            self.raw_tag = None
            while self.stack and self.stack.pop() is not node:
                pass
            return
        mode = self.mode
        if mode == "in body":
            self.body_end(tag)
            return
        if mode in ("initial", "before head"):
            if tag not in ("head", "body", "html", "br"):
                return
            self.ensure_head()
            mode = self.mode
        if mode == "in head":
            if tag == "head":
                self.leave_head()
                return
            if tag not in ("body", "html", "br"):
                return
            self.leave_head()
            mode = self.mode
        if mode == "after head":
            if tag not in ("body", "html", "br"):
                return
            self.ensure_body()
        elif mode in ("after body", "after after body"):
            if tag == "html":
                self.mode = "after after body"
                return
            self.mode = "in body"
        self.body_end(tag)

    def body_end(self, tag):
        if tag in OWN_END and self.stack and self.stack[-1].tag == tag:
            self.stack.pop()
            return
        if tag in ("body", "html"):
            if self.in_scope("body"):
                self.mode = "after body"
            return
        if tag == "table" or tag in TABLE_PARTS:
            if self.in_scope(tag, {"html", "template"} if tag == "table" else {"html", "table", "template"}):
                self.close_table_parts({tag})
                if self.stack.pop().tag in CELLS:
                    while self.afe and self.afe.pop() is not MARKER:
                        pass
        elif tag in BLOCK_END:
            if self.in_scope(tag):
                self.implied_end()
                self.pop_until({tag})
        elif tag == "p":
            if not self.in_scope("p", BUTTON_SCOPE):
                self.insert("p")
            self.close_p()
        elif tag == "li":
            if self.in_scope("li", LIST_SCOPE):
                self.implied_end("li")
                self.pop_until({"li"})
        elif tag in ("dd", "dt"):
            if self.in_scope(tag):
                self.implied_end(tag)
                self.pop_until({tag})
        elif tag in HEADINGS:
            if self.any_in_scope(HEADINGS):
                self.implied_end()
                self.pop_until(HEADINGS)
        elif tag in FORMATTING:
            if not self.adoption(tag):
                self.other_end(tag)
        elif tag in ("applet", "marquee", "object"):
            if self.in_scope(tag):
                self.implied_end()
                self.pop_until({tag})
                while self.afe and self.afe.pop() is not MARKER:
                    pass
        elif tag == "br":
            self.reconstruct()
            self.insert("br", push=False)
        else:
            self.other_end(tag)

    def other_end(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            node = self.stack[i]
            if node.tag == tag:
                self.implied_end(tag)
                while self.stack and self.stack.pop() is not node:
                    pass
                return
            if node.tag in SPECIAL:
                return


def build_tree(html: str) -> Node:
    """Return the document node of the HTML5 tree for ``html``."""
    builder = TreeBuilder()
    builder.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    builder.close()
    return builder.doc


def parse_path(path: str) -> list[tuple[str, int | None]]:
    """Split ``/html/body/div[2]/p`` into ``[("html", None), ..., ("p", None)]``."""
    steps = []
    for part in path.strip("/").split("/"):
        if "[" in part:
            name, index = part[:-1].split("[")
            steps.append((name.lower(), int(index)))
        else:
            steps.append((part.lower(), None))
    return steps


def select(roots: list[Node], steps) -> list[Node]:
    """Evaluate positional child steps from ``roots``; results come in document order."""
    current = roots
    for name, index in steps:
        found = []
        for node in current:
            kids = [c for c in node.children if not isinstance(c, str) and c.tag == name]
            if index is None:
                found.extend(kids)
            elif index <= len(kids):
                found.append(kids[index - 1])
        current = found
    return current


def number_nodes(doc: Node) -> list[Node]:
    """Give every element its 1-based preorder position; return the ``a`` elements in order.

    The finished tree needs no links to parents. Without them its memory is free as soon
    as the page is done, instead of growing until the garbage collector runs.
    """
    anchors = []
    todo = [doc]
    n = 0
    while todo:
        node = todo.pop()
        n += 1
        node.order = n
        node.parent = None
        if node.tag == "a":
            anchors.append(node)
        if node.children:
            todo += [c for c in reversed(node.children) if c.__class__ is Node]
    return anchors


def page_nodes(html: str, fields, want_anchors: bool):
    """Select a site profile's nodes on one page.

    ``fields`` is a sequence of ``(field, steps, attr, numbered)``: ``steps`` from
    :func:`parse_path`; ``attr`` names the attribute to read instead of the text
    (nodes without it are skipped); ``numbered`` > 0 means the last step is read as
    ``tag[i]`` for ``i = 1..numbered``, keeping the first match of each ``i``.
    Returns ``(hrefs, rows)`` with ``rows`` as ``(field, pos, idx, value)``.
    """
    doc = build_tree(html)
    anchors = number_nodes(doc)
    picked = []
    for field, steps, attr, numbered in fields:
        if numbered:
            parents = select([doc], steps[:-1])
            tag = steps[-1][0]
            kids = [[c for c in p.children if not isinstance(c, str) and c.tag == tag]
                    for p in parents]
            for i in range(1, min(numbered, max(map(len, kids), default=0)) + 1):
                node = next((k[i - 1] for k in kids if len(k) >= i), None)
                if node is not None:
                    picked.append((node.order, field, i, node.text()))
        else:
            idx = 0
            for node in select([doc], steps):
                if attr is not None:
                    if attr not in node.attrs:
                        continue
                    value = node.attrs[attr]
                else:
                    value = node.text()
                idx += 1
                picked.append((node.order, field, idx, value))
    picked.sort(key=lambda r: r[0])
    rows = [(field, pos, idx, value) for pos, (_, field, idx, value) in enumerate(picked, 1)]
    hrefs = [a.attrs["href"] for a in anchors if "href" in a.attrs] if want_anchors else []
    return hrefs, rows
