"""Pages with ordinary tables, drawings and line ends keep their structure."""

from larder.functions.html_tree import build_tree, page_nodes, parse_path, select


def texts(html, path):
    return [n.text() for n in select([build_tree(html)], parse_path(path))]


def test_open_paragraph_in_a_cell_ends_with_the_table():
    page = "<body><table><tr><td><p>x</td></tr></table><div><p>recipe</div>"
    assert texts(page, "/html/body/div/p") == ["recipe"]
    assert texts(page, "/html/body/table/tbody/tr/td/p") == ["x"]


def test_open_anchors_end_with_their_cells():
    page = "<body><table><tr><td><a href=1>a<td><a href=2>b</table><p>one<p>two"
    hrefs, rows = page_nodes(page, [("p", parse_path("/html/body/p"), None, 0)], True)
    assert hrefs == ["1", "2"]
    assert [r[3] for r in rows] == ["one", "two"]


def test_nested_table_stays_in_its_cell():
    page = "<table><tr><td><table><tr><td>in</table>after<td>next</table><p>end"
    assert texts(page, "/html/body/table/tbody/tr/td") == ["inafter", "next"]
    assert texts(page, "/html/body/p") == ["end"]


def test_self_closed_drawing_holds_nothing():
    assert texts("<body><svg/><div>a</div><svg><path/><g/></svg><div>b</div>", "/html/body/div") == ["a", "b"]


def test_line_ends_are_line_feeds():
    assert texts("<p>a\r\nb\rc</p>", "/html/body/p") == ["a\nb\nc"]


def test_row_outside_a_table_is_ignored():
    assert texts("<body><tr><td><p>a</td></tr><p>b", "/html/body/p") == ["a", "b"]
