"""Rendered text of made-up pages."""

from __future__ import annotations

import time

import pytest

from ferrolake.llm.html_text import extract_text, render


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p>", ""), ("just text", "just text"), ("a &lt; b &amp; c", "a < b & c"),
    ("<p>one<p>two<br>three <b>four</b>", "one\n\ntwo\nthree four"),
    ("<title>no</title><body>yes<script>no</script><style>no</style><!-- no -->", "yes"),
    ("<div hidden>no</div><div style='display: NONE'>no</div><span style='color:red'>yes</span>", "yes"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  1. x\n  2. y\n- c"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>日本<td>2</table>after",
     "Name      | N\nlong name | 1\n日本      | 2\n\nafter"),
    ("<table><tr><td>a<td><table><tr><td>in<td>ner</table></table>", "a | in | ner"),
    ("<pre>\na  b\n  c</pre>d", "a  b\n  c\n\nd"), ("</div></p>stray", "stray"), ("cut <b", "cut"),
])
def test_render(html, text):
    assert render(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<table><thead><th>Name<th>N</thead><tr><td>a<td>1</table>", "Name | N\na    | 1"),
    ("<table><tr><td>a</td></tr><td>b</td><td>c</td><tr><td>d</table>", "a\nb | c\nd"),
    ("<table><tr><td>a<tr><form><td>b</td><td>c</td></form></tr></table>", "a\nb | c"),
    ("<table><form><tr><td>a</td></tr></form><div><tr><td>b</div></table>", "a\nb"),
    ("<table><colgroup><col><tr><td>a<tfoot><tr><td>z<tbody><td>b</table>", "a\nz\nb"),
    ("x <table>one <tr><b>two</b><td>a</td> three</tr><p>four</table>five", "x one two three\n\nfour\n\na\n\nfive"),
    ("<table><tr><td>a<table><td>in</table>b</td>out</table>", "out\n\na in b"),
    ("<table><tr><td>a</td></tr><table><tr><td>b</table>", "a\n\nb"),
    ("<table><tr><template><td>no</td></template><td>a</table>", "a"),
    ("<table><caption>c<td>a</table>", "c\na"), ("<table>only text</table>", "only text"), ("<td>a</td>", "a"),
])
def test_all_text_of_irregular_tables_is_kept(html, text):
    assert render(html) == text


def test_deep_nesting_and_long_text():
    assert render("<div>" * 20_000 + "x") == "x"
    assert render("<p>" + "word " * 200_000) == ("word " * 200_000).strip()


def test_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "t"), (1, "<p>a", "t"), (2, None, None)], "page_id bigint, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "a"), (1, "a"), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0


def test_cells_that_cover_columns_and_rows():
    table = ("<table><tr><th rowspan=2>Name<th colspan=2>Size<th>Note<tr><td>from<td>to<td>x"
             "<tr><td>Rod<td>1<td>2<td>y<tr><td colspan=3>None<td>z</table>")
    assert render(table).split("\n") == ["Name | Size |    | Note", "     | from | to | x", "Rod  | 1    | 2  | y", "None |      |    | z"]
    assert render("<table><tr><td colspan=x>a<td rowspan=0>b<tr><td colspan=-2>c<td>d</table>") == "a | b\nc | d"


def test_breaks_in_preformatted_text():
    assert render("<pre>a<br>b\n  c</pre>") == "a\nb\n  c"


def test_unclosed_tags_take_time_in_proportion():
    started = time.process_time()
    assert render("<b>x " * 130_000).split() == ["x"] * 130_000
    assert render("<div><p>x" * 60_000).split() == ["x"] * 60_000
    assert time.process_time() - started < 30
