"""Tests for HTML text extraction. All pages, well-formed or malformed, are synthetic."""

import random
import re

import pytest

from obslake.llm.html_text import extract_text, render
from tests.inspection import get_formatted_plan
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tests.samples import make_df, collect_sorted_tuples

SPACING_CASES = {
    "<h1>Title</h1><p>a\n  b<p>c<div>d</div><div><div>e</div></div>": "Title\n\na b\n\nc\n\nd\ne",
    "in<b>li</b>ne <i> and </i> spaced": "inline and spaced",
    "a<br>b<br><br>c<br>": "a\nb\n\nc",
    "<div>a<br></div><div>b</div>": "a\nb",
    "<p>a</p><pre>\n  x  y\n\n z</pre>b": "a\n\n  x  y\n\n z\n\nb",
    "a<blockquote>quoted<br>more</blockquote><dl><dt>term<dd>meaning<dt>next</dl>": (
        "a\n\n  quoted\n  more\n\nterm\n  meaning\nnext"
    ),
    '<span style="display: block">a</span>b<div style="DISPLAY:inline">c</div>': "a\nbc",
    "a&nbsp;b &amp; &lt;c&gt; &copy &#x41;&#66; soft&shy;ly": "a b & <c> © AB softly",
    "<p>a</p><p>&nbsp;</p><p></p><p>b</p>": "a\n\nb",
}
LIST_CASES = {
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li><li>e</ul>f": "- a\n- b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li><p>a<li>b<br>c<li value=3>d</ol>": "9. a\n10. b\n    c\n3. d",
    "<ol reversed><li>a<li><ul><li>b</ul></ol>": "2. a\n1. - b",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>Qty<tr><td>Apricots<td>3<tr><td><td>12</table>": "Name      Qty\nApricots  3\n          12",
    "<table><td>a<br>bbb<td>c<tr><td>漢字<td>d</table>": "a     c\nbbb\n漢字  d",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>f<td>g": "a  b   c\n   dd  e\nf      g",
    "<table>stray<caption>Cap</caption><tfoot><tr><td>z<tbody><tr><td>y</table>": "stray\nCap\ny\nz",
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>d<td>e</table><tr><td>ff</table>": "a   b  c\n    d  e\nff",
    "<table><tr><td><div>a</td><td hidden>b<td>c</div></table><td>d<td>e": "a  c\n\nd e",
}
VISIBILITY_CASES = {
    '<head><title>T</title><style>p{}</style><script>var t="</p>";</script>a<!-- <p>b -->c': "ac",
    "a<p hidden>b<p>c<div style='color:red; display : none'>d<div>e</div>f</div>g": "a\n\nc\n\ng",
    '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>': "b",
    "<template><p>a</template><noscript>b</noscript><dialog>c</dialog><dialog open>d</dialog>": "d",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>": "a\nc\nd",
    "<input type=hidden value=a><input value=b><button>c</button>": "b c",
    "<svg><title>a</title><defs/><text>b</text></svg>": "b",
    "<span hidden><div>a</span>b": "b",
}
STYLESHEET_CASES = {
    '<style>/* { */ .a, #b {color:red; DISPLAY: none}</style><p class="x a">a<p id=b>b<p class=b>c': "c",
    "<p class=late>a<p>b</p><style>@import url(x); .late{display:none!important}</style>": "b",
    '<style>.a{display:none}</style><p class=a style="display:block">a<p class=A>b': "a\n\nb",
    "<style>@media print{.a{display:none}} .b{display:none}</style><p class=a>a<p class=b>b": "a",
    "<style media=print>.a{display:none}</style><p class=a>a": "a",
    "<style>nav .a, .b:hover, .c.d{display:none}</style><p class=a>a <b class=b>b</b> <b class=c>c</b>": "a b c",
    '<style>.tab{display:none} .on{display:block}</style><p class="tab on">a<p class=tab>b': "a",
    '<style>.off{display:none} @media (width>9em){.md\\:on{display:flex}}</style><p class="off md:on">a': "a",
    "<noscript><style>.a{display:none}</style></noscript><!--<style>.a{display:none}</style>--><p class=a>a": "a",
    f"<style>}}.a{{display:none}}{'{' * 100_000}</style><p class=a>a<p>b": "b",
}
MALFORMED_CASES = {
    "<p><b>a<br><p>b</i></p></p>c</body></html>d": "a\n\nb\n\ncd",
    "<b>a<p>b</b>c</p>": "a\n\nbc",
    '1 < 2 <a title="x > y" href=/a/>link</a><?php ?><![CDATA[x]]>': "1 < 2 link",
    'cut <a href="never closed>off': "cut",
    "a<!-- never closed": "a",
    "a<script>never closed": "a",
    f"&#{'9' * 5_000};&#{'0' * 5_000}65;": "\N{REPLACEMENT CHARACTER}A",
}
ALL_CASES = (
    SPACING_CASES
    | LIST_CASES
    | TABLE_CASES
    | VISIBILITY_CASES
    | STYLESHEET_CASES
    | MALFORMED_CASES
)


@pytest.mark.parametrize("html", ALL_CASES, ids=lambda html: html[:40])
def test_renders_expected_text(html):
    assert render(html) == ALL_CASES[html]


def test_layout_table_columns_render_as_separate_blocks():
    text = "word " * 30
    html = f"<table><tr><td>menu<br>more<td><p>{text}<p>{text}</table>"
    assert render(html) == f"menu\nmore\n\n{text.strip()}\n\n{text.strip()}"


def test_random_visible_tags_never_drop_or_duplicate_words():
    rng = random.Random(0)
    tags = "a b br button caption dd div dl h1 h2 li ol option p pre select table tbody td th tr ul".split()
    for _ in range(1_500):
        parts = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>" for _ in range(30)
        ] + [f"[{n}]" for n in range(12)]
        rng.shuffle(parts)
        assert sorted(
            map(int, re.findall(r"\[(\d+)]", render("".join(parts))))
        ) == list(range(12))


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<b><p>", "<table><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    text = render(f"{opening}x " * 20_000)
    assert text.count("x") == 20_000 and len(text) < 2_000_000


def test_handles_edge_case_rows_very_long_pages_and_conflicting_columns(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, "<div>line</div>" * 100_000),
    ]
    result_df = extract_text(
        with_conflicting_columns(make_df(spark, rows, "page_id bigint, html string")),
        text_col="line",
    )
    assert_columns_preserved(result_df, "line")
    long_text = "\n".join(["line"] * 100_000)
    assert collect_sorted_tuples(result_df, "page_id", "line") == [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, long_text),
    ]
    assert "Exchange" not in get_formatted_plan(result_df)


def test_handles_empty_input(spark):
    assert extract_text(make_df(spark, [], "html string")).collect() == []
