import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.llm import queries
from logweir.llm.html_text import render, extract_visible_text

# Synthetic HTML pages, some deliberately malformed, mapped to their expected text.
HTML_CASES = {
    "": "",
    " a \n <b>b</b>c <i> d </i> ": "a bc d",
    "<h1>Title</h1><p>one<p>two<div>three</div><div>four</div>": "Title\n\none\n\ntwo\n\nthree\nfour",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<head><title>a<b>x</title><meta charset=x><style>p{}</style>text": "text",
    "<script>var end = '</p><b>';</SCRIPT >a<!-- <p>x --><!-->b<?xml?><!DOCTYPE html><template><p>x</template>": "ab",
    "&lt;p&gt; &amp;amp; &copy &#x41;&nbsp;&nbsp;b 1 < 2": "<p> &amp; © A  b 1 < 2",
    "<a title='a > b' href=/x>link</a><a": "link",
    "<p hidden>x<p>a<span style='color:red; DISPLAY : none'>x</span>b": "ab",
    "<div style=visibility:hidden>x<b style=visibility:visible>a</b>x</div>": "a",
    "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>": "a\nb",
    "<span style=display:block>a</span>b <div style=display:inline>c</div>": "a\nb c",
    "<b hidden><p>x</b></p>a<svg><title/><path hidden />b</svg>": "ab",
    "<pre>\n a  b\n\n  c</pre>d  e": " a  b\n\n  c\n\nd e",
    "a<ul><li>b<ul><li>c<li>d<br>e</ul><li>f</ul>g": "a\n\n* b\n  * c\n  * d\n    e\n* f\n\ng",
    "<ol start=9><li>a<li hidden>x<li>b<li value=20>c<li>d</ol>": "9. a\n10. b\n20. c\n21. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<table><tr><th>name<th>n<tr><td>pineapple<td>12</table>": "name       n\npineapple  12",
    "<table><td>a<td align=right>1<tr><td>b<td>100</table>": "a    1\nb  100",
    "<table><tr><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>c</table>": "wide cell  c\na  b       c",
    "<table><tr><td rowspan=2>aa<td>b<tr><td>c<tr><td>d<td>e</table>": "aa  b\n    c\nd   e",
    "<table><tr><td>a<br>bb<td>c<tr><td>東京<td>d</table>": "a     c\nbb\n東京  d",
    "<table><caption>top</caption><thead><tr><td>a<tbody><tr><td>b<td hidden>x<td>c</table>": "top\na\nb  c",
    "<table><tr><td>a</td>stray<td><table><td>b<td>c</table><td>d</table><td>e": "stray\na  b  c  d\n\ne",
    "<style>li{display:inline-block} b{white-space:pre}</style><ul><li>a<li>b<b>  c</b></ul>": "a b  c",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a": "a",
    "<select><option>a<option>b</select><textarea>&lt;<i></textarea>": "a\nb\n<<i>",
}

STYLED_HTML = "<div id=top class='box wide'>a <p class=box>b <i>c</i></div><i style=display:inline>d</i>"

# Maps each stylesheet to the letters it leaves visible in STYLED_HTML.
STYLESHEET_CASES = {
    "p{margin:0}": "abcd",
    "P {DISPLAY : none}": "ad",
    ".Box{display:none}": "abcd",
    "h1, .box.wide{visibility:hidden} i{visibility:visible}": "cd",
    "#top > i{display:none}": "abcd",
    "html body > #top i{display:none}": "abd",
    "* > .box > .box > *{display:none": "abd",
    "#top{display:block} .box{display:none}": "ad",
    "p{display:none} p{display:block}": "abcd",
    "p{display:none ! important} #top p{display:block}": "ad",
    "i{display:none}": "abd",
    "i{display:none!important}": "ab",
    "@import url(x.css); /* i{display:none} */ p{content:'}'; display:none}": "ad",
    "@media print{p{display:none}} @media screen and (max-width:9px){p{display:none}} i{display:none}": "abd",
    "@media print, screen{p{display:none}}": "ad",
    "p::before, p:empty, [hidden], i + p, :not(h1, p, h2){display:none}": "abcd",
    "p{display:none} p:first-of-type{display:block}": "abcd",
    "p{display:none} div:hover p{display:block}": "ad",
    "p{display:none} p{display:var(--shown)} }}{{": "ad",
}

TAGS = "p b li ul ol dd table tbody tr td caption div pre h1 br a option button svg".split()


@pytest.mark.parametrize("page", HTML_CASES)
def test_layout(page):
    assert render(page) == HTML_CASES[page]


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheets_cascade(sheet):
    for page in (
        f"<style>{sheet}</style>{STYLED_HTML}",
        f"{STYLED_HTML}<style media=screen>{sheet}",
    ):
        assert "".join(render(page).split()) == STYLESHEET_CASES[sheet]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"{}()[];:,.#*>+~@'\" ", "p", "box", "/*", "@media all", "{display:block}"]
        )
    )
)
def test_stylesheet_without_hiding_rules_preserves_text(fragments):
    assert (
        "".join(render(f"<style>{''.join(fragments)}</style>{STYLED_HTML}").split())
        == "abcd"
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")),
                *["§"] * 20,
            ]
        )
    )
)
def test_arbitrary_markup_does_not_drop_or_duplicate_visible_text(fragments):
    assert render("".join(fragments)).count("§") == fragments.count("§")


@pytest.mark.parametrize(
    "piece",
    ["<div>§", "<table><td>§", "<b>§<p>", "<ul><li>§", "§<a b='", "§&#" + "9" * 5000],
)
def test_renders_deeply_nested_and_pathological_html(piece):
    assert render(piece * 3000).count("§") == (1 if "'" in piece else 3000)


@pytest.mark.side_by_side
def test_handles_null_long_and_duplicate_pages(spark):
    pages = [None, "", "<p>word " * 50_000, "<p>same", "<p>same"]
    df = spark.createDataFrame(list(enumerate(pages)), "text int, html string")
    actual = [
        text
        for _, text in sorted(df.select("text", extract_visible_text("html")).collect())
    ]
    assert actual == [None, "", "\n\n".join(["word"] * 50_000), "same", "same"]
    assert df.limit(0).select(extract_visible_text("html")).collect() == []
    assert (
        spark.range(1)
        .select(extract_visible_text(F.lit(b"<p>a\xffb").cast("string")))
        .first()[0]
        == "a\ufffdb"
    )


@pytest.mark.side_by_side
def test_sample_pages_yield_text_without_scripts_or_tags(spark, sample_dir):
    rows = queries.page_texts(spark, sample_dir).collect()
    assert len(rows) == queries.read_table(spark, sample_dir, "pages").count()
    assert all(
        row.text and "track(" not in row.text and "</" not in row.text for row in rows
    )
