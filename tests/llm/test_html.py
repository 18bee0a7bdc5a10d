import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsift.llm import queries
from flowsift.llm.html_text import extract_text, render
from flowsift.session import create_local_df
from tests.llm.building import LONG_TEXT, with_duplicates_and_extra_columns

LAYOUTS = {
    "<h1>Head</h1><p>one  <b>t</b>wo\n<p>three<br>four<br><br>five": "Head\n\none two\n\nthree\nfour\n\nfive",
    "<div>a<div><div>b</div></div></div>c": "a\nb\nc",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f": "* a\n  9. b\n  10. c\n      d\n* e\n\nf",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "a<pre>\n  x  y\n\n z</pre>b": "a\n\n  x  y\n\n z\n\nb",
    "<table><caption>Stock<tr><th>name<th>n<tr><td>pineapple<td>12<tr><td><td>3</table>": (
        "Stock\nname       n\npineapple  12\n           3"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one<tr><td>d<br>e<td>f<td>g</table>": (
        "a  b  c\n   wide one\nd  f  g\ne"
    ),
    "<table>stray<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": "stray\na  b   c\n   dd  e",
    '<head><title>T</title><script>x = "</p>"</script><style>p {}</style>shown<!-- <p>no -->': "shown",
    "<p hidden>a<p>b<span style='DISPLAY: none !important'>c</span><template><p>d</template>": "b",
    "<div style=visibility:hidden>a<i style=visibility:visible>b</i></div>": "b",
    "<details><summary>more</summary>folded</details><details open>unfolded</details>": "more\nunfolded",
    '1 < 2 &amp;&nbsp;&#x41; &bogus; <a title="a>b">link</a> <svg><title/></svg>end <b': "1 < 2 & A &bogus; link end",
}
TAGS = "p div b a li ul ol table tr td th caption tbody pre h1 dd br select option svg button".split()


@pytest.mark.parametrize(("page", "text"), LAYOUTS.items())
def test_renders_expected_layout(page, text):
    assert render(page)[1] == text


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(TAGS)), max_size=30
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(tags):
    text = render(
        "".join(f"{prefix}{tag}>[{n}]" for n, (prefix, tag) in enumerate(tags))
    )[1]
    assert all(text.count(f"[{n}]") == 1 for n in range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>", "&#" + "9" * 5_000],
)
def test_deep_nesting_preserves_text_with_linear_output_size(opening):
    text = render(f"{opening}x " * 2_000)[1]
    assert text.count("x") == 2_000 and len(text) < 200_000


def test_extract_text_handles_edge_case_pages(spark):
    html_sources = [None, "", f"<title> A\nB </title><p>{LONG_TEXT}"]
    pages_df = create_local_df(
        spark, enumerate(html_sources), "page_id long, html string"
    )
    rows = (
        extract_text(with_duplicates_and_extra_columns(pages_df, "text", "title"))
        .select("page_id", "title", "text")
        .collect()
    )
    assert sorted(map(tuple, rows)) == sorted(
        2 * [(0, "", ""), (1, "", ""), (2, "A B", LONG_TEXT)]
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_extracts_text_without_markup_from_every_page(spark, tables):
    texts = [row.text for row in queries.page_texts(spark, tables).collect()]
    assert len(texts) == spark.read.parquet(f"{tables}/pages.parquet").count()
    assert all(text and "</" not in text and "&amp;" not in text for text in texts)
