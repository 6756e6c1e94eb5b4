"""Test main text extraction against hand-written expectations. Pages and hosts are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetfeed.llm import queries
from sheetfeed.llm.main_text import extract_main_text
from sheetfeed.llm.page_layout import parse_layout
from tests.llm.support import prose
from tests.support.tables import assert_same_rows, create_df, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
A = prose(30, "a")
B = prose(20, "b")
NOISE = prose(90, "noise")
LINKS_HTML = "<li><a href=/1>One</a><li><a href=/2>Two</a><li><a href=/3>Three</a>"
TAG_SOUP_PATTERN = r"</?(p|b|a|li|td|tr|div|nav|svg|h1)( hidden)?/?>|x|<!\[|&"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "Just  text &lt;b&gt; &amp;lt; &#233;&#x4E2D; 1 < 2": "Just text <b> &lt; é中 1 < 2",
    f"<nav>{NOISE}</nav><div class=cookie-notice>{A}</div><footer>{B}</footer>": "",
    "<title>T</title><script>a='</p>'</script><p>o<b>n</b>e\n <!-- x -->two<p>3": "one two\n3",
    f"<article><header><h1>T</h1></header><div><p>{A}</div><div class=ad>Buy</div><p>{B}"
    f"<form><button>Go</button></form><footer>Tags</footer></article><aside>{NOISE}</aside>": (
        f"T\n{A}\n{B}"
    ),
    f"<div class='post tag-social'><h1>T</h1><div class=body><p>{A}</p></div></div>"
    f"<div id=comments><article><p>{NOISE}</p></article></div>": f"T\n{A}",
    f"<form><div class=sidebar-layout><main><p>{A}</p></main><div class=sidebar>{B}</div>": A,
    f"<table><tr><td><ul>{LINKS_HTML}</ul><td><p>{A}<p>{B}</table><p>Small print": f"{A}\n{B}",
    f"<article><p>{A}<ul><li>x<li>y</ul><table><tr><th>k<td>v</table><blockquote>q</blockquote>"
    "<pre>a  = 1 <span class=comment># one</span></pre><p hidden>no<p><a href=/>Link</a>": (
        f"{A}\nx\ny\nk\nv\nq\na = 1 # one\nLink"
    ),
    f"<div><section><p>{A}</section><section><p>End</section></div><div>Other</div>": f"{A}\nEnd",
    f"<div><b><p>{A}</b> on</p><![odd]><svg><title>x</title></svg></span></div>": f"{A} on",
    f"<div id=p><div class=t><h1>T</h1></div><div class=u><p>{A}</div><div class=v>Bye": f"T\n{A}",
    f"<div id=a><div id=b><h1>Site</h1></div><div id=c><h2>T</h2><p>{A}</div></div>": f"T\n{A}",
    f"<div><p>Welcome</div><div><p>{A}<p>{B}</div><div><p>Bye</div>": f"{A}\n{B}",
    f"<table><tr><td>Welcome<tr><td>Left<td>{A}<br>{B}<td>Right</table>": f"{A}\n{B}",
    f"<div class=story><h2>T</h2><div>{A}</div><div>End</div></div><div>Bye</div>": f"T\n{A}\nEnd",
    f"<article><p>{A}</p><section><h2>3 Comments</h2><p>{NOISE}</section></article>": A,
    f"<form><div class=menu>Home</div><div class=text><p>{NOISE}</div></form>": NOISE,
    "<p title='a>b'>x &#" + "9" * 10_000 + "; &#" + "0" * 10_000 + "65;": "x \ufffd A",
    A + '<a b="' * 200_000: A,
    A + "<!--" * 200_000: A,
    "<div>" * 5000 + A: A,
    "<article>" + f"<div>{A}</div>" * 5000: "\n".join([A] * 5000),
}


def test_extracts_main_text_from_single_pages(spark):
    rows = [
        (n, None if n % 2 else f"//host{n}.example", page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    extracted_rows = (
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in extracted_rows] == list(SINGLE_PAGE_CASES.values())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_container_ranges_stay_in_bounds_for_malformed_html(fragments):
    blocks, containers = parse_layout("".join(fragments))
    assert containers[0][1:3] == (0, len(blocks))
    assert all(0 <= start <= end <= len(blocks) for _, start, end, *_ in containers)


def test_host_majority_vote_overrides_misleading_page(spark, no_broadcasts):
    def make_page(page_id, article, comments):
        return (
            f"<div class=k>{NOISE}</div><div class='x post-{page_id}'><p>{article}</p>"
            f"<div class=z>Join us</div></div><div class=y><p>{comments}</p></div>"
        )

    articles = [*(prose(40, n) for n in range(6)), "Short news", ""]
    pages = [
        make_page(n, article, prose(20, n + 100)) for n, article in enumerate(articles)
    ]
    rows = [
        (n, f"https://{'www.' * (n % 2)}News.example:80/{n}", p)
        for n, p in enumerate(pages)
    ]
    # Duplicates of the misleading page add no votes, and each host is evaluated independently.
    rows += [rows[6]] * 20 + [(8, "https://other.example/", pages[6])]
    rows += [(None, "https://news.example/new", f"<section><p>{A}</p></section>")]
    pages_df = create_df(spark, PAGES_SCHEMA, rows).withColumns(
        {"page": F.lit("own"), "text": F.lit("old")}
    )
    expected = [*enumerate(articles), *[(6, "Short news")] * 20, (8, NOISE), (None, A)]
    extracted_df = extract_main_text(pages_df).drop("url")
    assert_same_rows(extracted_df, [(n, "own", text) for n, text in expected])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_article_text_from_pages_table(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_text(spark, data_dir), expected)
