"""All sites and pages in these tests are synthetic."""

import html
import re
from collections import defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from moodtape.llm import queries
from moodtape.llm.site_templates import extract_main_text, site_templates
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import collect_by_id, prose

PAGES_SCHEMA = "page_id long, url string, html string"

# Deliberately malformed and boilerplate-heavy HTML, mapped to the expected extracted text.
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "plain &amp; simple, 1 < 2": "plain & simple, 1 < 2",
    "<P>one<p>t<B>w</b>o<br>lines</P><ul><li>a<li>b</ul>": "one two lines a b",
    "<p> much \n\t space&nbsp;&#x263A; &lt;b&gt; &amp;lt; </p><p> </p>": "much space ☺ <b> &lt;",
    '<title>no</title><script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p title="a>b">yes': "yes",
    "<header>site</header><article><header><h1>head</h1></header>body<footer>no</footer></article>more": "head body",
    '<body class="sidebar"><div class="post has-sidebar">yes<span class="ad">n<span>o</span>o</span></div>': "yes",
    '<main><p>yes<aside>no</aside><section id="comments"><article>no</article></section></main><p>no': "yes",
    '<nav>no</nav><form>no<input></form><div role="navigation">no</div><p hidden>no<p class="reader">yes': "yes",
    '<div class="content-sidebar-wrap"><main>yes</main><div>no</div></div>': "yes",
    "<form><nav>no</nav><article>yes<button>no</button></article></form>": "yes",
    "<form><h1>no</h1></form><p>a longer text": "a longer text",
    "<form><p>nothing but a form</form>": "",
    '<div class="sidebar-right"><article>yes, this</article><div class="sidebar-left">no</div></div>': "yes, this",
    '<div class="content-sidebar-wrap"><div class="entry-content">yes</div><div id="sidebar">no no</div></div>': "yes",
    '<p>a longer text<div class="right-sidebar"><article>no</article></div>': "a longer text",
    '<div class="sidebar"><article>no</article></div><div id="comments"><article>no</article></div>': "",
    '<article class="post comments-open">yes<div class="modal--open">no</div></article>': "yes",
    '<p>yes<div CLASS="commentList">no</div><div id="cookieBanner">no</div><div id="sideBar">no</div>': "yes",
    "<p>one</ p> t</>wo": "one two",
    "</div><p>cut short<a href='": "cut short",
    "&#xD800;&#" + "9" * 5000: "\N{REPLACEMENT CHARACTER}" * 2,
    "<p>yes<script>never closed": "yes",
    "<div>" * 20_000 + "deep": "deep",
    "<p>yes" + "<a " * 20_000: "yes",
}


def extract_page_texts(spark, pages):
    results = collect_by_id(
        extract_main_text(
            create_small_dataframe(
                spark,
                PAGES_SCHEMA,
                [(page_id, *page) for page_id, page in enumerate(pages)],
            )
        ),
        "page_id",
    )
    return [results[page_id]["text"] for page_id in range(len(pages))]


def plain(markup):
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def build_non_semantic_page(body):
    """Return a page with no semantic markup identifying its main content."""
    return f"<div><div><a>Home</a> <a>Shop</a></div><div><p>{body}</p></div><div><p>We use biscuits.</p></div></div>"


def test_extracts_main_text_from_standalone_pages(spark):
    assert extract_page_texts(
        spark, [(None, markup) for markup in EXPECTED_TEXT_BY_HTML]
    ) == list(EXPECTED_TEXT_BY_HTML.values())


def test_long_page_is_not_truncated(spark):
    lines = prose(1, 200_000).split("\n")
    assert extract_page_texts(spark, [("http://long.test/", "<p>".join(lines))]) == [
        " ".join(lines)
    ]


def test_removes_recurring_subtrees_per_host(spark, many_partitions):
    urls = ["http://a.test/1", "HTTPS://A.test:8080/2", "//user@a.test?3"]
    urls += ["http://b.test/1", "http://b.test/2", "junk", None]
    texts = extract_page_texts(
        spark,
        [(url, build_non_semantic_page(f"story {i}")) for i, url in enumerate(urls)],
    )
    assert texts[:3] == ["story 0", "story 1", "story 2"]
    assert texts[3:] == [f"Home Shop story {i} We use biscuits." for i in range(3, 7)]


def test_removes_rotating_teasers_but_keeps_equally_rare_paragraphs(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("moodtape.llm.site_templates.MAX_BROADCAST_BYTES", 0)
    stories = [f"story {i}<p>quote {i % 10}" for i in range(30)]
    pages = [
        ("http://a.test/", f"<div>offer {i % 10}</div><p>{story}")
        for i, story in enumerate(stories)
    ]
    assert extract_page_texts(spark, pages) == [
        story.replace("<p>", " ") for story in stories
    ]


def test_duplicate_pages_are_not_detected_as_templates(spark):
    pages = [
        (page_id, "http://a.test/", build_non_semantic_page("the same story"))
        for page_id in range(20)
    ]
    assert site_templates(
        create_small_dataframe(spark, PAGES_SCHEMA, pages + pages)
    ).isEmpty()


def test_removes_article_blocks_only_when_on_nearly_every_page(spark):
    bodies = [f"story {i}" + "<p>a common line" * (i % 2) for i in range(20)]
    pages = [
        ("http://a.test/", f"<article><p>{body}<p>Follow us!</article>")
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == [
        body.replace("<p>", " ") for body in bodies
    ]


def test_page_texts_query_matches_reference_on_sample_data(spark, samples_root):
    # The smaller samples have too few pages per host for a menu to recur.
    folder = f"{samples_root}/sf0.1"
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    articles_by_key = defaultdict(set)
    for page in pages:
        page["host"] = urlsplit(page["url"]).hostname
        page["text"] = plain(
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        boilerplate_blocks = re.findall(
            r"<(li|div|footer)\b[^>]*>(.*?)</\1>", page["html"], re.DOTALL
        )
        page["furniture"] = [
            (page["host"], tag, plain(inner_html))
            for tag, inner_html in boilerplate_blocks
        ]
        for key in (page["host"], *page["furniture"]):
            articles_by_key[key].add(page["text"])

    results = collect_by_id(queries.page_texts(spark, folder), "page_id")
    assert any(row["n_template_blocks"] for row in results.values())
    for page in pages:
        min_articles = max(3, 0.005 * len(articles_by_key[page["host"]]))
        n_template_blocks = sum(
            len(articles_by_key[block]) >= min_articles for block in page["furniture"]
        )
        expected = [
            page["page_id"],
            page["url"],
            page["text"],
            len(page["text"]),
            n_template_blocks,
        ]
        assert list(results[page["page_id"]].values()) == expected
