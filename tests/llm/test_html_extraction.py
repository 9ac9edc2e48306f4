"""Tests for HTML extraction. All sites, ads and reader comments are synthetic."""

import html
import re

import pytest

from spendlake.llm.articles import ArticleExtractor
from spendlake.llm.html_extraction import describe_wrappers, extract_main_text
from spendlake.llm.html_tokens import Page
from spendlake.llm.queries import read_table
from spendlake.llm.wrappers import infer_wrapper
from tests.llm.corpus import make_df, prose, with_extra_columns
from tests.support.compare import sorted_rows

SEMANTIC_LAYOUT = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head>
<body class="has-sidebar"><form><header><h1>Site</h1><nav>{links}</nav></header>
<div id="cookie-notice"><p>{terms}</p></div>
<main><article><header><h1>{title}</h1><p>{advert}</p></header>{body}
<div class="ad-slot">{advert}</div><form><p>Join us</p></form></article>
<section id="comments">{comments}</section></main><aside><p>{advert}</p></aside>
<footer>{terms}</footer></form><script>a = "<p>x</p>"</script>"""

OPAQUE_CLASS_LAYOUT = """<div class="k1">{links}</div><div class="k2"><p>{terms}</p></div>
<div class="k3"><h1>{title}</h1><div class="k4">{body}<div class="k5">Tell a friend</div>
<ul><li><a href="/x">{advert}</a></ul></div><div class="k6">{comments}</div></div>
<div class="k7">{advert}</div>"""

PLAIN_DIV_LAYOUT = """<div>{links}</div><div><h1>{title}</h1>{body}</div>
<div><h3>Replies</h3>{comments}</div><div><p>{terms}</p></div>"""

TABLE_LAYOUT = "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{terms}</table>"

PARAGRAPH_TEMPLATES = [
    "<p>{}</p>",
    "<div>{}</div>",
    "{}<br>",
    "<section><p>{}</section>",
]


def parse_pages(sources):
    return [Page(page_id, source) for page_id, source in enumerate(sources)]


def extract(*sources):
    pages = parse_pages(sources)
    return list(map(ArticleExtractor(infer_wrapper(pages)).read, pages))


def make_site_page(layout, page_id, paragraph="<p>{}</p>"):
    """Return a page's HTML and article text. Page 0's article is shorter than its boilerplate."""
    blocks = (
        [prose(100 * page_id + i, 35) for i in range(2 + page_id % 5)]
        if page_id
        else ["Hm."]
    )
    replies = [prose(-9 * page_id - i, 30) for i in range(page_id % 4)]
    source = layout.format(
        title=f"Title {page_id}",
        body="".join(map(paragraph.format, blocks)),
        links="".join(f"<a href='/{i}'>{prose(i, 3)}</a> " for i in range(20)),
        terms=prose(7, 300),
        advert=prose(9000 + page_id, 20),
        comments="".join(map("<div><b>A reader</b><p>{}</div>".format, replies)),
    )
    return source, "\n".join([f"Title {page_id}", *blocks])


def test_infers_slots_and_optional_and_repeated_groups_from_mismatches():
    pages = [
        "<h1>Shop</h1><ul><li>a</ul><dl><dt>k<dd>1</dl>",
        "<h1>Shop</h1><h2>Sale</h2><ul><li>b<li>c</ul><dl><dt>k<dd>2<dt>m<dd>3</dl>",
    ]
    assert str(infer_wrapper(parse_pages(pages))) == (
        "<body><h1>'Shop'</>(<h2>'Sale'</>)?<ul>(<li>#text</>)+</>"
        "<dl>(<dt>#text</>?<dd>#text</>?)+</></>"
    )


@pytest.mark.parametrize("paragraph", PARAGRAPH_TEMPLATES)
@pytest.mark.parametrize(
    "layout",
    [SEMANTIC_LAYOUT, OPAQUE_CLASS_LAYOUT, PLAIN_DIV_LAYOUT, TABLE_LAYOUT],
    ids=range(4),
)
def test_extracts_article_from_each_layout(layout, paragraph):
    sources, articles = zip(
        *(make_site_page(layout, page_id, paragraph) for page_id in range(8))
    )
    assert extract(*sources) == list(articles)


def test_supports_multiple_layouts_per_host():
    pages = [
        make_site_page([SEMANTIC_LAYOUT, OPAQUE_CLASS_LAYOUT][page_id % 2], page_id)
        for page_id in range(10)
    ]
    assert extract(*dict(pages)) == [article for _, article in pages]


def test_extracts_single_page_using_semantic_markup():
    for source, article in (
        make_site_page(SEMANTIC_LAYOUT, 0),
        make_site_page(SEMANTIC_LAYOUT, 3),
    ):
        assert extract(source) == [article]
    assert extract("<nav>Home</nav><footer>Imprint</footer>") == [""]


def test_extracts_article_split_across_containers_after_unclosed_link():
    source = (
        "<div class=k1><a href=/>Home</div><div class=entry-header><h1>Title</h1>Share</div>"
        f"<div class=k2><p>{prose(1, 30)}</div><div class=k3><p>{prose(2, 35)}</div><div>2024</div>"
    )
    assert extract(source) == [f"Title\n{prose(1, 30)}\n{prose(2, 35)}"]


def test_near_duplicate_pages_keep_shared_paragraphs():
    source, article = make_site_page(SEMANTIC_LAYOUT, 3)
    near_duplicates = [source.replace("Title 3", f"Title {i}") for i in range(6)]
    assert extract(*near_duplicates) == [
        article.replace("Title 3", f"Title {i}") for i in range(6)
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;d<P>e<br/>f</b></i>",
            "a bc &lt; é d\ne\nf",
        ),
        ("<p title='a > b'>1 < 2<!-- <p>no --> ok<span hidden>no</span>", "1 < 2 ok"),
        ("<p>a</p><p>a</p><div style='display: none'>no</div><script>open", "a\na"),
        ("plain &#" + "9" * 5000 + ";", "plain \N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<svg>x" * 50_000, "x" * 50_000),
        ("<p>x" * 50_000, "\n".join("x" * 50_000)),
    ],
    ids=range(7),
)
def test_handles_edge_case_and_very_long_markup(source, text):
    assert extract(source) == [text]


def test_extracts_sample_articles_when_hosts_span_multiple_groups(
    spark, sample_dir, large_plans
):
    def get_article_text(source):
        blocks = re.split(
            "<[^>]*>", source[source.index("<article>") : source.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    pages_df = read_table(spark, sample_dir, "pages")
    expected = [
        (page_id, url, get_article_text(source))
        for page_id, url, source in sorted_rows(pages_df)
    ]
    assert sorted_rows(extract_main_text(pages_df, group_bytes=20_000)) == expected


def test_groups_pages_by_host_with_nulls_and_column_name_collisions(spark):
    rows = [
        (1, "http://A.example:80/x", "<p>a"),
        (2, "https://u@a.example?b", "<p>b"),
        (3,),
        (3,),
    ]
    pages_df = with_extra_columns(make_df(spark, "pages", rows), "host", "text", "part")
    assert sorted_rows(describe_wrappers(pages_df)) == [
        ("", 1, "<body></>"),
        ("a.example", 2, "<body><p>#text</></>"),
    ]
    texts = sorted_rows(extract_main_text(pages_df), "page_id", "text")
    assert texts == [(1, "a"), (2, "b"), (3, ""), (3, "")]
