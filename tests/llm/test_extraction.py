"""Tests for template inference on synthetic sites with known article text."""

import html
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.llm import queries
from starcast.llm.extraction import extract_articles
from starcast.llm.markup import Page
from starcast.llm.page_templates import infer_templates
from tests.llm.support import (
    replace_words,
    generate_text,
    read_sample_rows,
    make_parquet_df,
)
from tests.support import collect_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Only the first layout labels its regions. The rest must be inferred by comparing a site's pages.
LAYOUTS = {
    "declared": """<header><h1>Site</h1>{menu}</header><div class="cookie-notice">{fixed}</div>
        <div class="with-sidebar"><main><article><header>{title}</header>{first}
        <div class="ad">{advert}</div>{rest}<footer>{fixed}</footer></article>
        <section id="comments">{comments}</section></main><aside>{teaser}</aside></div>
        <form><p>Write to us</p><textarea><p>x</textarea></form>""",
    "opaque": """<div class=k1>{menu}</div><div class=k2>{fixed}</div><div class=k3>
        <div class="k4 post-{number}">{title}{first}<div class=k5>{advert}</div>{rest}
        <p>Thanks for reading.</p><div class=k6>{menu}</div></div>
        <div class=k7><h3>Voices</h3>{comments}</div><div class=k8><p>{teaser}</div></div>""",
    "unnamed": """<div>{menu}</div><div><div><p>{teaser}</p></div><div>{title}{first}{rest}</div>
        </div><div>{comments}</div><div>{fixed}</div>""",
    "table": """{title}<table><tr><td class=a>{menu}<td class=b>{first}{rest}<td class=c>{advert}
        <tr><td class=d>{fixed}</table>""",
    "lead": """<div class=p>{title}<div class=q>By writer {number}</div><div class=r>{first}</div>
        <div class=s>{rest}</div><div class=t>{comments}</div></div>""",
    "flat": "<div class=a>{teaser}</div>{title}{first}{rest}{comments}<div class=b>{fixed}</div>",
    "sections": """<div class=a><article>{teaser}</article><article>{advert}</article></div>
        <article>{title}<section>{first}</section><section>{rest}</section>{comments}</article>""",
}


def generate_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Every third article shares one line."""
    rng = random.Random(f"{layout}{page_number}")
    title, *paragraphs = (
        generate_text(rng.random(), n) for n in [5, *rng.choices(range(20, 70), k=4)]
    )
    paragraphs = paragraphs[: rng.randint(2, 4)] + ["Fish & <chips>."] * (
        page_number % 3 == 0
    )
    comments = (
        f"<div class=c1><div class=c2>{generate_text(rng.random(), 2)}</div><p>{generate_text(rng.random(), 60)}"
        for _ in range(rng.randint(0, 5))
    )
    markup = LAYOUTS[layout].format(
        number=page_number,
        title=f"<h1>{title}</h1>",
        first=f"<p>\n<b>{paragraphs[0]}</b></p>",
        rest="".join(
            f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs[1:]
        ),
        menu="".join(
            f"<li><a href='/'>{generate_text(rng.random(), 4)}</a></li>"
            for _ in range(5)
        ),
        fixed=generate_text(layout, 400),
        advert=generate_text(page_number % 2, 30),
        teaser=generate_text(rng.random(), 25),
        comments="".join(f"{comment}</div>" for comment in comments),
    )
    return markup, "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a <i>b</i>c\n\t d&nbsp;&amp;lt;&#x1F600;<p>e", ["a bc d &lt;😀", "e"]),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        (
            "<script>x='</p>'</SCRIPT><style>p{}</style><!-- <p>no --><title>t</title>yes",
            ["yes"],
        ),
        ('<div title="a>b">1 < 2</div></div></li>tail<b', ["1 < 2", "tail"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        ("text" + "<a x='" * 50_000, ["text"]),
    ],
    ids=["text", "breaks", "unseen", "faulty", "deep", "unclosed"],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_extracts_exact_article_text_for_all_layouts(spark, either_join):
    page_counts = dict.fromkeys(LAYOUTS, 20) | {"opaque": 400}
    pages_by_url = {
        f"https://{layout}.example/{page_number}": generate_page(layout, page_number)
        for layout, n_pages in page_counts.items()
        for page_number in range(n_pages)
    }
    pages_df = make_parquet_df(
        spark,
        [(0, url, markup) for url, (markup, _) in pages_by_url.items()],
        PAGE_SCHEMA,
    )
    actual = {
        row.url: (row.text, row.n_chars) for row in extract_articles(pages_df).collect()
    }
    assert actual == {url: (text, len(text)) for url, (_, text) in pages_by_url.items()}


def test_preserves_full_text_of_duplicate_articles(spark, either_join):
    def build_page(
        blocks: list[str],
        container_tag: str = "div",
        footer: str = "",
        sidebar: str = "",
    ) -> tuple:
        tags = ("h1", "p", "p", "blockquote", "p")
        inner_html = "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, blocks)
        )
        markup = f"<{container_tag} class=a>{inner_html}{footer}</{container_tag}><div class=b>{sidebar}</div>"
        return markup, "\n\n".join(blocks)

    base_article = [
        generate_text(f"quoting {i}", n_words)
        for i, n_words in enumerate((5, 60, 60, 15, 60))
    ]
    near_duplicates = [
        [*base_article[:4], replace_words(base_article[4], [i % 60], i)]
        for i in range(200)
    ]
    shared_footer = "<p>Thanks for reading.</p>"
    unique_articles = [
        [generate_text(f"{i} {n}", n) for n in (5, 40, 50)] for i in range(20)
    ]
    unique_pages = [
        build_page(article, footer=shared_footer) for article in unique_articles
    ]
    pages_by_host = {
        "third-exact": unique_pages
        + [build_page(base_article, footer=shared_footer)] * 10,
        "third-near": unique_pages
        + [
            build_page(article, footer=shared_footer)
            for article in near_duplicates[:10]
        ],
        "mostly-near": unique_pages[:6]
        + [build_page(article, footer=shared_footer) for article in near_duplicates],
        "all-near": [build_page(article) for article in near_duplicates[:10]],
        "retitled": [
            build_page([generate_text(i, 5), *base_article[1:]]) for i in range(10)
        ],
        "counted": [
            build_page(base_article, sidebar=f"Read {i} times") for i in range(200)
        ],
        "teased": [
            build_page(base_article, "article", sidebar=generate_text(i, 40))
            for i in range(200)
        ],
        "long-closing": [
            build_page(article, footer=f"<p>{generate_text('terms', 120)}</p>")
            for article in unique_articles
        ],
    }
    pages_by_url = {
        f"https://{host}.example/{page_number}": page
        for host, host_pages in pages_by_host.items()
        for page_number, page in enumerate(host_pages)
    }
    pages_df = make_parquet_df(
        spark,
        [(0, url, markup) for url, (markup, _) in pages_by_url.items()],
        PAGE_SCHEMA,
    )
    actual = dict(extract_articles(pages_df).select("url", "text").collect())
    mismatches_by_host = Counter(
        url.split("/")[2]
        for url, (_, text) in pages_by_url.items()
        if actual[url] != text
    )
    assert not mismatches_by_host, dict(mismatches_by_host)


def test_inconsistently_ordered_tokens_form_no_equivalence_class(spark):
    fragments = ["<div class=a>one</div>", "<div class=b>two</div>"]
    rows = [("steady", "".join(fragments) + str(i)) for i in range(10)]
    rows += [("shuffled", "".join(fragments[:: (-1) ** i]) + str(i)) for i in range(10)]
    templates_df = infer_templates(
        make_parquet_df(spark, rows, "host string, html string")
    )
    assert collect_multiset(templates_df, "host", F.size("fixed")) == {("steady", 2): 1}


def test_handles_missing_templates_and_edge_case_rows(spark):
    markup, article = generate_page("declared", 1)
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, markup),
        (2, "not a url", markup),
        (None, "http://alone.example", markup),
    ]
    rows += [(3, "http://copies.example", markup)] * 8
    rows += [
        (4, "http://a.example", page_html)
        for page_html in (None, "", "<nav>Home</nav>")
    ]
    rows += [(5, "http://a.example", f"<p>{long_text}")]
    assert collect_multiset(
        extract_articles(make_parquet_df(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    ) == {
        **{(page_id, article): 1 for page_id in (1, 2, None)},
        (3, article): 8,
        (4, ""): 3,
        (5, long_text): 1,
    }
    assert extract_articles(make_parquet_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_sample_extraction_matches_article_element_text(spark, sample_dir):
    def parse_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", fragment))
            for fragment in inner_html.split("<p>")
        )
        return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    actual = dict(
        queries.page_articles(spark, sample_dir).select("page_id", "text").collect()
    )
    assert actual == {
        row["page_id"]: parse_article_text(row["html"])
        for row in read_sample_rows("pages")
    }
