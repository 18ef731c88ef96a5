"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farewright.llm.host_repeats import PageShingles, suffix_array
from farewright.llm.main_text import extract_main_text
from farewright.llm.markup import parse_blocks
from farewright.llm.queries import page_texts
from tests.llm.prose import generate_text
from tests.support.compare import assert_same_rows, run_duckdb_query

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOTICE = generate_text(14, "notice")
FOOTER = generate_text(25, "footer")
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(6, "menu").split()
)
TEMPLATES = {
    "flat": "<p>{notice}<p>{advert}<h1>{title}</h1><p>{first}<p>{notice}<p>{second}<p>{footer}",
    "anonymous": '<div class="k1"><ul>{menu}</ul></div><div class="q">{advert}</div>'
    '<div class="t"><h1>{title}</h1></div>'
    '<div class="z"><p>{first}</p><div class="q">{advert}</div><p>{second}</p></div>'
    '<div class="y"><div class="w">{comment}</div></div><div class="k2">{footer}</div>',
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>"
    "<p>{first}</p><aside>{comment}</aside><section><p>{second}</p></section></article>"
    '<section id="userComments"><article>{comment} {comment}</article></section></main><footer>{footer}</footer>',
    "chatty": '<div class="z"><h1>{title}</h1><p>{first}</p><table><td>{second}</table><div class="v">{comment}</div>'
    '</div><div class="y">' + '<div class="w">{comment}</div>' * 9 + "</div>",
    "inset": '<article><h1>{title}</h1><div><p>{first}</p><div class="q">{advert}</div><p>{second}</p></div></article>',
    "table": '<form><table><tr><td><ul>{menu}</ul><td class="has-sidebar"><h1>{title}</h1>{first}<br>{second}'
    '<td class="sidebar">{comment}</table><button>Send</button></form>',
}


def site(template: str, num_pages: int, adverts: int = 3) -> list[tuple[str, str]]:
    """Generate an (HTML, article text) pair for each page of a synthetic site."""
    samples = []
    for page_id in range(num_pages):
        article = {
            part: generate_text(size, (part, page_id))
            for part, size in (("title", 5), ("first", 60), ("second", 30))
        }
        boilerplate = {
            "advert": generate_text(12, page_id % adverts),
            "comment": generate_text(20, ("comment", page_id)),
        }
        page = TEMPLATES[template].format(
            menu=MENU, notice=NOTICE, footer=FOOTER, **boilerplate, **article
        )
        samples.append((page, " ".join(article.values())))
    return samples


@pytest.fixture
def extracted(table):
    """Return a function that extracts the main text from pages on a single host."""

    def extract(pages: list[str], **options) -> list[str]:
        pages_df = table(
            PAGE_SCHEMA,
            [
                (page_id, "https://a.example/", page)
                for page_id, page in enumerate(pages)
            ],
        )
        return [
            row.text for row in sorted(extract_main_text(pages_df, **options).collect())
        ]

    return extract


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    result = page_texts(spark, corpus_dir).select("page_id", "url", "text", "n_chars")
    assert_same_rows(
        result,
        map(build_expected_row, run_duckdb_query(corpus_dir, "FROM pages").to_pylist()),
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_from_each_template(extracted, template):
    pages, articles = zip(*site(template, 12, adverts=1 if template == "flat" else 3))
    assert extracted(pages) == list(articles)


def test_keeps_unmarked_boilerplate_on_single_page_host(extracted):
    ((page, _),) = site("flat", 1)
    assert FOOTER in extracted([page])[0]


def test_keeps_shared_passages_and_republished_articles(extracted):
    quote = generate_text(60, "quote")
    story = generate_text(200, "story")
    articles = [
        f"{generate_text(50, i)} {quote * (i % 3 == 0)}".strip() for i in range(12)
    ]
    assert (
        extracted(
            [f"<div><p>{text.replace(quote, '<p>' + quote)}</div>" for text in articles]
        )
        == articles
    )
    copies = [
        f'<div class="ad">{i}</div><article><p>{story}</article><div>{FOOTER}</div>'
        for i in range(9)
    ]
    assert extracted(copies + copies) == [story] * 18


@pytest.mark.parametrize(
    "page, text",
    [
        ("a &amp;lt; b&#x21;&nbsp;\n c<b>d</b>e<br>f", "a &lt; b! cde f"),
        (
            '<title>t</title><script>x = "</p>"</script><STYLE>p {}</STYLE>a<!-- <p>no</p> -->b',
            "ab",
        ),
        (
            '<p title="1 > 0">1 < 2</p></div><p hidden>no<p class="top-ad">no<p>3',
            "1 < 2 3",
        ),
        (
            '<h2 id="related">Related</h2><p>see <a href=x>this</a> too<script>cut off',
            "Related see this too",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            '<main><h1>a</h1><div>a longer one</div><div class="end">&#' + "9" * 5000,
            "a a longer one \ufffd",
        ),
    ],
    ids=["references", "invisible", "broken", "cut off", "deep", "several parts"],
)
def test_markup_edge_cases(extracted, page, text):
    assert extracted([page]) == [text]


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_matches_naive_sort(tokens, depth):
    suffixes, matches_previous = suffix_array(np.array(tokens, int), depth)
    prefixes = [tokens[start : start + depth] for start in suffixes]
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )
    assert matches_previous.tolist() == [
        prefix == previous for previous, prefix in zip([None, *prefixes], prefixes)
    ]


def test_edge_case_rows(table, with_clashes):
    long_text = generate_text(100_000, "long")
    pages = [
        (1, "http://a.example/1", None),
        (2, None, ""),
        (3, "no url", long_text),
        *[(None, None, "<p>x")] * 2,
    ]
    expected = [
        (*page[:2], text) for page, text in zip(pages, ["", "", long_text, "x", "x"])
    ]
    assert_same_rows(
        extract_main_text(with_clashes(table(PAGE_SCHEMA, pages))).select(
            "page_id", "url", "text"
        ),
        expected,
    )
    assert extract_main_text(table(PAGE_SCHEMA)).count() == 0


def test_skewed_host_is_split_across_partitions(table, as_if_large):
    samples = site("anonymous", 400)
    pages = table(
        PAGE_SCHEMA,
        [
            (page_id, f"https://HOT.example/{page_id}", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )
    rows = (
        extract_main_text(pages, group_pages=40)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.text for row in sorted(rows)] == [article for _, article in samples]
    assert np.bincount([row.task for row in rows]).max() < 200


def test_removes_adverts_shared_by_only_two_pages_of_large_host(extracted):
    pages, articles = zip(*site("inset", 120, adverts=60))
    assert extracted(pages, group_pages=4) == list(articles)


def test_result_is_independent_of_group_size(table, as_if_large):
    samples = [
        (name, page)
        for name in TEMPLATES
        for page, _ in [*site(name, 20, 9), *site(name, 5, 9), ("", "")]
    ]
    pages = table(
        PAGE_SCHEMA,
        [
            (page_id, f"//{name}.example/", page)
            for page_id, (name, page) in enumerate(samples)
        ],
    )
    assert_same_rows(
        extract_main_text(pages, group_pages=1), extract_main_text(pages).collect()
    )


@given(st.lists(st.sets(st.integers(7, 90), max_size=5), min_size=1, max_size=8))
def test_sampled_shingles_give_exact_page_count_per_block(block_sizes):
    paragraphs = {
        size: " ".join(f"{size}-{word}" for word in range(size))
        for page in block_sizes
        for size in page
    }
    pages = [
        parse_blocks("".join(f"<x{size}>{paragraphs[size]}</x{size}>" for size in page))
        for page in block_sizes
    ]
    shingles = PageShingles(pages, min_tokens=8, shards=3)
    block_page_counts = shingles.block_spreads(
        shingles.page_counts(np.ones(len(pages), bool))
    )
    assert block_page_counts == [
        [sum(size in other for other in block_sizes) for size in page]
        for page in block_sizes
    ]


def test_pages_are_parsed_once(spark, corpus_dir):
    result = page_texts(spark, corpus_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("ArrowEvalPython") == 1
