"""Tests that main-text extraction keeps articles intact and removes boilerplate, with or without semantic markup."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwise.llm import host_repeats, queries
from panelwise.llm.boilerplate import remove_boilerplate
from panelwise.llm.html_blocks import page_blocks
from panelwise.llm.main_text import extract_main_text
from panelwise.llm.suffix_array import count_pages_per_token, build_suffix_array
from tests.helpers import assert_same_rows, measure_shuffles
from tests.llm.corpus import create_pages_df, generate_text, read_rows

side_by_side = pytest.mark.side_by_side

MARKUP = [
    "<p>",
    "</p>",
    "<div class>",
    "</div>",
    "<a>",
    "</a>",
    "<article>",
    "<nav>",
    "<li>",
    "<td>",
    "<script>",
]
MARKUP += [
    "<!--",
    "-->",
    "<![x",
    "<?",
    "<",
    "&#",
    "&#xD800;",
    "&amp",
    "word ",
    "\x00",
    "<h1>",
    "<b hidden>",
    "<br/>",
]


def extract_main_texts(*html_pages):
    return remove_boilerplate(list(map(page_blocks, html_pages)), 6)


def make_non_semantic_page(site, page_number):
    """Return a synthetic page without semantic markup, along with its expected article text."""
    article = [
        generate_text(f"{site} title {page_number}", 5),
        generate_text(f"{site} {page_number}", 40),
        generate_text(f"{site} end {page_number}", 25),
    ]
    if page_number % 10 == 0:
        article.insert(2, generate_text("a quotation", 30))
    menu = "".join(f"<div>{word}</div>" for word in generate_text(site, 5).split())
    advert = generate_text(f"advert {page_number % 2}", 12)
    footer = f"{generate_text('legal', 9)} {page_number} {generate_text('terms', 9)}"
    body = f"<h2>{article[0]}</h2>" + "".join(
        f"<p>{paragraph}" for paragraph in article[1:]
    )
    page_html = f"<div class=a>{menu}</div><div class=b>{advert}</div><div>{body}<p>{generate_text('plea', 15)}</div>{footer}"
    return page_html, "\n".join(article)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=3, max_size=5))
def test_suffix_array_and_page_counts_match_brute_force(pages):
    tokens = [token for i, page in enumerate(pages) for token in (*page, 3 + i)]
    page_ids = np.repeat(np.arange(len(pages)), [len(page) + 1 for page in pages])
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    starts = range(len(tokens))
    page_counts = [
        len({page_ids[j] for j in starts if tokens[j : j + 3] == tokens[i : i + 3]})
        for i in starts
    ]
    expected = [
        max(page_counts[max(0, position - 2) : position + 1]) for position in starts
    ]
    assert count_pages_per_token(np.array(tokens), page_ids, 3).tolist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP), max_size=40).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_arbitrary_markup_produces_whitespace_normalized_lines(html_pages):
    for text in filter(None, extract_main_texts(*html_pages, *html_pages)):
        assert all(line and line == " ".join(line.split()) for line in text.split("\n"))


def test_extracts_single_page_using_semantic_markup():
    page_html = """<title>Tab</title><script>a = "</p>"</script><body class="has-sidebar"><header>Site</header>
        <div class="cookie-notice">Cookies</div><ul><li><a href=/>Home</a></ul><form><main><article class="tag-ads">
        <header><h1>Fish &amp; chips</h1></header><p>One\n <b>bo</b>ld&nbsp;word<span class=ad>Buy</span><br>Two
        <p hidden>Secret<p>See <a href=/>this</a><!-- note --><footer>Tags</footer></article>
        <section id="userComments"><article>First!</article></section></main></form><aside>More</aside>"""
    assert extract_main_texts(page_html) == [
        "Fish & chips\nOne bold word\nTwo\nSee this"
    ]


def test_removes_boilerplate_from_articles_but_preserves_duplicate_pages():
    boilerplate = generate_text("plea", 10)
    bodies = [generate_text(seed, 40) for seed in range(6)]
    assert (
        extract_main_texts(
            *(
                f"<article><p>{body}<p class=x>{boilerplate}</article>"
                for body in bodies
            )
        )
        == bodies
    )
    assert (
        extract_main_texts(*[f"<article><p>{bodies[0]}<p>{boilerplate}</article>"] * 6)
        == [f"{bodies[0]}\n{boilerplate}"] * 6
    )
    assert extract_main_texts(*[f"<p>{bodies[0]}"] * 2) == [bodies[0]] * 2


def test_keeps_unique_span_when_page_has_no_block_elements():
    bodies = [generate_text(seed, 30) for seed in range(4)]
    assert (
        extract_main_texts(
            *(
                f"{generate_text('head', 12)} {body} {generate_text('foot', 12)}"
                for body in bodies
            )
        )
        == bodies
    )


@side_by_side
def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page_html in read_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)


@side_by_side
@pytest.mark.parametrize("part_pages", [30, 256])
def test_removes_unmarked_boilerplate_regardless_of_host_partitioning(
    spark, part_pages
):
    site_pages = [("large", n) for n in range(200)] + [("small", n) for n in range(8)]
    rows = [
        (page_id, f"http://{site}.test/{n}", *make_non_semantic_page(site, n))
        for page_id, (site, n) in enumerate(site_pages)
    ]
    result_df = extract_main_text(
        create_pages_df(spark, [row[:3] for row in rows]), part_pages=part_pages
    )
    assert_same_rows(
        result_df, [(page_id, url, article) for page_id, url, _, article in rows]
    )


@side_by_side
@pytest.mark.parametrize("n_common", [20, 3000])
def test_removes_rare_template_regardless_of_host_size(spark, n_common):
    # Synthetic pages: four use a shop template and the rest share a different layout.
    shop_templates = [
        f"<div class=offer>{generate_text('offer', 12)}</div><div class=item>"
        for _ in range(4)
    ]
    common_templates = [
        f"<div class=top>{generate_text('top', 12)}</div><div class=story>"
        for _ in range(n_common)
    ]
    rows = [
        (n, f"http://one.test/{n}", template, generate_text(n, 20))
        for n, template in enumerate(shop_templates + common_templates)
    ]
    result_df = extract_main_text(
        create_pages_df(
            spark, [(n, url, template + body) for n, url, template, body in rows]
        )
    )
    assert_same_rows(result_df, [(n, url, body) for n, url, _, body in rows])


@side_by_side
@pytest.mark.parametrize("part_pages", [2, 16, 256])
def test_removes_rare_notice_without_css_class_regardless_of_host_partitioning(
    spark, part_pages
):
    # Synthetic pages: five per host contain the notice, just enough to override the <article> markup.
    notices = [f"<div>{generate_text('notice', 12)}</div>"] * 5 + [""] * 115
    bodies = [generate_text(n, 40) for n in range(120)]
    rows = [
        (n, f"http://{tag}.test/{n}", f"<{tag}><p>{body}</p>{notices[n]}</{tag}>", body)
        for tag in ("section", "article")
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(
        create_pages_df(spark, [row[:3] for row in rows]), part_pages=part_pages
    )
    assert_same_rows(result_df, [(n, url, body) for n, url, _, body in rows])


@side_by_side
def test_removes_notice_from_pages_too_large_for_one_partition(spark):
    # Synthetic pages, each with a single word long enough to fill a host partition.
    bodies = [f"{generate_text(n, 20)} {str(n) * (13 << 20)}" for n in range(2)]
    rows = [
        (n, f"http://one.test/{n}", f"<p>{body}<div>{generate_text('notice', 12)}")
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(create_pages_df(spark, rows)).selectExpr(
        "page_id", "length(text)"
    )
    assert_same_rows(result_df, list(enumerate(map(len, bodies))))


@side_by_side
def test_partitioned_hosts_match_single_suffix_array_per_host(as_if_large):
    # Synthetic pages built from lines shared across hosts; some are empty or below the minimum repeat length.
    rng, rows, expected = random.Random(1), [], []
    lines = [generate_text(n, rng.choice([1, 4, 5, 9, 20])) for n in range(30)]
    tags = ["<p>", "<p>", "<li>", "<h1>", "<article>", "</article>"]
    for host in range(8):
        sizes = [rng.randrange(host + 1) for _ in range(50)]
        html_pages = [
            "".join(rng.choice(tags) + rng.choice(lines) for _ in range(size))
            for size in sizes
        ]
        rows += [
            (n, f"http://{host}.test/", page_html)
            for n, page_html in enumerate(html_pages)
        ]
        expected += [
            (n, f"http://{host}.test/", text)
            for n, text in enumerate(extract_main_texts(*html_pages))
        ]
    assert_same_rows(
        extract_main_text(create_pages_df(as_if_large, rows), part_pages=3), expected
    )


def test_repeat_detection_does_not_shuffle_text_of_large_host(as_if_large, capsys):
    bodies = [generate_text(n, 1000) for n in range(100)]
    pages_df = create_pages_df(
        as_if_large,
        [(n, "http://one.test/", f"<p>{body}") for n, body in enumerate(bodies)],
    )
    _, shuffle_bytes = measure_shuffles(
        extract_main_text(pages_df, part_pages=50), capsys
    )
    assert 0 < shuffle_bytes < sum(map(len, bodies)) / 20


def test_short_hash_collisions_do_not_affect_output(spark, monkeypatch):
    monkeypatch.setattr(host_repeats, "_SHORT_HASHES_PER_BYTE", 0.05)
    monkeypatch.setattr(host_repeats, "_BUCKET_BYTES", 5000)
    rows = [
        (n, f"http://one.test/{n}", *make_non_semantic_page("one", n))
        for n in range(60)
    ]
    result_df = extract_main_text(
        create_pages_df(spark, [row[:3] for row in rows]), part_pages=7
    )
    assert_same_rows(
        result_df, [(page_id, url, article) for page_id, url, _, article in rows]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_packed_numbers_round_trip(arrays):
    packed = [
        host_repeats.pack_numbers(np.array(numbers, np.uint64)) for numbers in arrays
    ]
    assert host_repeats.unpack_numbers(*packed).tolist() == [
        number for numbers in arrays for number in numbers
    ]


@side_by_side
def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text("long", 200_000)
    text = generate_text("text", 20)
    cases = [
        (1, None, None, ""),
        (2, "no host", "", ""),
        (None, "http://a/", "<p> </p>", ""),
    ]
    cases += [(3, "http://b/", f"<p>{text}", text)] * 2 + [
        (4, "http://c/", "<div>" * 20_000 + long_text, long_text)
    ]
    result_df = extract_main_text(create_pages_df(spark, [case[:3] for case in cases]))
    assert_same_rows(
        result_df, [(page_id, url, expected) for page_id, url, _, expected in cases]
    )
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
