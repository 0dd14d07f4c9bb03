"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from riskweave.llm.html_blocks import Zone, select_near_headline, read_blocks
from riskweave.llm.main_text import TemplateConfig, extract_main_text
from riskweave.llm.queries import page_main_texts
from riskweave.llm.suffixes import run_keys, shared_runs, suffix_array
from tests.llm.corpora import (
    to_multiset,
    physical_plan,
    random_text,
    sample_rows,
    table,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages, config=TemplateConfig()):
    pages_df = table(spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA)
    return [row.text for row in sorted(extract_main_text(pages_df, config).collect())]


def test_extracts_sample_articles_with_single_parse(spark, sample_dir):
    def build_expected_row(page_id, url, page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<br?>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page_id, url, text, len(text)

    pages = sample_rows(spark, sample_dir, "pages", "page_id", "url", "html")
    result = page_main_texts(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        build_expected_row(*page) for page in pages
    )
    plan = physical_plan(result)
    assert plan.count("MapInArrow _parse") == plan.count("FlatMapGroupsInArrow") == 1


@pytest.mark.parametrize("shard_bytes", [2**22, 5000])
def test_removes_template_without_semantic_markup_per_host(spark, shard_bytes):
    header = random_text(-1, 12)
    footer = random_text(-2, 3)
    quote = random_text(-3, 30)

    def build_page(n, body):
        footer_html = (
            f"<div><div>{footer}</div><div>{random_text(-4, 9)} {n}</div></div>"
        )
        return f"<body><div>{header}</div><div><p>{'<p>'.join(body)}</div>{footer_html}</body>"

    bodies = [
        [random_text(n, 40), random_text(n + 100, 2), *[quote] * (n < 15)]
        for n in range(10, 70)
    ]
    bodies += bodies[:1] * 5
    pages = [
        (f"http://a.test/{n}", build_page(n, body)) for n, body in enumerate(bodies)
    ]
    pages.append(("http://b.test/", f"<p>{header}"))
    expected = [*map("\n\n".join, bodies), header]
    assert (
        extract_texts(spark, pages, TemplateConfig(shard_bytes=shard_bytes)) == expected
    )


@pytest.mark.parametrize("shard_pages", [500, 150])
def test_removes_section_specific_templates_within_host(spark, shard_pages):
    def build_page(section, body):
        return f"<div>{random_text(-section, 12)}</div><p>{'<p>'.join(body)}<div>{random_text(section + 50, 9)}"

    bodies = [[random_text(n, 40), random_text(n + 1000, 30)] for n in range(100, 380)]
    bodies += [[random_text(500, 60), f"{random_text(501, 60)} {n}"] for n in range(20)]
    pages = [
        (f"http://a.test/{n}", build_page(n % 10, body))
        for n, body in enumerate(bodies)
    ]
    texts = extract_texts(spark, pages, TemplateConfig(shard_pages=shard_pages))
    assert texts[:280] == ["\n\n".join(body) for body in bodies[:280]]
    assert all(
        "\n\n".join(body) in text for body, text in zip(bodies[280:], texts[280:])
    )


def test_output_is_independent_of_shard_count(spark):
    bodies = [random_text(n, 60) for n in range(100, 188)]
    headers = [random_text(n // 10, 12) for n in range(88)]
    pages = [f"<div>{header}</div><p>{body}" for header, body in zip(headers, bodies)]
    expected = bodies[:80] + [f"{headers[-1]}\n\n{body}" for body in bodies[80:]]
    # Duplicate pages also have their section's template removed, but must not cause the last
    # eight pages to be detected as a section.
    page_indices = [*range(88), *[0, 87] * 6]
    rows = [("http://a.test/", pages[n]) for n in page_indices]
    for shard_pages in (100, 1):
        texts = extract_texts(spark, rows, TemplateConfig(shard_pages=shard_pages))
        assert texts == [expected[n] for n in page_indices]


def test_in_article_frequency_threshold_is_exact_across_shards(spark):
    notice = random_text(1, 10)
    bodies = [random_text(n, 30) for n in range(100, 150)]
    pages = [
        (f"http://{host}.test/", f"<article><p>{body}<p>{notice * (n < notice_count)}")
        for host, notice_count in (("enough", 40), ("short", 39))
        for n, body in enumerate(bodies)
    ]
    expected = [*bodies, *(f"{body}\n\n{notice}" for body in bodies[:39]), *bodies[39:]]
    assert extract_texts(spark, pages, TemplateConfig(shard_pages=2)) == expected


def test_removes_article_text_only_if_repeated_on_nearly_all_pages(spark):
    notice = random_text(-1, 10)
    quote = random_text(-2, 30)
    bodies = [[random_text(n, 30), *[quote] * (n % 2)] for n in range(10, 20)]
    pages = [
        ("http://a.test/", f"<article><p>{'<p>'.join(body)}<p>{notice}")
        for body in bodies
    ]
    pages += [
        ("http://copies.test/", f"<article>{quote}</article>{n}") for n in range(9)
    ]
    assert extract_texts(spark, pages) == [*map("\n\n".join, bodies), *[quote] * 9]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600;\n c<br>d<b>e</b>",
            ["a &amp; b é😀 c de"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- <p>y --><style>p{}</style>z",
            ["z"],
        ),
        ("<P CLASS=ad>x<p>y<ul><li id='nav-1'>m<li>n</ul>", ["y", "n"]),
        (
            "<header>h</header><article><header><h1>t</h1></header>b<footer>f",
            ["t", "b"],
        ),
        (
            "<div class='cookieNotice'>c</div><div class='has-sidebar reading'>r</div>",
            ["r"],
        ),
        ("<section id=comments><article>c</article></section><form>f</form>a", ["a"]),
        (
            "<p>a<span hidden>h</span> <i class=ad>x</i><i style='display: none'>y</i>b",
            ["a b"],
        ),
        (
            "<p><a href='a>b'>menu entry</a><p>1 < 2, see <a>this</a></div></x>",
            ["1 < 2, see this"],
        ),
        ("<form><main>m<aside>s</aside></main></form><![odd[ x ]]>", ["m"]),
        (
            "<div class=ad data-url=/a/>x</div><div class='ad'/>a<p><a href=/b/>menu</a>",
            ["a"],
        ),
        (
            "<h1><a href=/>site</a></h1><h1><a href=/7>t</a></h1><a name=top><p>a",
            ["t", "a"],
        ),
        (
            "<!-->a<!--->b<!-- x --!>c<noframes>x</noframes><datalist><option>y</datalist>",
            ["abc"],
        ),
        (
            "<h2 id=social-policy>s</h2><h2 id=comments>x</h2><h2 class=share>y</h2>",
            ["s"],
        ),
        (
            "<pre>a <span class=hljs-comment># b</span></pre><p class=comment>x",
            ["a # b"],
        ),
        pytest.param(
            "a&#" + "9" * 5000 + ";" + "<a b='" * 100_000, ["a\ufffd"], id="endless"
        ),
    ],
)
def test_parses_non_boilerplate_blocks(page, blocks):
    assert [
        block.text for block in read_blocks(page) if block.zone > Zone.FURNITURE
    ] == blocks


@pytest.mark.parametrize(
    ("page", "article"),
    [
        (
            "<div>x</div><div><h1>t</h1><p>aaaa<p>b</div><div><div><p>says</div></div>",
            "t aaaa b",
        ),
        (
            "<div><div><h1>t</h1><p>by</div><div class=b><p>aaaa</div></div><div>x",
            "t by aaaa",
        ),
        (
            "<div class=a><h1>t</h1><p>aaaa</div><div>x</div><div class=a><p>b</div>",
            "t aaaa b",
        ),
        (
            "<article><div><h1>t</h1><p>aaaa</div><ul><li>b</ul></article><article>x",
            "t aaaa b",
        ),
        (
            "<section><h1>t</h1><p>aaaa</section><section><h2>u</h2></section>",
            "t aaaa u",
        ),
        ("<div><p>aaaa</div><div>b</div>", "aaaa b"),
        ("<h1>t</h1>", "t"),
    ],
)
def test_excludes_unique_blocks_far_from_headline(page, article):
    blocks = read_blocks(page)
    selected_indices = select_near_headline(blocks, list(range(len(blocks))))
    assert " ".join(blocks[i].text for i in selected_indices) == article


def test_finds_article_inside_wrappers_and_beside_teasers(spark):
    article = "<h1>title</h1><p>what happened today"
    teaser = "<article><h1>x</h1><p>y</article>"
    pages = [
        f"<form><nav>n</nav><article>{article}</article><div class=ad>x</div></form>",
        f"<div class=content-sidebar-wrap><article>{article}</article><div>x</div></div>",
        f"<main><div>{article}</div><section><article><h3>x</h3><p>y</article></section></main>",
        f"<div>{article}</div><div><article>x</article><article>y</article></div>",
        f"<div>{article}</div><div class=sidebar>{teaser}</div>",
    ]
    pages_without_article = [f"<form>{article}</form>", f"<aside>{teaser}</aside>"]
    texts = extract_texts(
        spark, [(None, page) for page in pages + pages_without_article]
    )
    assert texts == ["title\n\nwhat happened today"] * len(pages) + ["", ""]


@pytest.mark.parametrize(
    "page", ["<p class={}>a", "<p id='x {}'>a", "<h1><a href=//{}/b>a"]
)
def test_parses_long_attribute_in_linear_time(page):
    start = time.process_time()
    assert [block.text for block in read_blocks(page.format("b" * 100_000))] == ["a"]
    assert time.process_time() - start < 5


def test_handles_edge_case_pages(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, "http://a.test/", "<div>" * 20_000 + long_text, long_text),
        *[(4, "http://a.test/", "<p>twice", "twice")] * 2,
        (None, None, f"<p>{random_text(2, 20)}<p>a", f"{random_text(2, 20)}\n\na"),
        (None, "no host", f"<p>{random_text(2, 20)}<p>b", f"{random_text(2, 20)}\n\nb"),
    ]
    result = extract_main_text(table(spark, [row[:3] for row in rows], PAGE_SCHEMA))
    assert to_multiset(result) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize("length", [1, 3, 8])
def test_suffix_array_and_shared_runs_match_brute_force(length):
    rng = random.Random(length)
    pages = [rng.choices(range(2), k=rng.randint(1, 40)) for _ in range(30)]
    tokens = sum(pages, [])
    suffix_order, _ = suffix_array(np.array(tokens), length)
    assert suffix_order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + length]
    )

    ngrams_per_page = (set(zip(*(page[i:] for i in range(length)))) for page in pages)
    expected = {
        run_keys(np.array(ngram, np.uint64), np.array([0]), length)[0]: n_pages
        for ngram, n_pages in Counter(
            ngram for ngrams in ngrams_per_page for ngram in ngrams
        ).items()
        if n_pages > 1
    }
    actual = shared_runs([np.array(page, np.uint64) for page in pages], length)
    assert dict(zip(*actual)) == expected
