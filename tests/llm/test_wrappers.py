import html
import random
import re
import tracemalloc
from functools import cache
from itertools import product

import pytest

from riskloom.llm import jobs
from riskloom.llm.dom import Node, build_child_lists, outline
from riskloom.llm.tree_matching import match_trees
from riskloom.llm.wrappers import extract_main_text
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    collect_sorted_records,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
MENU = "".join(
    f'<a href="/{word}">{word}</a> ' for word in ("Home", "News", "Sport", "About")
)

# Synthetic sites. The first two use semantic tags or class/id names, and the next four do not.
# The rest have a misleading class name or tag, or more comment text than article text.
SITE_TEMPLATES = {
    "tagged": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{varying}</aside></article><section id="comments">
        <article><p>{varying}</p></article></section></main><footer>{constant}</footer>""",
    "named": """<form><div class="page has-sidebar"><div class="topMenu">{menu}</div>
        <div class="post"><h1>{title}</h1><p class="ad-slot">{varying}</p>{body}</div>
        <div id="sidebar"><p>{varying}</p></div><form>{varying}<input></form></div></form>""",
    "obscure": """<div class="x1">{menu}</div>{banner}<div class="q"><p>{constant}</p></div>
        <div class="z"><h1>{title}</h1><div class="k">{rotating}</div>{body}</div>
        <div class="w"><div class="v"><p>{varying}</p></div></div>""",
    "plain": "<div>{constant}</div><div><h1>{title}</h1>{body}</div><div>Write to us.</div>",
    "flat": "{menu}<p>{constant}</p><h1>{title}</h1>{body}<hr><p>Write to us.</p>",
    "tabled": """<table><tr><td>{menu}<td class=a><h1>{title}</h1>{body}<td class=b>{rotating}
        <tr><td>{constant}</table>""",
    "shareable": '<h1>{title}</h1><div class="entry-content share-enabled">{body}</div>',
    "widget": '<article><h1>{title}</h1><div class="text-widget">{body}</div></article>',
    "wrapped": """<div class="content-sidebar-wrap"><h2>{title}</h2>{body}
        <div class="sidebar">{varying}</div></div>""",
    "headed": """<header><h1>The Site</h1></header>
        <div class=post><header><h1>{title}</h1></header>{body}</div>""",
    "subscribing": "<article><h1>{title}</h1>{body}<p>Subscribe to our letter.</p></article>",
    "discussed": """<div class=post><h1>{title}</h1>{body}</div><div class=comments>"""
    + "<p>{varying}</p><p>{varying} Yes.</p><p>{varying} No.</p><p>{varying} Why?</p>"
    * 2
    + "</div>",
}


def generate_site_pages(site: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Return a (URL, HTML, expected article text) tuple for each generated page."""
    pages = []
    for page_id in range(num_pages):
        blocks = [
            generate_text(1000 * page_id + i, 5 + 20 * bool(i))
            for i in range(2 + page_id % 4)
        ]
        markup = SITE_TEMPLATES[site].format(
            menu=MENU,
            title=blocks[0],
            body="".join(f"<p>{block}</p>" for block in blocks[1:]),
            constant=generate_text(-901, 60),
            rotating=generate_text(-902 - page_id % 3, 12),
            varying=generate_text(1000 * page_id + 99, 15),
            banner='<div class="y">Sale ends today</div>' * (page_id % 2),
        )
        pages.append(
            (f"https://{site}.example.com/{page_id}", markup, "\n\n".join(blocks))
        )
    return pages


def extract(spark, pages) -> list[str]:
    rows = [(page_id, url, markup) for page_id, (url, markup, *_) in enumerate(pages)]
    return [
        row["text"]
        for row in collect_sorted_records(
            extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
        )
    ]


def test_extracts_exact_article_text_from_every_page(spark, tables):
    expected = []
    for page_id, url, markup in tables.rows("FROM pages", "page_id").itertuples():
        blocks = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        expected.append(
            {"page_id": page_id, "url": url, "text": text, "n_chars": len(text)}
        )
    assert (
        collect_sorted_records(jobs.page_main_texts(spark, tables.folder), "page_id")
        == expected
    )


def test_learns_templates_per_host_when_most_pages_are_duplicates(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    pages = [page for site in SITE_TEMPLATES for page in generate_site_pages(site, 12)]
    pages += generate_site_pages("plain", 1) * 300
    assert extract(spark, pages) == [article for *_, article in pages]


def test_extraction_is_inaccurate_for_most_single_page_hosts(spark):
    pages = [generate_site_pages(site, 1)[0] for site in SITE_TEMPLATES]
    actual = extract(spark, pages)
    correct_sites = {
        site
        for site, page, text in zip(SITE_TEMPLATES, pages, actual)
        if text == page[2]
    }
    assert correct_sites == {"tagged", "named", "discussed"}


def test_near_duplicates_count_as_one_article(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Map each synthetic host to the article ID of each of its captures.
    hosts = {
        "twice": [*range(6)] * 2,
        "mostly": [0] * 25 + [*range(1, 6)],
        "swamped": [0] * 400 + [*range(1, 6)],
    }
    layouts = {
        "beside": "<div class=date>{date}</div><div class=body>{body}</div>",
        "nested": "<div class=date>{date}</div><article><div class=body>{body}</div></article>",
        "inside": "<div class=date>{date}</div><div class=body>{body}<p>{date}</div>",
    }
    pages = []
    for (host, article_ids), (name, layout) in product(hosts.items(), layouts.items()):
        for capture, article_id in enumerate(article_ids):
            blocks, date = [
                generate_text(10 * article_id + i, 25) for i in range(3)
            ], f"Day {capture}"
            body = "".join(f"<p>{block}</p>" for block in [*blocks, "Write to us."])
            advert = f"<div class=k>{generate_text(-902 - article_id % 3, 12)}</div>"
            markup = layout.format(date=date, body=body + advert)
            markup += f"<div class=q>{generate_text(-901, 200)}</div>"
            article = "\n\n".join(blocks + [date] * (name == "inside"))
            pages.append(
                (f"https://{host}-{name}.example.com/{capture}", markup, article)
            )
    for capture in range(4):
        markup = layouts["beside"].format(date=f"Day {capture}", body=generate_text(1))
        pages.append(
            (f"https://single.example.com/{capture}", markup, generate_text(1))
        )
    num_mismatches = sum(
        text != page[2] for text, page in zip(extract(spark, pages), pages, strict=True)
    )
    assert num_mismatches == 0


def test_single_page_host_removes_boilerplate_by_markup_only(spark):
    tagged, named, plain = (
        generate_site_pages(site, 1)[0] for site in ("tagged", "named", "plain")
    )
    actual = extract(spark, [tagged, named, plain, plain])
    assert actual[:2] == [tagged[2], named[2]]
    assert (
        actual[2]
        == actual[3]
        == f"{generate_text(-901, 60)}\n\n{plain[2]}\n\nWrite to us."
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>one<h4>head</h4>two", ["one", "head", "two"]),
        (
            "<p> a<b>b</b>\n c<br>d &lt;i&gt; &amp;amp; &#233;&nbsp;",
            ["ab c d <i> &amp; é"],
        ),
        (
            '<script>"</p>"</script><!-- <p>no --><p title="a > b">1 < 2<style>p{}',
            ["1 < 2"],
        ),
        (
            "<title>No</title><ul><li>one<li>two</ul><p hidden>no<div>yes",
            ["one", "two", "yes"],
        ),
        (
            '<p>See <a href="/x">this</a> too<p><a href="/y">Source</a>',
            ["See this too", "Source"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></span></div>d", ["a", "b", "c", "d"]),
    ],
)
def test_extracts_text_blocks_from_malformed_html(markup, blocks):
    assert [text for _, text in outline(markup)[1]] == blocks


def test_tree_matching_size_equals_recursive_reference():
    rng = random.Random(0)

    def generate_tree():
        return [
            Node(rng.randrange(n) if n else -1, rng.choice("ab") * bool(n), False)
            for n in range(14)
        ]

    for left, right in ((generate_tree(), generate_tree()) for _ in range(100)):
        left_children, right_children = build_child_lists(left), build_child_lists(
            right
        )

        @cache
        def max_matching_size(xs: tuple, ys: tuple) -> int:
            if not xs or not ys:
                return 0
            subtree_matches = max_matching_size(
                tuple(left_children[xs[0]]), tuple(right_children[ys[0]])
            )
            pair_score = (left[xs[0]].label == right[ys[0]].label) * (
                1 + subtree_matches
            )
            return max(
                pair_score + max_matching_size(xs[1:], ys[1:]),
                max_matching_size(xs[1:], ys),
                max_matching_size(xs, ys[1:]),
            )

        matches = match_trees(left, right)
        assert (
            len(set(matches.values())) == len(matches) == max_matching_size((0,), (0,))
        )
        assert all(
            matches[left[a].parent] == right[b].parent for a, b in matches.items() if a
        )


def test_tree_matching_memory_is_bounded_for_large_pages():
    pair = "<p class=q>Why?<p class=a>Because."
    left, right = (
        outline(page)[0] for page in (pair * 10_000, f"<ul>a</ul>{pair * 1500}<ol>b")
    )
    tracemalloc.start()
    matches = match_trees(left, right)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(left) == 20_001 and len(matches) == 3001 and peak_bytes < 10 << 20


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "not an address", "Bare text"),
        (4, "http://a.example.com", "<div>" * 20_000 + "Deep"),
        (5, "http://a.example.com", "<ul>" + "<li>x" * 20_000),
        (6, "http://a.example.com", f"<p>{long_text}"),
        (7, None, "<nav>Only a menu</nav><p"),
        *[(None, None, "<p>Twice")] * 2,
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "layout", "blocks"
    )
    actual = collect_sorted_records(extract_main_text(pages_df), "page_id")
    expected = [
        "",
        "",
        "Bare text",
        "Deep",
        "\n\n".join("x" * 20_000),
        long_text,
        "",
        "Twice",
        "Twice",
    ]
    assert [row["text"] for row in actual] == expected
    assert_conflicting_columns_preserved(actual)
    assert extract(spark, []) == []
