"""Tests for main-text extraction. All pages are synthetic; some are deliberately malformed."""

import html
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from flightlens.llm import queries
from flightlens.llm.html_templates import infer_templates, extract_main_text
from flightlens.llm.html_tokens import tokenize
from tests.building import read_input, settings, values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    PAGE_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
    make_df_with_extra_columns,
)


def make_site_pages(spark, pages: list[str], url: str | None = "https://site.example/"):
    return make_df_with_extra_columns(
        spark, PAGE_SCHEMA, ((n, url, page) for n, page in enumerate(pages))
    )


def make_unmarked_page(
    blocks: list[str], teaser: str, include_offer: bool = False
) -> str:
    """Build a page with no semantic markup to identify the article."""
    body = "".join(f"<p>{block}" for block in blocks)
    offer_html = "<ul><li>Subscribe today</ul>" if include_offer else ""
    return (
        f"<div>The Daily Example. {'We hold all rights. ' * 40}</div>"
        f"<div><div>{body}<h4>Tell a friend</h4>{offer_html}</div><div>{teaser}</div></div>"
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <b>b</b>c\n d<br>e &amp;lt; &#x41;&nbsp;f", ["a bc d", "e &lt; A f"]),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><p title="a>b">z',
            ["z"],
        ),
        (
            "1 < 2 <svg/>and<svg><text>no</text></svg></div></p> more<p",
            ["1 < 2 and", "more"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + "; &#0000000000065;", ["� A"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(6),
)
def test_tokenize_extracts_text_blocks(page, blocks):
    assert [token.text for token in tokenize(page) if not token.tag] == blocks


def test_template_locates_article_without_semantic_markup(spark):
    rng = random.Random(0)
    articles = [[generate_text(rng, 30) for _ in range(1 + n % 4)] for n in range(12)]
    # Shorter than the adjacent teaser, so only the template from the other pages can locate it.
    articles[0] = ["Brief."]
    for article in articles[1:9]:
        article.append("A line that many articles quote.")
    pages = make_site_pages(
        spark,
        [
            make_unmarked_page(a, generate_text(rng, 8), n % 2)
            for n, a in enumerate(articles)
        ],
    )
    with settings(spark, NO_BROADCAST_CONF):
        templates = infer_templates(pages)
        result = extract_main_text(pages, templates)
        assert values(result, "text") == ["\n".join(article) for article in articles]
        assert_extra_columns_preserved(result)

    classes = {
        role: rest
        for role, *rest in values(templates, "role", "class_id", "parent_class")
    }
    (offer_role,) = (
        token.role
        for token in tokenize(make_unmarked_page([], "", True))
        if token.tag == "ul"
    )
    assert classes[offer_role][0] != classes[offer_role][1] == classes[0][0]
    fallback_texts = values(extract_main_text(pages, templates.limit(0)), "text")
    assert all(
        text != "\n".join(article) for text, article in zip(fallback_texts, articles)
    )


def test_inconsistently_ordered_tokens_do_not_form_a_class(spark):
    wind, rain = "<h2>Wind</h2>", "<h3>Rain</h3>"
    pages = [wind + rain, rain + wind, wind + rain, "", ""]
    pages = [f"{page}<p>text {n}" for n, page in enumerate(pages)]
    assert (
        values(extract_main_text(make_site_pages(spark, pages)), "text")[0]
        == "Wind\nRain\ntext 0"
    )


def test_removes_boilerplate_across_host_sizes_and_layout_counts(spark):
    def make_page(layout: int, number: int) -> str:
        return f"<article class={'abcdef'[layout]}><p>Own {layout} {number}<p>Same</article>"

    sizes = [(1, 3), (1, 4), (1, 5), (5, 20), (6, 20)]
    page_specs = [
        (size, *indices) for size in sizes for indices in product(*map(range, size))
    ]
    rows = [
        (n, f"http://h{size[0]}-{size[1]}/", make_page(*indices))
        for n, (size, *indices) in enumerate(page_specs)
    ]
    pages = make_df_with_extra_columns(spark, PAGE_SCHEMA, rows).withColumn(
        "text", lit("replaced")
    )
    assert values(extract_main_text(pages), "text") == [
        f"Own {a} {b}" for _, a, b in page_specs
    ]


def test_extracts_full_article_with_or_without_template(spark):
    layouts = [
        "<main><section><h2>{0}</h2><p>{1}</section><section><h2>{2}</h2><p>{3}</section></main>",
        "<div><div><h2>{0}</h2><p>{1}</div><div><h2>{2}</h2><p>{3}</div></div><div>{2} {0}</div>",
        '<article class="post category-social"><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>',
        '<div class="content with-sidebar"><article><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article></div>',
        '<article><h2 id="market-share">{0}</h2><p>{1}<h2 id=cookies>{2}</h2>'
        '<section id="related-work"><p>{3}</section></article>',
        '<article><h1>{0}</h1><p>{1}<ins class="ad">Buy <ins>it</ins> now</ins><p><span '
        'class="cookie-notice">We use cookies</span>{2}'
        "<div class=ad-slot>{0}</div><p>{3}</article>",
    ]
    rng, rows, expected = random.Random(0), [], []
    for (host_id, layout), has_host in product(
        enumerate(layouts), [False, *[True] * 10]
    ):
        blocks = [generate_text(rng, n_words) for n_words in (4, 200, 3, 6)]
        rows.append(
            (
                len(rows),
                f"http://h{host_id}/" if has_host else None,
                layout.format(*blocks),
            )
        )
        expected.append("\n".join(blocks))
    assert (
        values(
            extract_main_text(make_df_with_extra_columns(spark, PAGE_SCHEMA, rows)),
            "text",
        )
        == expected
    )


def test_equivalence_classes_match_reference_implementation(spark):
    rng = random.Random(2)
    parts = [
        "<ul><li>Home<li>News</ul>",
        "<div class=a><h3>Offer</h3></div>",
        "<p>Often</p>",
    ]
    parts += [
        "<h4>Up</h4><h5>Down</h5>",
        "<h5>Down</h5><h4>Up</h4>",
        "<p>Copy</p><pre>Code</pre>",
    ]
    pages = [
        "<h2>Site</h2>" + "".join(rng.choices(parts, k=4)) + f"<p>{n}"
        for n in range(30)
    ]
    tokenized = [tokenize(page) for page in pages]
    roles = [[token.role for token in tokens] for tokens in tokenized]
    parents = {t.role: tokens[t.parent].role for tokens in tokenized for t in tokens}
    text_roles = {
        token.role for tokens in tokenized for token in tokens if not token.tag
    }
    roles_by_vector = defaultdict(set)
    for role in parents:
        roles_by_vector[tuple(page.count(role) for page in roles)].add(role)

    def has_ancestor_in(role: int, members: set) -> bool:
        return bool(role) and (
            parents[role] in members or has_ancestor_in(parents[role], members)
        )

    expected = []
    for vector, members in roles_by_vector.items():
        orders = {
            tuple(dict.fromkeys(r for r in page if r in members)) for page in roles
        } - {()}
        if sum(map(bool, vector)) >= 3 and members - text_roles and len(orders) == 1:
            keep_text_roles = all(
                has_ancestor_in(text_role, members)
                for text_role in members & text_roles
            )
            expected.append(
                sorted(members if keep_text_roles else members - text_roles)
            )
    tokens = infer_templates(make_site_pages(spark, pages)).filter("role >= 0")
    classes = tokens.groupBy("class_id").agg(
        sort_array(collect_list("role")).alias("roles")
    )
    assert len(expected) == 6 and sorted(values(classes, "roles")) == sorted(expected)


def test_keeps_article_when_all_host_pages_duplicate_it(spark):
    pages = [
        f"<nav>menu {n}</nav><article><h1>Title</h1><p>Body</article>" for n in range(4)
    ]
    assert (
        values(extract_main_text(make_site_pages(spark, pages * 2)), "text")
        == ["Title\nBody"] * 8
    )


def test_duplicated_article_with_distinct_markup_is_not_boilerplate(spark):
    bodies = ["<p>Copied<blockquote>Quote</blockquote>"] * 4 + [
        f"<p>Own {n}" for n in range(4)
    ]
    pages = [
        f"<nav>menu {n}</nav><article>{body}</article>" for n, body in enumerate(bodies)
    ]
    assert values(extract_main_text(make_site_pages(spark, pages)), "text")[3:5] == [
        "Copied\nQuote",
        "Own 0",
    ]


def test_pages_without_template(spark):
    body = "Some words of the story. " * 10
    story = f"Title\n{body.strip()}"
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>End</footer>": "",
        "plain text": "plain text",
        f"<p>{'word ' * 300_000}": ("word " * 300_000).strip(),
        f"""<header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
            <article><header><h1>Title</h1></header><div class=ad>Buy</div><div><p>{body}</div>
            <section id="comments"><p>{body * 3}</section></article><aside>More</aside>
            <form>Search</form>""": story,
        f"""<form><div class="has-sidebar"><div><a href="/">Home</a></div>
            <div><h1>Title</h1><div>{body}</div></div></div></form>""": story,
    }
    pages = make_site_pages(spark, list(cases), url=None)
    assert values(extract_main_text(pages), "text") == list(cases.values())
    duplicate_pages = make_df_with_extra_columns(
        spark, PAGE_SCHEMA, [(None, "http://h/", "<p>a")] * 2
    )
    assert values(extract_main_text(duplicate_pages), "text") == ["a", "a"]
    invalid_utf8_pages = duplicate_pages.selectExpr(
        "url", "string(X'3C703E61FF') AS html"
    )
    assert values(extract_main_text(invalid_utf8_pages), "text") == ["a�", "a�"]
    assert extract_main_text(pages.limit(0)).isEmpty()


def article_of(page: str) -> str:
    parts = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def test_query_returns_article_text(spark, small_dir):
    pages = read_input(small_dir, "pages").sort_by("page_id")["html"].to_pylist()
    expected = [(text, len(text)) for text in map(article_of, pages)]
    assert values(queries.page_texts(spark, small_dir), "text", "n_chars") == expected


def test_template_locates_dataset_articles_with_semantic_tags_removed(spark, small_dir):
    rows = read_input(small_dir, "pages").sort_by("page_id").to_pylist()
    pages_per_host = Counter(row["url"].split("/")[2] for row in rows)
    rows = [row for row in rows if pages_per_host[row["url"].split("/")[2]] >= 5]
    semantic_tags = re.compile('(?<=[</])(nav|article|footer|div class="ad")(?=>)')
    unmarked_rows = [
        (row["page_id"], row["url"], semantic_tags.sub("div", row["html"]))
        for row in rows
    ]
    texts = values(
        extract_main_text(
            make_df_with_extra_columns(spark, PAGE_SCHEMA, unmarked_rows)
        ),
        "text",
    )
    assert len(rows) > 100 and texts == [article_of(row["html"]) for row in rows]
