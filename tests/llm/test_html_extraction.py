"""Test main-text extraction on synthetic page layouts, with and without semantic markup."""

import html
import random
import re
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm import jobs
from slotwise.llm.html_extraction import extract_main_text, main_text
from slotwise.sources.tables import create_local_df
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, read_rows

LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header><div>{body}</div><footer>{short}</footer></article>
        <section>{comments}</section></main><aside><p>{long}</p></aside><footer><p>{long}""",
    "labelled": """<div id="header"><h1>{site}</h1></div><div class="cookie-notice"><p>{long}</div>
        <div class="wrap has-sidebar"><div class="post"><h1>{title}</h1><div class="entry">{body}
        <div class="adSlot">{long}</div></div></div><div id="comments">{comments}</div>
        <div class="sidebar"><h3>{site}</h3><p>{long}</p></div></div>""",
    "unlabelled": """<div class="a1">{menu}</div><div class="q">{short}</div><div class="w">
        <div class="x"><h1>{title}</h1>{body}<div class="k">{short}</div></div>
        <div class="y"><h3>{site}</h3>{comments}</div><div class="z">{teasers}</div></div>
        <div class="f"><p>{short}</p></div>""",
    "numbered classes": """<div class="c1"><p>{short}</p></div><div class="c2"><h1>{title}</h1>
        {body}</div><div class="c3"><p>{short}</p>{menu}</div><div class="c4">{comments}</div>""",
    "no classes": """<div>{menu}</div><div><p>{short}</p></div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div><p>{short}</p></div>""",
    "no headline": """<div>{menu}</div><div class="t"><h2>{title}</h2>{body}</div>
        <div class="u">{teasers}</div><div>{short}</div>""",
    "table": """<table><tr><td colspan=2>{site}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td colspan=2>{short}</table>""",
    "flat": """<div>{menu}</div><h1>{title}</h1>{body}<form><p>{long}</p></form>
        <div>{short}</div>""",
    "comments within": """<article><h1>{title}</h1>{body}<div>{remarks}</div></article>""",
    "inside a form": """<form><div>{menu}</div><div><h1>{title}</h1>{body}</div></form>""",
    "comments as articles": """<article><h1>{title}</h1>{body}<article><p>{short}</p></article>
        </article><article><p>{long}</p><p>{long}</p></article>""",
    "topics as classes": """<header><h1>{site}</h1></header><article class="post tag-social">
        <header><h2>{title}</h2></header><div class="with-ads">{body}</div></article>
        <div>{short}</div>""",
    "site name as a heading": """<div><h1> <a href="/">{site}</a></h1>{menu}</div>
        <div class="b"><h2>{title}</h2>{body}</div>""",
    "headline in a labelled header": """<div id="header">{site}{menu}</div><div class="post">
        <div class="entry-header"><h1>{title}</h1></div><div class="text">{body}</div></div>""",
    "titled comments": """<article><h1>{title}</h1>{body}
        <section><h3>2 Comments</h3><p>{long}</p><p>{long}</p></section></article>""",
    "sidebar within main": """<main><div class="b"><h1>{title}</h1>{body}</div>
        <div class="c">{comments}</div><div class="d"><p>{short}</p><p>{short}</p></div></main>""",
}


def generate_page(layout, paragraph_template, rng):
    def generate_line(min_words, max_words):
        return " ".join(generate_text(rng, rng.randint(min_words, max_words)).split())

    blocks = [
        (paragraph_template, generate_line(30, 90)) for _ in range(rng.randint(3, 8))
    ]
    templates = [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
        "<p><b>{}<br>",
    ]
    templates += [
        "<pre>{}</pre>",
        "<table><tr><td>{}</table>",
        "<div><pre>{}</pre></div>",
    ]
    for template in [*templates, paragraph_template]:
        blocks.insert(rng.randint(1, len(blocks) - 1), (template, generate_line(1, 9)))
    title = generate_line(3, 8)
    page = layout.format(
        title=title,
        body="".join(template.format(text) for template, text in blocks),
        site=generate_line(1, 3),
        short=generate_line(5, 15),
        long=generate_line(150, 200),
        menu="<ul>"
        + "".join(f'<li><a href="/">{generate_line(1, 2)}</a>' for _ in range(8))
        + "</ul>",
        teasers="".join(
            f'<p><a href="/">{generate_line(20, 40)}</a></p>' for _ in range(9)
        ),
        remarks="".join(
            f"<div><b>{generate_line(1, 2)}</b><p>{generate_line(3, 12)}</p></div>"
            for _ in range(9)
        ),
        comments="".join(
            f"<div><b>{generate_line(1, 2)}</b><p>{generate_line(5, 70)}</p></div>"
            for _ in range(9)
        ),
    )
    return page, "\n".join([title, *(text for _, text in blocks)])


@pytest.mark.parametrize(
    "paragraph",
    ["<p>{}</p>", '<div class="v">{}</div>', '<div class="v"><p>{}</p></div>'],
)
@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_without_boilerplate(name, paragraph):
    for seed in range(40):
        page, article = generate_page(LAYOUTS[name], paragraph, random.Random(seed))
        assert extract_main_text(page) == article


@pytest.mark.parametrize("home", ["main", "article", "div"])
@pytest.mark.parametrize(
    "section",
    [
        "<section><h2>{}</h2>{}</section>",
        '<section><h2>{}</h2><div class="t">{}</div></section>',
        '<h2>{}</h2><div class="t">{}</div><div class="ad">Buy now, and save.</div>',
    ],
)
def test_keeps_short_sections_alongside_long_sections(home, section):
    rng = random.Random(0)
    sections = [
        [" ".join(generate_text(rng, num_words).split()) for num_words in word_counts]
        for word_counts in ([3, 6], [2, 90, 80, 90, 70], [4, 8, 5], [3, 4])
    ]
    body = "".join(
        section.format(heading, "<p>" + "<p>".join(paragraphs))
        for heading, *paragraphs in sections
    )
    page = (
        f"<{home}><h1>Title</h1>{body}</{home}><div><p>All rights reserved.</p></div>"
    )
    assert extract_main_text(page).split("\n") == [
        "Title",
        *chain.from_iterable(sections),
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&#x21; &eacute;&nbsp;\n\t &#128512; &bogus;</p>",
            "a &lt; b! é 😀 &bogus;",
        ),
        (
            "<P>un<I>broken</I> <a href=x>link</a>, 1 < 2<BR/>next",
            "unbroken link, 1 < 2\nnext",
        ),
        (
            '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<title>no</title><p>yes<span hidden>no</span><svg><text>no</text></svg>.",
            "yes.",
        ),
        ('<p>yes<button>no</p><p style="display: none">no</p><p>again', "yes\nagain"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            '<article><h1>A</h1><h2 id="social-life">B</h2><p>c.</p></article>',
            "A\nB\nc.",
        ),
        (
            "</div></p><p>stray</b> ends</table></p><!-- never closed <p>no",
            "stray ends",
        ),
        ("<nav><p>Only furniture, however long.</p></nav><script>never closed", ""),
        (f"<p>&#{'9' * 5000};", "�"),
        (
            "<div><h2>Comments</h2><p>They start with #.</p></div>",
            "Comments\nThey start with #.",
        ),
        (
            '<div><h1><a href="/2020/title">Title</a></h1><p>Text.</p></div>',
            "Title\nText.",
        ),
    ],
    ids=range(12),
)
def test_extracts_expected_text_from_edge_case_markup(page, text):
    assert extract_main_text(page) == text


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> </h1> <article> </article> <main> <nav> <form> <td> <li>"
            ' <a/href> </a> <svg> < > " = & text, <!-- --> <script> </script>'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    lines = [f"Sentence {i}, of very many." for i in range(30_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("plain\ntext", "plain text"),
        ("plain\ntext", "plain text"),
        ("<div>" * 30_000 + "deep" + "</span>" * 30_000, "deep"),
        ("<p>" + "<p>".join(lines), "\n".join(lines)),
    ]
    pages = create_local_df(spark, cases, "html string, text string")
    assert_rows_equal(pages.select(main_text("html")), [(text,) for _, text in cases])


def test_job_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for page in read_rows(sample_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, sample_tables), expected)
