"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from ledgerflow.llm.cleaning.html_lines import FURNITURE, extract_page_lines
from ledgerflow.llm.cleaning.line_alignment import find_lcs_indices
from ledgerflow.llm.cleaning.page_differencing import extract_main_text
from tests.helpers import assert_rows_equal, frame, settings
from tests.llm.corpora import generate_text, with_conflicting_columns


def make_pages_df(spark, rows):
    return frame(spark, "page_id long, url string, html string", rows).repartition(3)


def make_article(seed):
    return [
        generate_text((seed, "title"), 5),
        generate_text((seed, 1), 40),
        generate_text((seed, 2), 40),
    ]


def make_plain_page(section, blocks):
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    lines = [
        "Home",
        f"All about {section}",
        blocks[0],
        "Share this",
        *blocks[1:],
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def texts_by_page_id(extracted_df):
    return dict(extracted_df.select("page_id", "text").collect())


@pytest.mark.parametrize("partitions", [1, 9])
def test_removes_section_templates_regardless_of_partitioning(spark, partitions):
    sections = ["cats", "dogs", "fish"]
    rows = [
        (
            n,
            f"https://www.Pets.example/{sections[n % 3]}/{n}",
            make_plain_page(sections[n % 3], make_article(n)),
        )
        for n in range(120)
    ]
    rows += [
        (n, f"http://{n // 2}.example/{n}", make_plain_page("", make_article(n)))
        for n in range(200, 280)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        extracted_df = extract_main_text(make_pages_df(spark, rows), use_markup=False)
        assert texts_by_page_id(extracted_df) == {
            n: "\n\n".join(make_article(n)) for n, _, _ in rows
        }


def test_removes_article_widgets_but_keeps_paragraphs_not_on_every_page(spark):
    def make_paragraphs(page_id):
        return make_article(page_id) + ["A saying that most articles quote."] * (
            page_id % 7 > 0
        )

    def make_page(page_id):
        body = "<p>".join(make_paragraphs(page_id))
        return f"<article><div>Share this</div><p>{body}</article>Advert {page_id}"

    extracted_df = extract_main_text(
        make_pages_df(
            spark, [(n, f"//a.example/{n}", make_page(n)) for n in range(10, 40)]
        )
    )
    assert texts_by_page_id(extracted_df) == {
        n: "\n\n".join(make_paragraphs(n)) for n in range(10, 40)
    }


def test_removes_paragraph_repeated_in_every_article(spark):
    rows = [
        (n, f"//a.example/{n}", f"<article><p>{generate_text(n, 30)}<p>Subscribe!")
        for n in range(9)
    ]
    assert texts_by_page_id(extract_main_text(make_pages_df(spark, rows)))[
        4
    ] == generate_text(4, 30)


def test_handles_edge_case_rows_and_duplicate_articles(spark):
    html = make_plain_page("", make_article(0))
    text = "\n\n".join(make_article(0))
    long_article = [generate_text(n, 8) for n in range(20_000)]
    rows = [
        *[(1, "http://a.example/x", html, text)] * 2,
        (2, "http://a.example/x-print", html, text),
        (
            None,
            "http://a.example/y",
            make_plain_page("", long_article),
            "\n\n".join(long_article),
        ),
        (3, "http://a.example/z", None, ""),
        (4, None, "<p>same<p>one", "same\n\none"),
        (5, None, "<p>same<p>two", "same\n\ntwo"),
        (6, "not a URL\n" * 999, "", ""),
        (7, "http://alone.example", "😀", "😀"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows))
    )
    assert_rows_equal(
        extracted_df, [(n, url, text, len(text)) for n, url, _, text in rows]
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c -->x",
            ["x"],
        ),
        ("<p> a\n<b>b</b>c<br>d &amp;amp; &#233;&#x41; <p>e", ["a bc d &amp; éA", "e"]),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>a long story<aside>s</aside>",
            ["a long story"],
        ),
        (
            "<div id=cookieNotice>c</div><div class='x ad-slot'>a</div><p class=lead>x",
            ["x"],
        ),
        (
            "<ul><li class=menu>m<li>x</ul><form><label>l</label></form><p hidden>h<p>y",
            ["x", "y"],
        ),
        (
            "<p>out<article><header><h1>h</h1></header>x<article>reply</article></article>",
            ["h", "x"],
        ),
        (
            "<h1>h</h1><article>x</article><div id=comments><article>c</article></div>",
            ["h", "x"],
        ),
        (
            "<div class=has-sidebar><p><a href=/>Home</a> | <a>Up</a><p>see <a>this</a>",
            ["see this"],
        ),
        (
            "<form><h1>h</h1><p>the whole page is a form</form>",
            ["h", "the whole page is a form"],
        ),
        ("<p>out<main><table><tr><td>a<td>b</table></main>", ["a", "b"]),
        (
            "<![odd]>a < b &#" + "9" * 5000 + ";</div></p><a href='cut off",
            ["a < b \ufffd"],
        ),
        (
            "<p>Comments<p>are what this is about<h3>2 Comments</h3><p>Nice",
            ["Comments", "are what this is about"],
        ),
        ("<b><article><p>one</b><p>two</article>out", ["one", "two"]),
        (
            "<article><h2 id=related-work>h</h2><p>x<div id=related>r</div></article>",
            ["h", "x"],
        ),
        (
            "<div class=post-header>a headline</div><article>ad</article>",
            ["a headline", "ad"],
        ),
        ("<article>teaser</article><article><h1>h</h1></article>", ["h"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(17),
)
def test_extracts_content_lines_from_markup(html, expected):
    assert [
        line for line, role in zip(*extract_page_lines(html)) if role != FURNITURE
    ] == expected


HTML_FRAGMENTS = "< > </ <! <![ <? <!-- --> & &# ; = ' p li div nav article script h1 a hidden /".split()


@search_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "<p>", "</p>", "<article>"])).map(
        "".join
    )
)
def test_arbitrary_markup_yields_nonempty_normalized_lines(html):
    lines, roles = extract_page_lines(html)
    assert len(lines) == len(roles)
    assert all(line and line == " ".join(line.split()) for line in lines)


@search_settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_longest_common_subsequence(lines, other_lines):
    lcs_row = [0] * (len(other_lines) + 1)
    for line in lines:
        prev_row, lcs_row = lcs_row, [0]
        for i, other in enumerate(other_lines):
            lcs_row.append(
                prev_row[i] + 1 if line == other else max(lcs_row[-1], prev_row[i + 1])
            )

    indices = find_lcs_indices(lines, other_lines)
    remaining = iter(other_lines)
    assert indices == sorted(set(indices)) and len(indices) == lcs_row[-1]
    assert all(lines[index] in remaining for index in indices)
