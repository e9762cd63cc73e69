"""Tests for main-text extraction. All sites, pages and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.alignment import longest_common_subsequence
from doorstep.llm.html_lines import extract_lines
from doorstep.llm.page_diff import extract_main_text, remove_boilerplate, hash_lines
from doorstep.session import configured
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    read_parquet_rows,
    create_partitioned_df,
    collect_sorted_tuples,
)
from tests.support import NO_COALESCE_CONF

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_page_text(page, neighbour=""):
    return remove_boilerplate(
        extract_lines(page), hash_lines(extract_lines(neighbour))
    ).text


def make_non_semantic_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    blocks = [
        f"Welcome to {section}",
        "Sign in",
        *paragraphs,
        f"More from {section}",
        "Small print",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs_lengths[i + 1][j + 1] = (
                lcs_lengths[i][j] + 1
                if a == b
                else max(lcs_lengths[i][j + 1], lcs_lengths[i + 1][j])
            )
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_lengths[-1][-1]
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a &amp;amp; &lt;b&gt;\n\t<B>c</B>d&nbsp; &#233;&#x1F600;<p>e<br>f",
            "a &amp; <b> cd é😀\ne\nf",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->1 < 2',
            "1 < 2",
        ),
        (
            '<p title="a > b" x=\'"\'>kept</p></div></b><script>never closed <p>no',
            "kept",
        ),
        (
            "<header>site</header><nav>n</nav><p>kept <button>like</button></p><form>f</form><aside>s</aside>",
            "kept",
        ),
        (
            '<div class="has-sidebar"><p class="ad">buy<p>read</p><div id=cookie-notice>ok</div></div>',
            "read",
        ),
        (
            "<ul><li><a href=/>Home</a> | <a href=/b>B</a><li>see <a href=/c>this</a></ul>",
            "see this",
        ),
        (
            "<p>outside<article><header><h1>T</h1><p>by X</header><p>body<footer>tags</footer></article>",
            "T\nbody",
        ),
        (
            '<article><p>body<section class="comments"><article><p>first!</article></section></article>',
            "body",
        ),
        (
            '<form><div>menu</div><main><p>body<p hidden>x<p style="display: none">y</main></form>',
            "body",
        ),
        (
            '<div class="layout-sidebar"><article class="post comments-open"><p>body</article></div>',
            "body",
        ),
        (
            '<div class="content-sidebar"><article><h1>T</h1><p>body</article><p class="sidebar">s</div>',
            "T\nbody",
        ),
        (
            '<form><div class="nav">n</div><div><h1>T</h1><p>body</div></form>',
            "T\nbody",
        ),
        ('<div class="masthead"><h1>Site</h1></div><footer><p>f</footer>', ""),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + '<a b="' * 20_001, "deep"),
        ("&#" + "9" * 5_000 + ";", "\ufffd"),
        (None, ""),
    ],
    ids=range(16),
)
def test_extracts_text_without_neighbour_page(page, text):
    assert extract_page_text(page) == text


def test_page_diff_removes_template_without_semantic_markup():
    page = make_non_semantic_page("news", "First story.", "Sign in")
    neighbour = make_non_semantic_page("news", "Second story.")
    assert extract_page_text(page, neighbour) == "First story.\nSign in"


def test_keeps_shared_paragraphs_and_removes_shared_widgets_in_article():
    page, neighbour = (
        f"<article><p>{unique_text}<p>As was said.</p><div>Print this</div></article>"
        for unique_text in "AB"
    )
    assert extract_page_text(page, neighbour) == "A\nAs was said."


@pytest.mark.parametrize("remark", ["Nice.", "A remark that goes on and on. " * 3])
def test_separates_unmarked_page_specific_boilerplate_from_main_content(remark):
    def make_page(topic):
        return (
            f'<div class="x1"><h1>On {topic}</h1></div><div class="l"><p>{"Terms apply. " * 50}</div>'
            f'<div class="t" id="part1"><p>What there is to know about {topic}, at some length.<ul><li>{topic}</ul></div>'
            f'<div class="t" id="part2"><p>More on {topic}.</div><div class="k">Buy {topic}</div>'
        )

    lines = extract_page_text(
        f'{make_page("owls")}<div class="u"><p>{remark}</div>', make_page("bats")
    ).split("\n")
    assert lines[:4] == [
        "On owls",
        "What there is to know about owls, at some length.",
        "owls",
        "More on owls.",
    ]
    # A reader comment longer than the article is indistinguishable from content, but must not replace the article.
    assert lines[4:] == [remark.strip()] * (len(remark) > 60)


@pytest.mark.parametrize(
    "ending",
    ["So owls hunt by ear as much as by eye, and need no light.", "That is all."],
)
def test_keeps_conclusion_of_article_split_across_sibling_containers(ending):
    body = " ".join(["Owls fly without a sound."] * 20)
    page = (
        f'<h1>Owls</h1><div class="lead"><p>How do they hunt?</div><div class="body"><p>{body}</div>'
        f'<div class="conclusion"><h2>In short</h2><p>{ending}</div>'
    )
    assert extract_page_text(page).split("\n") == [
        "Owls",
        "How do they hunt?",
        body,
        "In short",
        ending,
    ]


def test_keeps_passage_outside_main_content_and_removes_fragments_and_links():
    body = " ".join(["Owls fly without a sound."] * 20)
    verse = ["The owl sat in the oak", "and all night never spoke"]
    page = (
        f'<div class="body"><p>{body}</div><div class="k">Buy owls</div>'
        '<div class="m"><p>See <a href=/bats>all that there is to know about bats and how they hunt</a></div>'
        f'<div class="verse">{"<br>".join(verse)}</div>'
    )
    assert remove_boilerplate(extract_lines(page), []) == (
        "\n".join([body, *verse]),
        0,
        2,
    )


def test_duplicate_page_is_not_treated_as_template():
    assert (
        extract_page_text("<nav>menu</nav><div>the story</div>", "<div>the story</div>")
        == "the story"
    )


def test_pairs_pages_by_host_and_section_regardless_of_partitioning(spark, tiny_tasks):
    rows, expected = [], []
    for page_id in range(120):
        section = ["blog", "news", "shop"][page_id % 3]
        story = f"Story {page_id} of the day."
        rows.append(
            (
                page_id,
                f"https://Big.example/{section}/item?id={page_id}#top",
                make_non_semantic_page(section, story),
            )
        )
        expected.append((page_id, story))
    long_story = generate_text(1, 80_000).split("\n")
    edge_cases = [
        *(
            (
                1_000 + crawl_index,
                rows[0][1],
                make_non_semantic_page("blog", "Seen again."),
                "Seen again.",
            )
            for crawl_index in range(60)
        ),
        (*rows[1], expected[1][1]),
        (
            200,
            "http://big.example/news/long",
            make_non_semantic_page("news", *long_story),
            "\n".join(long_story),
        ),
        (
            201,
            "http://big.example.org/blog/alone",
            "<div>Sign in</div>alone",
            "Sign in\nalone",
        ),
        (202, None, "<p>shared<p>a", "shared\na"),
        (None, "no address", "<p>shared<p>b", "shared\nb"),
        (203, "http://empty.example/a", None, ""),
        (204, "http://empty.example/b", "", ""),
    ]
    with configured(spark, NO_COALESCE_CONF):
        actual = collect_sorted_tuples(
            extract_main_text(
                create_partitioned_df(
                    spark, rows + [row[:3] for row in edge_cases], PAGES_SCHEMA
                )
            ),
            "page_id",
            "text",
        )
    assert actual == sort_rows(expected + [(row[0], row[3]) for row in edge_cases])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            extract_main_text(create_partitioned_df(spark, [], PAGES_SCHEMA))
        )
        == []
    )


def test_extracts_articles_from_sample_pages_with_varying_boilerplate(spark, shop):
    expected = []
    for page_id, url, page in read_parquet_rows(
        shop, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    actual = collect_sorted_tuples(queries.page_main_texts(spark, shop))
    assert [row[:4] for row in actual] == sort_rows(expected)
    line_counts = {
        page_id: len(extract_lines(page))
        for page_id, page in read_parquet_rows(shop, "pages", "page_id", "html")
    }
    assert all(
        len(row[2].split("\n")) + row[-2] + row[-1] == line_counts[row[0]]
        for row in actual
    )
