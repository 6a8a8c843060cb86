"""Tests for main text extraction. All sites and pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stallwise.llm.extraction.alignment import longest_common_subsequence
from stallwise.llm.extraction.differencing import extract_main_text
from stallwise.llm.extraction.lines import extract_lines
from stallwise.llm.queries import page_texts
from stallwise.llm.tables import PAGES
from stallwise.sources.small_tables import small_table
from tests.llm.support import collect_by_id, random_text


def pages(spark, rows):
    return small_table(spark, rows, PAGES.schema)


def make_non_semantic_page(template, content):
    return f"<div>{template} home</div><div>Log in</div><p>{content}</p><div>Bye, {template}</div>"


@given(st.text("abc", max_size=14), st.text("abcd", max_size=14))
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = max(
                lengths[i][j + 1], lengths[i + 1][j], lengths[i][j] + (a == b)
            )
    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1][-1]
    assert all(left[index] in remaining for index in indices)


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("<p>a &amp;amp;\n\t b&#233;<b>c</b>d<br>e<p>f", ["a &amp; bécd", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form>", ["a"]),
        ('<p class="ad-slot"><b>x<p class="read-more">a<li hidden>x<li>b', ["a", "b"]),
        (
            '<body class="sidebar"><div class="has-sidebar">a<div id="cookie_notice">x',
            ["a"],
        ),
        (
            "x<main>y<article><header><h1>a</h1></header>b<footer>z</footer></article>",
            ["a", "b"],
        ),
        ('<article>a</article><div class="comments"><article>x</article></div>', ["a"]),
        ("<form><main>a</main></form><article> </article>", ["a"]),
        (f"a&#{'9' * 5000};", ["a\ufffd"]),
        (
            "<P title='1>2' CLASS=x>a<svg/>b<DIV Class = ad>c</DIV><SCRIPT>d</Script >",
            ["a", "b"],
        ),
        ("</div>a < b<![odd x]></span> c", ["a < b c"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_content_lines_from_markup(markup, expected):
    assert [line.text for line in extract_lines(markup)] == expected


@given(
    st.lists(
        st.sampled_from(
            [*"<>/![]-&#;x= \"'", "p", "nav", "script", "CDATA", "9" * 5000]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        line.text == " ".join(line.text.split())
        for line in extract_lines("".join(fragments))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<a ", '<a x="', "<!--", "<script></script ", "<?"]
)
def test_parses_repeated_unclosed_tags_in_linear_time(opening):
    assert [line.text for line in extract_lines("<p>a</p>" + opening * 100_000)] == [
        "a"
    ]


def test_removes_non_semantic_boilerplate_across_partition_boundaries(
    spark, many_partitions
):
    rows = []
    for page_id in range(90):
        host = "small" if page_id % 9 == 0 else "big"
        section = ("news", "shop")[page_id % 2]
        url = f"https://{host}.example.org/{section}/{page_id}?ref=x"
        rows.append(
            (
                page_id,
                url,
                make_non_semantic_page(host + section, random_text(9, page_id)),
            )
        )
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert [actual[n].text for n in sorted(actual)] == [
        random_text(9, n) for n in range(90)
    ]
    assert all(row.n_deleted_lines == 3 for row in actual.values())


def test_preserves_shared_article_paragraphs_and_duplicate_page_text(spark):
    articles = [random_text(30, seed) for seed in range(3)]
    template = "<article><p>{}</p><p>A shared quote.</p><div>Print this</div></article>"
    rows = [
        (n, f"http://a.example.org/{n}", template.format(articles[n])) for n in (0, 1)
    ]
    rows += [(n, f"http://b.example.org/{n}", f"<p>{articles[2]}</p>") for n in (2, 3)]
    actual = collect_by_id(extract_main_text(pages(spark, rows), "\n"), "page_id")
    expected = [f"{article}\nA shared quote." for article in articles[:2]] + [
        articles[2]
    ] * 2
    assert [actual[n].text for n in range(4)] == expected


def make_page_with_long_template(*paragraphs):
    menu = "".join(f"<li>{random_text(4, 900 + item)}</li>" for item in range(30))
    content = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<ul>{menu}</ul>{content}<table><tr><td>{random_text(40, 999)}</td></tr></table>"


def collect_extracted_texts(spark, rows):
    extracted = extract_main_text(pages(spark, rows)).collect()
    return [row.text for row in sorted(extracted, key=lambda row: row.page_id)]


@pytest.mark.parametrize(
    "sizes", [(1000, 1), (1, 1000), (1, 3, 1), (300, 400, 300)], ids=str
)
def test_removes_boilerplate_from_all_consecutive_duplicates(
    spark, many_partitions, sizes
):
    article_ids = [
        article_id for article_id, size in enumerate(sizes) for _ in range(size)
    ]
    url = "http://a.example.org/{}?utm_id={}"
    rows = [
        (
            page_id,
            url.format(article_id, page_id),
            make_non_semantic_page("a", random_text(30, article_id)),
        )
        for page_id, article_id in enumerate(article_ids)
    ]
    assert collect_extracted_texts(spark, rows) == [
        random_text(30, article_id) for article_id in article_ids
    ]


def test_removes_boilerplate_longer_than_content(spark):
    articles = [random_text(12, seed) for seed in range(20)]
    rows = [
        (
            page_id,
            f"http://a.example.org/{page_id}",
            make_page_with_long_template(article),
        )
        for page_id, article in enumerate(articles)
    ]
    assert collect_extracted_texts(spark, rows) == articles


def test_preserves_content_of_near_duplicate_pages(spark, many_partitions):
    start, end, update, unrelated = (random_text(30, seed) for seed in range(4))
    articles = [[start, f"{end} edit{n}", f"Seen {n} times"] for n in range(20)]
    articles += [[start, end, update], [unrelated]]
    rows = [
        (
            page_id,
            f"http://a.example.org/{page_id:02}",
            make_page_with_long_template(*article),
        )
        for page_id, article in enumerate(articles)
    ]
    assert collect_extracted_texts(spark, rows) == [
        " ".join(article) for article in articles
    ]


def test_boilerplate_detection_skips_empty_pages(spark):
    articles = [random_text(12, page_id) * (page_id % 2) for page_id in range(9)]
    rows = [
        (
            page_id,
            f"http://a.example.org/{page_id}",
            article and make_non_semantic_page("a", article),
        )
        for page_id, article in enumerate(articles)
    ]
    assert collect_extracted_texts(spark, rows) == articles


def test_handles_edge_case_pages(spark):
    long_html = "".join(f"<p>line {i}</p><div>more</div>" for i in range(3000))
    rows = [
        (1, None, "<p>a</p>"),
        (2, "no url", "<p>a</p>"),
        (3, "http://a.example.org", None),
        (4, "http://A.example.org:8080/", ""),
        *[(5, "http://b.example.org/x", "<p>b</p>")] * 2,
        (6, "http://c.example.org/1", long_html),
        (7, "http://c.example.org/2", long_html.replace("line", "row")),
        (None, None, None),
    ]
    pages_df = pages(spark, rows).withColumns({"text": lit(1), "host": lit(2)})
    actual = [
        (row.page_id or 0, row.text) for row in extract_main_text(pages_df).collect()
    ]
    long_text = " ".join(f"line {i}" for i in range(3000))
    expected_short = [(0, ""), (1, "a"), (2, "a"), (3, ""), (4, ""), (5, "b"), (5, "b")]
    assert sorted(actual) == [
        *expected_short,
        (6, long_text),
        (7, long_text.replace("line", "row")),
    ]
    assert extract_main_text(pages(spark, [])).count() == 0


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    actual = collect_by_id(page_texts(spark, sample_data), "page_id")
    for page_id, url, markup in PAGES.read(spark, sample_data).collect():
        article = re.search("<article>(.*)</article>", markup, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(actual[page_id])[1:4] == (url, text, len(text))
