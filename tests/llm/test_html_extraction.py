import html
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from inktrail.llm import queries
from inktrail.llm.html_extraction import (
    extract_main_text,
    outline_pages,
    build_style_trees,
)
from inktrail.llm.page_outline import PageOutline
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import read_sample_rows

SCHEMA = "page_id long, url string, html string"

# All pages in this file are synthetic; some contain deliberately malformed HTML.
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a &amp; b&#33;<b>bold<br>on<p>next\n line</b></p>end": "a & b!bold on\n\nnext line\n\nend",
    '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- c --><p>x<i>y</i>': "xy",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>": "one\n\ntwo\n\na\n\nb\n\nc",
    "<header>site</header><article><header><h1>Title</h1></header><p><a href=x>link</a></p>"
    "<footer>tags</footer></article><section id=comments><article>wow</article>": "Title\n\nlink",
    '<div class="cookieNotice">ok?</div><aside>more</aside><form>mail<button>go</button></form>'
    "<div hidden>h</div><div role=navigation>n</div><div><a href>Home</a></div><p>x": "x",
    '<form><div class="has-sidebar"><h1>Title</h1><p>wrapped</div></form>': "Title\n\nwrapped",
    "<nav>only a menu</nav>": "",
    "<b><a name=top><nav><a href=x>menu</b> entry</nav>text": "text",
    "<![if x]><![nonsense<p>lost</p><p>kept": "lost\n\nkept",
    "<div>" * 5000 + "deep": "deep",
    "<p>" + "long " * 500_000: "long " * 499_999 + "long",
}
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <li> <b> <svg> </svg> <![ < & x".split()
)


def random_sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))


def extract_texts(spark, rows: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMA
    )
    return [
        text
        for (text,) in collect_tuples(
            extract_main_text(pages_df).orderBy("page_id"), "text"
        )
    ]


def read_expected_articles(data_dir: str) -> dict[int, str]:
    """Return article text by page ID. Relies on sample pages using simple <article> markup."""
    articles = {}
    for page in read_sample_rows(data_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        ]
        articles[page["page_id"]] = "\n\n".join(filter(None, blocks))
    return articles


def test_extracts_text_from_single_page_sites(spark):
    rows = [
        (f"http://site{i}.test/", page) for i, page in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    assert extract_texts(spark, rows) == list(EXPECTED_TEXT_BY_HTML.values())


def test_preserves_article_text_repeated_across_revisions(spark):
    rng = random.Random(5)
    tagline = random_sentence(rng)
    body = [random_sentence(rng) for _ in range(30)]
    revisions = [[*body, random_sentence(rng)] for _ in range(8)]
    rows = [
        (
            "https://one.test/",
            f"<div>{tagline}</div><article><p>{'<p>'.join(revision)}</article>",
        )
        for revision in revisions
    ]
    rows.append(("https://one.test/blank", f"<div>{tagline}</div><article></article>"))
    assert extract_texts(spark, rows) == [*map("\n\n".join, revisions), ""]


def test_learns_per_site_templates_without_semantic_markup(spark):
    rng = random.Random(0)
    tagline = random_sentence(rng)
    legal_notice = random_sentence(rng) * 9
    adverts = [random_sentence(rng) for _ in range(3)]
    rows, expected = [], []
    for page_id in range(60):
        paragraphs = [random_sentence(rng) for _ in range(rng.randint(3, 8))] + [
            "A favourite line."
        ]
        page = (
            f"<div>{tagline}</div><div>{rng.choice(adverts)}</div>"
            f"<div><p>{'<p>'.join(paragraphs)}<div>Send to a friend</div></div>"
            f"<div><div>{legal_notice}</div><div>Visitor {page_id}</div>"
            f"<div>{random_sentence(rng)[:5]}</div></div>"
        )
        rows.append((f"https://one.test/{page_id}", page))
        expected.append("\n\n".join(paragraphs))
    rows.append(("https://other.test/", f"<div>{tagline}</div>"))
    assert extract_texts(spark, rows) == [*expected, tagline]


def test_preserves_short_lists_and_recurring_headings_in_articles(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for page_id in range(3000):
        body = random_sentence(rng) * 30
        items = [
            random_sentence(rng)[:9]
            for _ in range(page_id % 40 if page_id < 200 else 2)
        ]
        list_html = "".join(f"<li>{item}" for item in items)
        rows.append(
            (
                "http://a.test/",
                f"<article><p>{body}<h2>Summary</h2><ul>{list_html}</ul>",
            )
        )
        expected.append("\n\n".join([body, "Summary", *items]))
    assert extract_texts(spark, rows) == expected


def test_node_importance_is_low_for_repeated_layout_and_content(spark):
    rng = random.Random(0)
    bodies = [
        "".join(f"<p>{random_sentence(rng)}" for _ in range(n + 1)) for n in range(30)
    ]
    rows = [
        (n, "http://a.test/", f"<ul><li>Home</ul><div>{body}")
        for n, body in enumerate(bodies)
    ]
    nodes = collect_dicts(
        build_style_trees(outline_pages(spark.createDataFrame(rows, SCHEMA)))
    )
    scores = sorted(
        (round(node["presentation"], 1), round(node["content"], 1)) for node in nodes
    )
    assert scores == [(0, 0), (0, 0), (0, 0), (0, 1), (1, 0)]


def test_duplicate_pages_are_not_boilerplate_and_extra_columns_are_ignored(spark):
    rows = [
        (n // 2, None, f"<div class=ad>{'x' * n}</div><p>The same story.")
        for n in range(20)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 text", "0 host", "0 layout"
    )
    assert (
        collect_tuples(extract_main_text(pages_df), "url", "text")
        == [(None, "The same story.")] * 20
    )
    assert extract_texts(spark, []) == []


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    outline = PageOutline("".join(fragments))
    assert all(
        node.parent < node_index for node_index, node in enumerate(outline.nodes)
    )
    assert all(
        text and node_index < len(outline.nodes) for node_index, text in outline.blocks
    )


def test_sample_page_texts_match_expected_articles(spark, exports):
    rows = collect_dicts(queries.page_texts(spark, exports["sf0.01"]))
    assert {row["page_id"]: row["text"] for row in rows} == read_expected_articles(
        exports["sf0.01"]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
