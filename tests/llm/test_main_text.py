import html
import random
import re
from itertools import product

import pytest

from quayhouse.llm.html_blocks import (
    ARTICLE,
    CORE,
    FURNITURE,
    UNKNOWN,
    extract_text_blocks,
)
from quayhouse.llm.main_text import (
    FEATURES,
    load_example_blocks,
    extract_main_text,
    extract_page_blocks,
    train_block_tree,
)
from quayhouse.llm.queries import page_main_texts
from tests.llm.made_up import generate_text, sample_folder, read_sample_rows

# Synthetic layouts held out from the decision tree's training data. {0} is the article; the rest is boilerplate.
LAYOUTS = {
    "semantic": "<header><p>{short}<nav>{links}</nav></header><main><article>{0}</article>"
    "<section class=comments><article><p>{long}</article></section></main><aside><p>{long}</aside><footer>{short}</footer>",
    "bare article": "<div>{links}</div><div>{long}</div><article>{0}</article><div><p>{long}</div><div>{short}</div>",
    "named": "<div id=siteNav>{links}</div><div class=cookie_bar>{long}</div><div class='wrap sidebar-left'>"
    "<div id=mainContent>{0}<div class=related>{links}</div></div><div class=sidebar><p>{long}</div></div>"
    "<div class=comment><p>{long}</div><div id=foot>{short}</div>",
    "unnamed": "<div class=a>{links}</div><div class=b><div class=c>{0}</div><div class=d><p>{short}{links}</div></div>"
    "<div class=e><div><p>{long}</div><div><p>{short}</div></div><div class=f>{short}</div>",
    "table": "<table><tr><td>{short}<tr><td>{links}<td>{0}<td>{links}<tr><td>{short}</table>",
    "flat": "{links}{0}{links}<p>{short}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_example_blocks(spark))


def extract_block_texts(markup):
    return [block.text for block in extract_text_blocks(markup)]


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x1F600;<br>d<p>e",
            ["a bc &lt; 😀", "d", "e"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p>a<span hidden><div>x</div></span>b", ["ab"]),
        (
            "<div>a<button><div>x</div></button>b</div><div style='display: none'><p>y</div>c",
            ["ab", "c"],
        ),
        ("<P TITLE='a>b'>1 < 2</P></div></b>3", ["1 < 2", "3"]),
        ("a<script>never closed", ["a"]),
        ("<![if x]>a<![endif]><![bad[ b", ["a"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_blocks_contain_only_visible_text(markup, expected):
    assert extract_block_texts(markup) == expected


def test_extracts_link_density_neighbour_and_placement_features(spark):
    pages_df = spark.createDataFrame(
        [(1, "<p><a href=/>ab</a> cd ef gh<p>one<ul><li class=ad>x<li>y")],
        "page_id INT, html STRING",
    )
    first, second, third, fourth = (
        extract_page_blocks(pages_df).orderBy("position").collect()
    )
    assert (
        first.words,
        first.link_density,
        first.previous_words,
        first.next_words,
    ) == (4, 0.25, 0, 1)
    assert (second.previous_words, second.previous_link_density) == (4, 0.25)
    assert (third.placement, fourth.placement) == (FURNITURE, UNKNOWN)


def test_tree_training_learns_label_rule_and_rejects_empty_input(spark):
    labelled_df = load_example_blocks(spark).selectExpr(
        "* EXCEPT (is_main)", "next_words > 10 AS is_main"
    )
    assert re.fullmatch(
        r"if\(next_words <= 1[01]\.\dD, false, true\)", train_block_tree(labelled_df)
    )
    with pytest.raises(ValueError):
        train_block_tree(labelled_df.limit(0))


def test_neighbour_features_only_affect_blocks_with_unknown_placement(spark, tree):
    word_counts = (1, 3, 10, 80)
    link_densities = (0.0, 0.3, 1.0)
    placements = (FURNITURE, UNKNOWN, CORE, ARTICLE)
    rows = product(
        word_counts,
        (0.0, 0.2),
        (0, 1),
        placements,
        (0, *word_counts),
        link_densities,
        (0, *word_counts),
        link_densities,
    )
    blocks_df = spark.createDataFrame(list(rows), list(FEATURES)).selectExpr(
        "*", f"{tree} AS kept"
    )
    assert set(blocks_df.select("placement", "kept").collect()) - {
        (UNKNOWN, True),
        (UNKNOWN, False),
    } == {(FURNITURE, False), (CORE, True), (ARTICLE, True)}
    short_blocks_df = blocks_df.where(
        f"placement = {UNKNOWN} AND words = 3 AND link_density = 0 AND heading_level = 0"
    )
    assert short_blocks_df.select("kept").distinct().count() == 2


def test_extracts_main_text_from_held_out_layouts(spark, tree):
    rng = random.Random(2)
    rows = []
    expected_blocks = {}
    for layout, markup in LAYOUTS.items():
        for _ in range(30):
            blocks = [
                generate_text(rng, length)
                for length in (6, 60, *rng.choices([2, 8, 25, 70], k=5), 40)
            ]
            article = f"<h1>{blocks[0]}</h1>" + "".join(
                f"<p>{block}</p>" for block in blocks[1:]
            )
            links = (
                "<ul>"
                + "".join(
                    f"<li><a href=/x>{generate_text(rng, 2)}</a>" for _ in range(4)
                )
                + "</ul>"
            )
            page = markup.format(
                article,
                links=links,
                short=generate_text(rng, 5),
                long=generate_text(rng, 45),
            )
            expected_blocks[len(rows)] = set(blocks)
            rows.append((len(rows), layout, page))
    pages_df = spark.createDataFrame(rows, "page_id INT, layout STRING, html STRING")
    results = (
        extract_main_text(pages_df, tree, ["page_id", "layout"])
        .select("carried.*", "text")
        .collect()
    )
    for layout in LAYOUTS:
        pairs = [
            (set(row.text.split("\n")), expected_blocks[row.page_id])
            for row in results
            if row.layout == layout
        ]
        jaccard = sum(len(actual & expected) for actual, expected in pairs) / sum(
            len(actual | expected) for actual, expected in pairs
        )
        assert jaccard >= (0.85 if layout == "flat" else 0.99), layout


def test_sample_main_text_matches_article_content(spark):
    def extract_article_text(markup):
        blocks = re.split(
            r"<(?:/?p|/?h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page["page_id"]: (page["url"], extract_article_text(page["html"]))
        for page in read_sample_rows("pages")
    }
    results = page_main_texts(spark, sample_folder()).collect()
    assert {row.page_id: (row.url, row.text) for row in results} == expected
    assert all(row.n_chars == len(row.text) for row in results)


def test_handles_edge_case_pages(spark, tree):
    long_page = "<article>" + "<p>many words 😀" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<nav>menu</nav>"),
        (3, "<article>a"),
        (3, "<article>a"),
        (4, long_page),
    ]
    pages_df = spark.createDataFrame(rows, "page_id INT, html STRING").selectExpr(
        "*", "1 AS text", "2 AS blocks"
    )
    results = extract_main_text(pages_df, tree, ["page_id", "text", "blocks"]).collect()
    assert [(*row.carried, row.n_chars) for row in results] == [
        (1, 1, 2, 0),
        (2, 1, 2, 0),
        (None, 1, 2, 0),
        (3, 1, 2, 1),
        (3, 1, 2, 1),
        (4, 1, 2, 13 * 30_000 - 1),
    ]
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()
