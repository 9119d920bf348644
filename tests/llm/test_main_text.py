import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from pyspark.sql.functions import col

from holdback.llm.examples.pages import generate_page_examples
from holdback.llm.html_blocks import extract_text_blocks
from holdback.llm.main_text import extract_main_text, train_block_tree
from holdback.llm.queries import page_texts
from holdback.llm.trees import fit_boosted_trees, predict_ensemble
from tests.compare import explain_plan, collect_records, rows

# The article and the reader comment are synthetic test data.
TITLE = "Harbour reopens"
FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs to the outer wall. "
    * 4
)
SECOND_PARAGRAPH = (
    "Crews worked through the nights, and the first ferry left on time with a full deck. "
    * 3
)
COMMENT = "I was on that ferry and I must say that the coffee has not improved at all since then."
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
HEADING = f"<h1>{TITLE}</h1>"
PARAGRAPHS = [
    f"<p>{FIRST_PARAGRAPH}</p>",
    "<p>It held.</p>",
    f"<p>{SECOND_PARAGRAPH}<a href=/m>See the map</a>.</p>",
]
STORY = HEADING + "".join(PARAGRAPHS)
LAYOUTS = {
    "tags": f"""<header><h1>The Gazette</h1>{LINKS}</header><main><article>{STORY}
        <aside>{COMMENT}</aside><section class="comments"><article><p>{COMMENT}</article></section>
        </article><div>{COMMENT}</div></main><footer>{COMMENT}</footer>""",
    "class names": f"""<body class="sidebar"><div id="cookieBar">{COMMENT}</div>
        <div class="wrap has-sidebar"><div class="entry-content">{STORY}
        <div class="ad">{COMMENT}</div></div>
        <div id="sidebar"><p>{COMMENT * 9}</div></div><form><p>{COMMENT}</form>""",
    "bare divisions": f"""<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}</div>
        <div><div>Sam</div><p>{COMMENT}</p></div><div>© 2024 The Gazette</div>""",
    "one form": f"<form><nav>{LINKS}</nav><main>{STORY}</main></form>",
    "misleading wrapper": f"<div class=sidebar-layout>{LINKS}<div>{STORY}</div></div>",
    "layout table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{COMMENT}<tr><td>© The Gazette</table>",
    "title in a header": f"""<header><h1>The Gazette</h1></header>
        <article><header>{HEADING}<p>By Sam</p></header>{"".join(PARAGRAPHS)}</article>""",
    "wrapped paragraphs": f"""{LINKS}<div>{HEADING}
        {"".join(f"<div class=q>{paragraph}</div>" for paragraph in PARAGRAPHS)}</div><div>{COMMENT}</div>""",
    "sections": f"""<main>{HEADING}
        {"".join(f"<section>{paragraph}</section>" for paragraph in PARAGRAPHS)}</main><p>{COMMENT}""",
    "links midway": f"""<div>{HEADING}{PARAGRAPHS[0]}{LINKS}{"".join(PARAGRAPHS[1:])}</div>
        <div>{COMMENT}</div>""",
    "inline advert": f"<article>{STORY}<span class=advert>{COMMENT}</span></article>",
    "open to comments": f"<div class='post comments-open'>{STORY}</div><address>{COMMENT}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_page_examples(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>un<b>bro</b>ken<br>line</p>tail", ["unbroken line", "tail"]),
        ("<P title='a>b'>1 < 2 &amp;lt;&nbsp;&#x1F600;\n\t x", ["1 < 2 &lt; 😀 x"]),
        ('<title>t</title><script>"</p>"</script>a<!-- <p> -->b<style>p{}', ["ab"]),
        (
            "</div></p>a<div hidden>b</div><svg/><select><option>c</select>d<a href='",
            ["a", "d"],
        ),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "references", "raw text", "broken", "huge reference"],
)
def test_extract_text_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_spark_ensemble_predictions_match_numpy(table):
    features = np.random.default_rng(0).random((300, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 2] > 0.3)
    trees = fit_boosted_trees(features, labels, count=12, depth=3)
    expected = sum(tree.predict(features) for tree in trees)
    features_df = table(
        [(vector,) for vector in features.tolist()], "point array<double>"
    )
    predictions = collect_records(
        features_df.select(predict_ensemble(trees, col("point")).alias("sum"))
    )
    assert [row["sum"] for row in predictions] == pytest.approx(expected)
    assert ((expected > 0) == labels).mean() > 0.98


def test_extracts_sample_articles_without_shuffle(spark, sample, sample_rows):
    expected = Counter()
    for page_id, url, html in sample_rows("pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    result = page_texts(spark, sample)
    assert rows(result) == expected and "Exchange" not in explain_plan(result)


def test_removes_boilerplate_from_all_layouts(table, tree):
    result = extract_main_text(
        table(list(LAYOUTS.items()), "name string, html string"), tree
    )
    article = f"{TITLE} {FIRST_PARAGRAPH}It held. {SECOND_PARAGRAPH}See the map."
    assert dict(rows(result, "name", "text").keys()) == dict.fromkeys(LAYOUTS, article)


def test_precision_and_recall_on_held_out_examples(spark, tree):
    pages = collect_records(
        extract_main_text(generate_page_examples(spark, 100, seed=1), tree)
    )
    expected, actual = (
        Counter(" ".join(p[column] for p in pages).split())
        for column in ("main_text", "text")
    )
    assert (expected & actual).total() >= 0.97 * max(expected.total(), actual.total())


def test_edge_cases(table, tree):
    large_page = f"<article>{'<div>' * 5_000}{'<p>many words here' * 30_000}"
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        large_page,
    ]
    result = extract_main_text(
        table([(html, 1) for html in pages], "html string, text int"), tree
    )
    expected = [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "many words here " * 30_000,
    ]
    assert [row["text"] for row in collect_records(result)] == [
        text.strip() for text in expected
    ]


def test_empty_tables(spark, table, tree):
    assert not collect_records(extract_main_text(table([], "html string"), tree))
    untrained_tree = train_block_tree(generate_page_examples(spark, 0))
    result = extract_main_text(
        table([("<nav>a</nav>b",)], "html string"), untrained_tree
    )
    assert rows(result, "text") == {("a b",): 1}
