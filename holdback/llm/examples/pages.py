"""Synthetic web pages with known main text, using semantic tags, class names or minimal markup."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from holdback.llm.columns import create_literal_df

# Each layout maps page sections to their opening tags. Missing sections default to a plain div.
_PAGE_LAYOUTS = (
    {
        "top": "header",
        "menu": "nav",
        "article": "article",
        "side": "aside",
        "advert": 'div class="ad"',
        "comments": 'section id="comments"',
        "bottom": "footer",
    },
    {
        "top": 'div id="header"',
        "menu": 'div class="menu"',
        "article": 'div class="post"',
        "side": 'div class="sidebar"',
        "notice": 'div class="cookie-notice"',
        "advert": 'div class="promo"',
        "comments": 'div class="comment-list"',
    },
    {"article": "main"},
    {"middle": "main", "side": "aside", "advert": 'div class="ad"', "bottom": "footer"},
    {"middle": 'div id="content"', "comments": 'div id="comments"'},
    {
        "menu": "nav",
        "side": "aside",
        "comments": 'div class="comments"',
        "bottom": "footer",
    },
    {"middle": "table", "article": "td", "side": "td", "comments": "td"},
    {},
)
_MAIN, _OTHER = "a", "b"


def generate_page_examples(
    spark: SparkSession, count: int = 960, seed: int = 0
) -> DataFrame:
    """Generate pages with ``html`` and its expected ``main_text``."""
    rng = Random(seed)
    pages = (
        _generate_page(_PAGE_LAYOUTS[i % len(_PAGE_LAYOUTS)], rng) for i in range(count)
    )
    rows = ({"html": html, "main_text": _extract_expected_text(html)} for html in pages)
    return create_literal_df(spark, rows, "html string, main_text string")


def _extract_expected_text(html: str) -> str:
    return " ".join(
        word for word in re.sub("<[^>]*>", " ", html).split() if word == _MAIN
    )


def _generate_page(layout: dict[str, str], rng: Random) -> str:
    def make_text(word: str, min_words: int, max_words: int) -> str:
        return f"{word} " * rng.randint(min_words, max_words)

    def make_section(name: str, inner_html: str) -> str:
        opening_tag = layout.get(name, "div")
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def maybe(html: str, probability: float = 0.5) -> str:
        return html if rng.random() < probability else ""

    def make_links(max_words: int) -> str:
        items = [
            f"<a href=/>{make_text(_OTHER, 1, max_words)}</a>"
            for _ in range(rng.randint(2, 6))
        ]
        tag = rng.choice(["ul", "ul", "div", "p"])
        return f"<{tag}>{('<li>' if tag == 'ul' else '').join(['', *items])}</{tag}>"

    def make_passage() -> str:
        return rng.choice(
            [
                *[f"<p>{make_text(_MAIN, 15, 120)}</p>"] * 5,
                f"<p>{make_text(_MAIN, 1, 14)}</p>",
                f"<p>{make_text(_MAIN, 4, 40)}<a href=/>{make_text(_MAIN, 1, 6)}</a></p>",
                f"<h2>{make_text(_MAIN, 1, 8)}</h2><p>{make_text(_MAIN, 10, 80)}</p>",
                f"<ul><li>{make_text(_MAIN, 1, 15)}<li>{make_text(_MAIN, 1, 15)}</ul>",
                f"<blockquote><p>{make_text(_MAIN, 5, 40)}</p></blockquote>",
                f"<div>{make_text(_MAIN, 20, 90)}</div>",
            ]
        )

    def make_comment() -> str:
        return f"<div><div>{maybe(make_text(_OTHER, 1, 4))}</div><p>{make_text(_OTHER, 3, 55)}</p></div>"

    advert = make_section("advert", make_text(_OTHER, 2, 30))
    body = [make_passage() for _ in range(rng.randint(1, 9))]
    if rng.random() < 0.3:
        wrapper = rng.choice(["<section>{}</section>", "<div class=part>{}</div>"])
        body = [wrapper.format(passage + maybe(make_passage())) for passage in body]
    elif rng.random() < 0.15:
        body = [make_text(_MAIN, 60, 300)]
    elif rng.random() < 0.4:
        body.append(
            f"<p>{make_text(_MAIN, 40, 90)}</p>{make_links(8)}<p>{make_text(_MAIN, 40, 90)}</p>"
        )
        body += [make_passage() for _ in range(rng.randint(0, 4))]
    body.insert(rng.randint(1, len(body)), maybe(advert, 0.4 * ("advert" in layout)))
    title = maybe(f"<h1>{make_text(_MAIN, 1, 12)}</h1>", 0.75)
    if layout.get("article") == "article" and rng.random() < 0.3:
        title = f"<header>{title}<p>{make_text(_OTHER, 2, 8)}</p></header>"
    if rng.random() < 0.15:
        return make_section("article", "".join(body[: rng.randint(1, 2)]))
    if rng.random() < 0.2:
        # Page without containers: only the link lists delimit the article.
        notice, footer = (f"<p>{make_text(_OTHER, 3, 28)}</p>" for _ in range(2))
        return f"{notice}{make_links(2)}{title}{''.join(make_passage() for _ in range(5))}{make_links(2)}{footer}"
    tagline = maybe(f"<p>{make_text(_OTHER, 1, 9)}</p>")
    header_sections = [
        maybe(make_section("top", f"<h1>{make_text(_OTHER, 1, 4)}</h1>{tagline}")),
        make_section("menu", make_links(2)),
    ]
    comments = "".join(make_comment() for _ in range(rng.randint(1, 4)))
    content_sections = [
        make_section("article", title + "".join(body) + maybe(make_links(3), 0.2)),
        maybe(
            make_section("article", f"<p>{make_text(_OTHER, 5, 25)}</p>") * 3,
            0.3 * (len(body) > 3),
        ),
        maybe(
            make_section("comments", f"<h3>{make_text(_OTHER, 0, 2)}</h3>{comments}")
        ),
        maybe(
            make_section(
                "side",
                f"<h3>{_OTHER}</h3>{make_links(8)}<p>{make_text(_OTHER, 0, 40)}</p>",
            )
        ),
    ]
    return "".join(
        [
            maybe(make_section("notice", f"<p>{make_text(_OTHER, 8, 35)}</p>"), 0.4),
            *rng.sample(header_sections, rng.randint(1, 2)),
            maybe(advert),
            make_section("middle", "".join(content_sections)),
            maybe(f"<form><p>{make_text(_OTHER, 3, 25)}</p><input></form>", 0.3),
            maybe(
                make_section(
                    "bottom", f"{maybe(make_links(2))}<p>{make_text(_OTHER, 3, 30)}</p>"
                ),
                0.9,
            ),
        ]
    )
