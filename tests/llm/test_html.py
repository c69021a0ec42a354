"""Tests for HTML tokenization and boilerplate detection. All pages are synthetic."""

import html
import random
import re

import pytest

from recprep.llm import queries
from recprep.llm.html_tokens import tokenize_page
from tests.llm.corpus import random_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(
    rng: random.Random, shuffle_sections: bool = False
) -> tuple[str, str]:
    """Return an HTML page without semantic markup, along with its article text."""
    title = random_text(rng, 4)
    paragraphs = [random_text(rng, 70) for _ in range(rng.randint(2, 6))]
    links = "".join(
        f"<li><a href={n}>{random_text(rng, 2)}</a>" for n in range(rng.randint(2, 5))
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    comments = "".join(
        f"<dl><dt>A reader wrote<dd>{random_text(rng, 12)}</dl>" for _ in paragraphs[2:]
    )
    sections = [
        f"<div class=a>{random_text(rng, 15)}</div>",
        f"<div class=b><h2>{title}</h2>{body}<p>All rights reserved</p><ul>{links}</ul></div>",
        f"<div class=c>{comments}</div>",
    ]
    if shuffle_sections:
        rng.shuffle(sections)
    return f"<div>The Daily Fable</div>{''.join(sections)}", "\n\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("a<b>b</b>c<br>d<P>e &amp;lt;&#x41;&nbsp; f", ["abc d", "e &lt;A f"]),
        ("<script>'</p>x'</script><!-- <p>y --><style>z</style><svg/>kept", ["kept"]),
        ("<p title='a>b'>1 < 2</div></p>rest<p class=\"open", ["1 < 2", "rest"]),
        ("<div>" * 5000 + "deep" + "<a " * 50_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=["inline", "hidden", "broken", "endless", "huge reference"],
)
def test_extracts_text_blocks_from_edge_case_markup(markup, blocks):
    assert [token.text for token in tokenize_page(markup) if token.text] == blocks


def test_article_is_content_in_wrapper_but_boilerplate_in_comments():
    page = (
        "<form><div class=left-sidebar>a<article>b</article><div id=comments><article>c"
    )
    boilerplate_flags = {
        token.text: token.furniture for token in tokenize_page(page) if token.text
    }
    assert boilerplate_flags == {"a": True, "b": False, "c": True}
