"""Main text of small made-up pages."""

import math
import time
from itertools import product

import pytest

from gantry.llm.html_text import LAYOUT, extract_text, parse, signs, standard_model

BODY = "A paragraph of the article that is long enough to be told from a menu entry or a button."
PAGES = {
    "plain": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        f"<div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>{BODY}\n  More.<p><b>Second</b> part<br>goes on</article>"
        f"<footer>&copy; us</footer><script>x='<p>no</p>'</script></body></html>",
        f"A & B\n\n{BODY} More.\n\nSecond part goes on",
    ),
    "comments": (
        f"<body><main><p>{BODY}</p><p>{BODY}</p></main><section class=comments><h3>Comments</h3><p>{BODY}</p></section></body>",
        f"{BODY}\n\n{BODY}",
    ),
    "null": (None, ""),
    "empty": ("", ""),
    "only menus": ("<body><nav><a href=/>Home</a> <a href=/b>News</a></nav></body>", ""),
    "unclosed": (f"<article><p>{BODY}<!-- never closed <p>gone", BODY),
}

PARAGRAPHS = [BODY, "A short one.", BODY.replace("article", "story"), "And the end."]
MARKED = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
BROKEN = "<br><br>".join(PARAGRAPHS)
# Pages without names or elements that tell their parts, as people wrote them by hand.
PLAIN = {
    "body": f"<html><body>{MARKED}</body></html>",
    "fragment": MARKED,
    "menu above": f"<body><nav><a href=/>Home</a></nav>{MARKED}<footer><p>All rights reserved by the owners of this site.</p></footer></body>",
    "table": f"<body><table><tr><td>{MARKED}</td></tr></table></body>",
    "table with menu": f"<body><table><tr><td><a href=/>Home</a> <a href=/b>News of the day</a></td><td>{MARKED}</td></tr></table></body>",
    "div": f"<body><div>{MARKED}</div></body>",
    "nested divs": f"<body><div><div>{MARKED}</div></div></body>",
}


@pytest.mark.parametrize("name", PLAIN)
def test_plain_pages_keep_all_their_text(name):
    assert standard_model().main_text(PLAIN[name]) == "\n\n".join(PARAGRAPHS)


@pytest.mark.parametrize("page", [f"<body>{BROKEN}</body>", f"<div>{BROKEN}</div>", BROKEN, " ".join(PARAGRAPHS)])
def test_lines_parted_by_breaks_are_one_block(page):
    assert standard_model().main_text(page) == " ".join(PARAGRAPHS)


def test_a_page_of_one_paragraph():
    assert standard_model().main_text(f"<html><body><p>{BODY}</p></body></html>") == BODY


def test_stray_apostrophes_lose_nothing():
    page = f"<article><p title=it's>{BODY} Don't stop.</p><p title='a > b' lang=\"x'y\">It's fine.</p><p title=\"open>{BODY}</p></article>"
    assert standard_model().main_text(page) == f"{BODY} Don't stop.\n\nIt's fine.\n\n{BODY}"


def test_time_follows_length_however_deep_the_nesting():
    def seconds(n):
        began = time.process_time()
        parse("<div>" * n + BODY + "</section>" * n + "<ul>" + "<li><div>" * n)
        return time.process_time() - began

    seconds(1000)
    assert seconds(40_000) < 20 * seconds(5_000)


def test_marginals_match_the_sum_over_all_states():
    model = standard_model()
    nodes, _ = parse(f"<body><div class=menu><a href=/>Home</a></div><div><p>{BODY}</p><table><tr><td>{BODY}</table></div></body>")
    total, on = 0.0, [0.0] * len(nodes)
    for states in product((0, 1), repeat=len(nodes) - 1):
        states = (0, *states)  # the page as a whole is not main text
        weight = 1.0
        for node, state in zip(nodes[1:], states[1:]):
            weight *= model.steps[node.tag in LAYOUT][states[node.parent]][state]
            weight *= math.exp(sum(model.odds.get(s, 0.0) for s in signs(node))) if state else 1.0
        total += weight
        on = [o + weight * s for o, s in zip(on, states)]
    assert model.marginals(nodes) == pytest.approx([o / total for o in on])


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert standard_model().main_text(html) == text


def test_every_page_gets_a_row(spark):
    rows = [(i, f"http://a/{n}", html, "clash") for i, (n, (html, _)) in enumerate(PAGES.items())]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string")
    found = extract_text(pages).collect()
    assert len(found) == len(rows) + 1
    assert all(r.text == list(PAGES.values())[r.page_id][1] and r.n_chars == len(r.text) for r in found)
    assert extract_text(pages.limit(0)).count() == 0
