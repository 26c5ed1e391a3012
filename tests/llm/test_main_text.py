"""Tests for main text extraction. All pages are synthetic."""

import random
import time

import pytest

from fitloom.llm.html_blocks import split_blocks
from fitloom.llm.main_text import extract_main_text
from tests.llm.support import documents, get_executed_plan, prose

RNG = random.Random(0)
ONE, TWO, OTHER = (prose(RNG, 60).replace("\n", " ") for _ in range(3))
MEDIUM_SENTENCE = "It is one of the longer sentences in the text, and it has a good many of the stop words."
KEYWORDS = "cheap flights hotels casino insurance loans weather horoscope recipes ringtones jobs cars"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href='/b>c'>News</a></ul>"
SCHEMA = "page_id bigint, url string, html string"

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only a menu": (MENU_HTML, []),
    "short blocks inherit from good neighbours": (
        f"{MENU_HTML}<div>Log in</div><div>{ONE}</div><div>Quite so.</div><div>{TWO}</div><div>© 2020</div>{MENU_HTML}",
        [ONE, "Quite so.", TWO],
    ),
    "doubtful blocks need a good neighbour": (
        f"<div>{MEDIUM_SENTENCE}</div>{MENU_HTML}<div>{ONE}</div><div>{MEDIUM_SENTENCE}</div><div>{KEYWORDS}</div><div>Top</div>",
        [ONE, MEDIUM_SENTENCE],
    ),
    "a heading belongs to what follows": (
        f"{MENU_HTML}<h1>Title</h1><div>{ONE}</div><h3>More</h3>{MENU_HTML}",
        ["Title", ONE],
    ),
    "paragraphs stay with their siblings": (
        f"{MENU_HTML}<div><p>Dear all,<p>{ONE}<p>Yours.</div><div><p>Imprint</div>",
        ["Dear all,", ONE, "Yours."],
    ),
    "prose made of links is no article": (
        f"<p><a href=x>{OTHER}</a></p><p>{ONE} <a>More</a></p>",
        [f"{ONE} More"],
    ),
    "a marked article is kept whole": (
        f"<div>{OTHER}</div><article><h1>T</h1><p>{KEYWORDS}<p>{ONE}<p><b>End.<br></article><div>{OTHER}</div>",
        ["T", KEYWORDS, ONE, "End."],
    ),
    "a tiny article": (
        f"{MENU_HTML}<article><h1>Hi</h1><p>Hi.</article><div>{OTHER}</div>",
        ["Hi", "Hi."],
    ),
    "furniture goes however well it is written": (
        f"""<header>{OTHER}</header><div id="cookie-notice"><p>{OTHER}</div><main><article>
        <header><h1>Title</h1><p>Posted today</header><p>{ONE}<div class='ad slot'>{OTHER}</div><p>Short.</p>
        <p hidden>{OTHER}<p>{TWO}<section class=comments><article><p>{OTHER}</article></section></article>
        <aside>{OTHER}</aside></main><form><p>{OTHER}<textarea></form>x</textarea></form><footer>{OTHER}""",
        ["Title", ONE, "Short.", TWO],
    ),
    "a wrapper is not furniture": (
        f"<form><h1>Title</h1><div class=has-sidebar><p>{ONE}</div></form>",
        ["Title", ONE],
    ),
    "markup and references": (
        """<!DOCTYPE html><title>x</title><ARTICLE><script>var a = "</p><p>no";</SCRIPT>
        <style>p{}</style><!-- <p>no -->
        <p title="a>b"> a&amp;lt;b &eacute;&#x1F600;&#65;\n un<i>broken</i><br>1 < 2 &nbsp; R&D </p>
        <p>cut <a href="x""",
        ["a&lt;b é😀A unbroken 1 < 2 R&D", "cut"],
    ),
    **{
        f"an article in {opening}": (
            f"{MENU_HTML}{opening}<h2>Title</h2><p>{ONE}<p>{TWO}</p>{closing}",
            ["Title", ONE, TWO],
        )
        for opening, closing in [
            ('<article class="post category-social">', "</article>"),
            ("<form><article>", f"</article><aside>{OTHER}</aside></form>"),
            (
                '<form><div class="content-sidebar-wrap">',
                f"<div class=sidebar>{OTHER}</div></div></form>",
            ),
            ("<h1>Name of the site</h1><article>", "</article>"),
        ]
    },
    "names within the article remove nothing": (
        f'<article><p>{ONE}<h2 class="section-header">Care</h2><p>Do <span class="alert">not</span> mix them.',
        [ONE, "Care", "Do not mix them."],
    ),
    "comments go even if they are articles and most of the page": (
        f'<div><p>{ONE}</div><ol class="commentlist">{f"<li><article><p>{OTHER}</article>" * 5}</ol>',
        [ONE],
    ),
    "a title may stand just before its article": (
        f"<h1>Title</h1><article><p>{ONE}</article>",
        ["Title", ONE],
    ),
    "overlong references": (
        f"<article>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};",
        ["\ufffd A \ufffd"],
    ),
    "a very long page": (f"<article>{f'<p>{ONE}' * 8000}</article>", [ONE] * 8000),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (page_id, name, html) for page_id, (name, (html, _)) in enumerate(CASES.items())
    ]
    return extract_main_text(
        documents(spark, [*rows, (None, None, ONE), (None, None, ONE)], SCHEMA)
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_text(extracted, name):
    expected = "\n".join(CASES[name][1])
    assert [row[2:] for row in extracted if row.url == name] == [
        (expected, len(expected))
    ]


def test_duplicate_rows_with_null_ids_are_preserved(extracted):
    assert [row.text for row in extracted if row.page_id is None] == [ONE, ONE]


def test_pages_without_markup_hints_match_two_pass_reference(spark):
    rng = random.Random(0)
    classes = {
        ONE: "good",
        TWO: "good",
        MEDIUM_SENTENCE: "doubtful",
        "Quite so.": "short",
        KEYWORDS: "bad",
        "<a>Up</a>": "bad",
    }
    pages = [
        [*rng.choices(list(classes), k=5), ONE, *rng.choices(list(classes), k=5)]
        for _ in range(300)
    ]

    def is_main_content(page, index):
        def get_nearest_class(side, ignored):
            return next(
                (classes[block] for block in side if classes[block] not in ignored),
                "bad",
            )

        sides = (page[:index][::-1], page[index + 1 :])
        label = classes[page[index]]
        has_good_neighbour = "good" in [
            get_nearest_class(side, ("short", "doubtful")) for side in sides
        ]
        has_bad_neighbour = "bad" in [
            get_nearest_class(side, ("short",)) for side in sides
        ]
        return label == "good" or (
            label != "bad"
            and has_good_neighbour
            and (label == "doubtful" or not has_bad_neighbour)
        )

    rows = [
        (page_id, None, "".join(f"<div>{block}</div>" for block in page))
        for page_id, page in enumerate(pages)
    ]
    expected = [
        "\n".join(block for i, block in enumerate(page) if is_main_content(page, i))
        for page in pages
    ]
    assert [
        row.text
        for row in sorted(extract_main_text(documents(spark, rows, SCHEMA)).collect())
    ] == expected


def test_page_is_parsed_once(spark):
    assert (
        get_executed_plan(
            extract_main_text(documents(spark, [(1, "u", "x")], SCHEMA))
        ).count("compute_all(")
        == 1
    )


@pytest.mark.parametrize(
    "piece",
    ["a<b ", "<!-- >", "<script>", "<svg ", "<div>", "</p>", "<b><p>", '<a b="', "&#"],
)
def test_malformed_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    split_blocks(piece * (300_000 // len(piece)))
    assert time.process_time() - start_time < 5
