"""Pages whose markup hides an article or shows what is none."""

from __future__ import annotations

import time

import pytest

from revstat.llm.html_text import main_text

LINES = [f"Sentence {i} of the article is long enough to be told from links." for i in range(8)]
TEXT = "".join(f"<p>{x}</p>" for x in LINES)
MENU = "<div id='menu'><a href='/'>Home</a> <a href='/b'>Blog</a></div>"


def test_a_form_around_the_whole_page_keeps_the_article():
    login = "<form class='login'><label>Your name, please</label><input><button>Go</button></form>"
    assert main_text(f"<body><form id='aspnetForm' method='post'>{MENU}<div>{TEXT}</div></form></body>") == "\n".join(LINES)
    assert main_text(f"<body>{MENU}<article>{TEXT}{login}</article></body>") == "\n".join(LINES)


@pytest.mark.parametrize("name", ["side-effects", "discussion", "search", "comments", "related"])
def test_headings_with_ids_stay(name):
    assert main_text(f"<body>{MENU}<article><h2 id='{name}'>A heading</h2>{TEXT}</article></body>") == "\n".join(["A heading", *LINES])


@pytest.mark.parametrize("name", ["related-work", "discussion", "side-effects", "search-engines"])
def test_named_sections_stay(name):
    part = f"<section id='{name}'><h2>Part</h2>{TEXT}</section>"
    assert main_text(f"<body>{MENU}<article><p>{LINES[0]}</p>{part}</article></body>") == "\n".join([LINES[0], "Part", *LINES])


@pytest.mark.parametrize("open_tag", ["<div class='comments'>", "<div id='comments'>", "<section class='comment-list'>", "<div id='disqus_thread'>", "<ol class='post-comments'>"])
def test_long_comment_threads_are_left_out(open_tag):
    talk = "".join(f"<article class='reply'><p>I read this long article with joy, says reader number {i}.</p></article>" for i in range(40))
    close = f"</{open_tag[1:].split()[0]}>"
    for article in (f"<article>{TEXT}{open_tag}{talk}{close}</article>", f"<div>{TEXT}</div>{open_tag}{talk}{close}"):
        assert main_text(f"<body>{MENU}{article}</body>") == "\n".join(LINES)


@pytest.mark.parametrize("name", ["related-posts", "sidebar", "share-buttons", "cookie-banner"])
def test_parts_beside_the_article_are_left_out(name):
    assert main_text(f"<body><article>{TEXT}<div id='{name}'><p>See also these other pages</p></div></article></body>") == "\n".join(LINES)


def test_teasers_go_and_posts_stay():
    teaser = "<article><h2>More</h2><p>Read on about this other thing here.</p></article>"
    assert main_text(f"<body>{MENU}<div><article>{TEXT}</article>{teaser}{teaser}</div></body>") == "\n".join(LINES)
    posts = "".join(f"<article><h2>Post {i}</h2>{TEXT}</article>" for i in range(3))
    assert main_text(f"<body>{MENU}<div>{posts}</div></body>") == "\n".join(x for i in range(3) for x in (f"Post {i}", *LINES))


@pytest.mark.parametrize("html", ["<div>" * 40_000 + "deep", "<b>" * 40_000 + "bold", "<i><div>" + "<b>" * 20_000 + "</i>" * 20_000 + "x", "<div class='ad'>" * 40_000 + "x", "<p>a" * 40_000])
def test_deep_nesting_takes_time_in_proportion(html):
    start = time.process_time()
    main_text(html)
    assert time.process_time() - start < 3
