"""Odd markup in web pages made up for the tests."""

import time

import pytest

from hirewise.llm import html_text


@pytest.mark.parametrize("page, text", [
    ('<p class="a"">Hello', "Hello"),
    ("<p class='a' '>Hello</p>", "Hello"),
    ('<p it\'s title="1 > 0">Hello</p >', "Hello"),
    ('<p title = "a>b" x=">">Hello <b"">you</b></p>', "Hello you"),
    ("<p a=b'c>1 < 2 &amp; 3 > 2</p>", "1 < 2 & 3 > 2"),
])
def test_stray_quotes_leave_no_markup(page, text):
    assert html_text.main_text(f"<body>{page}", None) == text


@pytest.mark.parametrize("closing", ["", "</p></div>"])
def test_deeply_nested_pages_are_read_whole_and_fast(closing):
    n = 20_000
    page = "<body>" + "".join(f"<div><p>line {i}" for i in range(n)) + closing * n
    began = time.process_time()
    text = html_text.main_text(page, None)
    assert time.process_time() - began < 3  # about half a second where nothing else runs
    assert text == "\n".join(f"line {i}" for i in range(n))
