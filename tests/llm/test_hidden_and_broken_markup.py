"""Markup that hides text, shows it again, or is broken. All pages are made up."""

import time

import pytest

from roomsweep.llm.html_text import visible_text

NINES = "9" * 5000


@pytest.mark.parametrize("page, text", [
    (f"<ol start={NINES}><li>One</ol>", " 1. One"),
    (f"a &#{NINES}; b &#x{NINES}; &#{'0' * 5000}65;", "a �; b �; A"),
    ("<p><a title=it's>Don't stop</a> now</p>", "Don't stop now"),
    ('<p class="a"">One', "One"),
    ('<a title="1 > 0" rel=\'>\'>Link</a>', "Link"),
    ('<div style="visibility:hidden">no <b style="visibility: visible">yes</b> no<p>no</div>', "yes"),
    ('<div style="visibility:hidden">no<table><tr><td>no</table></div>after', "after"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("<details><summary>Title</summary>no</details><details open><summary>More</summary>yes</details>", "Title\nMore\nyes"),
])
def test_pages(page, text):
    assert visible_text(page).strip() == text.strip()


@pytest.mark.parametrize("start", ["<div>", "<p><button><div>", "<b><div>"])
def test_deep_nesting_takes_linear_time(start):
    began = time.process_time()
    assert visible_text(start * 100_000 + "deep") == "deep"
    assert time.process_time() - began < 30
