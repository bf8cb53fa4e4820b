"""The page tree is the one that the standard parser's events describe, however a page is written."""

from __future__ import annotations

import random
from html.parser import HTMLParser

import pytest

from gruppetto.sources import html as H

# Made-up stretches of pages, well-formed and not.
PARTS = ["<div class=\"a b\">", "</div>", "<td>", "</td>", "<br>", "<br/>", "<a href=\"x?a=1&amp;b=2\">", "</a>", "<A HREF='y'>",
         "text", " ", "\n", "&amp;", "&am", "&", "1 < 2", "a > b", "<", ">", "<!-- <td> > -->", "<!--", "-->", "<!DOCTYPE html>",
         "<script>", "if (a<b) x = '<td>';", "</script>", "<title>", "</title>", "<input disabled>", "<p id=\"n\"class=\"m\">",
         "<p id=\"n\"\n  class=\"\">", "</p >", "</", "<?x?>", "<x-y>", "é", "<li data-n=\"<b>\">", "<style>", "</style>"]


def tree(node):
    return node if isinstance(node, str) else (node.tag, node.attrs, [tree(c) for c in node.children])


def fed_whole(page: str):
    builder = H._TreeBuilder()
    builder.feed(page)
    builder.close()
    return tree(builder.root)


@pytest.mark.parametrize("seed", range(20))
def test_same_tree_as_the_standard_parser(seed):
    draw = random.Random(seed)
    for _ in range(300):
        page = "".join(draw.choices(PARTS, k=draw.randint(1, 25)))
        assert tree(H.parse_html(page)) == fed_whole(page), page


def test_plain_tags_do_not_reach_the_standard_parser(monkeypatch):
    fed = []
    feed = HTMLParser.feed
    monkeypatch.setattr(HTMLParser, "feed", lambda self, data: (fed.append(data), feed(self, data))[1])
    H.parse_html("<table class=\"basic\">" + "<tr><td>1</td><td><a href=\"race/x\">Race</a></td></tr>" * 1000 + "</table>")
    assert sum(map(len, fed)) < 100
