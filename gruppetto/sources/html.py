"""A small element tree for stored web pages, built with the standard library.

Spark's ``xpath`` functions need well-formed XML, which stored HTML rarely is,
so pages are read with ``html.parser`` inside the page pass (see
``gruppetto.sources.pages``).  This module only builds the tree and answers
the few structural questions the extractors ask: elements by tag, class or
id, descendants, direct children, siblings and text.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})
# Elements whose content HTMLParser may read as text, whatever tags it seems to hold.
TEXT_TAGS = frozenset({"iframe", "noembed", "noframes", "noscript", "plaintext", "script", "style",
                       "textarea", "title", "xmp"})
# Text up to a tag, and the tag, in the spelling that almost all tags of a page have.
_PLAIN = re.compile(r'([^<]*)<(/?)([a-z][a-z0-9]*+)((?:[ \n]+[a-z][a-z0-9-]*+="[^"<>&]*+")*+)>')
_ATTRIBUTE = re.compile(r'([a-z][a-z0-9-]*)="([^"]*)"')


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def elements(self) -> list[Element]:
        """Direct child elements, in document order."""
        return [c for c in self.children if type(c) is Element]

    def descendants(self):
        """All elements below this one, in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack.extend([c for c in reversed(node.children) if type(c) is Element])

    def find_all(self, tag: str | None = None, cls: str | None = None,
                 id_: str | None = None) -> list[Element]:
        return [e for e in self.descendants()
                if (tag is None or e.tag == tag) and (cls is None or e.has_class(cls))
                and (id_ is None or e.attrs.get("id") == id_)]

    def find(self, tag: str | None = None, cls: str | None = None,
             id_: str | None = None) -> Element | None:
        for e in self.descendants():
            if ((tag is None or e.tag == tag) and (cls is None or e.has_class(cls))
                    and (id_ is None or e.attrs.get("id") == id_)):
                return e
        return None

    def text(self) -> str:
        """All text below this element, concatenated."""
        if len(self.children) == 1 and type(self.children[0]) is str:
            return self.children[0]
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def next_element(self) -> Element | None:
        """The next sibling element, if any."""
        if self.parent is None:
            return None
        siblings = self.parent.elements()
        for i, sib in enumerate(siblings):
            if sib is self:
                return siblings[i + 1] if i + 1 < len(siblings) else None
        return None

    def has_ancestor_class(self, name: str) -> bool:
        node = self.parent
        while node is not None:
            if node.has_class(name):
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        # Close up to the nearest open element of this tag; stray end tags are ignored.
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def read(self, html: str) -> None:
        """Read a whole page.

        Plainly written tags are read here, several times faster than by ``feed``, which gets
        every other stretch of the page; the tree is the same as if it got all of it."""
        at, end = 0, len(html)
        while at < end:
            at = self._read_plain(html, at)
            size = 1
            while at < end:
                # Up to a tag's begin, so that no text is cut in two.  A stretch that ends inside
                # a comment or script goes on, each time twice as long.
                tag = html.find(">", max(html.find("<", at), at + size))
                until = html.find("<", tag) if tag >= 0 else -1
                until = end if until < 0 else until
                self.feed(html[at:until])
                at, size = until, 2 * (size + until - at)
                if not self.rawdata and self.cdata_elem is None:
                    break
        self.close()

    def _read_plain(self, html: str, at: int) -> int:
        """Read plainly written tags from ``at`` on; returns where the first other one begins."""
        match, stack = _PLAIN.match, self.stack
        while (found := match(html, at)) is not None:
            text, closing, tag, attrs = found.groups()
            if tag in TEXT_TAGS and not closing:
                break
            if text:
                stack[-1].children.append(unescape(text) if "&" in text else text)
            if not closing:
                node = Element(tag, dict(_ATTRIBUTE.findall(attrs)) if attrs else {}, stack[-1])
                stack[-1].children.append(node)
                if tag not in VOID_TAGS:
                    stack.append(node)
            elif stack[-1].tag == tag and len(stack) > 1:
                stack.pop()
            else:
                self.handle_endtag(tag)
            at = found.end()
        return at


def parse_html(html: str | None) -> Element:
    """Element tree of a page; an empty document for null input."""
    builder = _TreeBuilder()
    if html:
        builder.read(html)
    return builder.root
