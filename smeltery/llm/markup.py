"""Extract visible text, title, meta tags and links from possibly malformed HTML in one linear pass."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)
# The attribute that holds each element's URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}

# Unclosed constructs match to the end of the page, which avoids backtracking.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|template|title)(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_NUMBER = re.compile(r"&#\d{100,};?")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse a page. Its text is the title followed by one line per block, excluding scripts, styles and comments."""
    leading_text, *parts = _MARKUP.split(html)
    lines = [[leading_text]]
    title = None
    metas = []
    links = []
    anchor_parts = []
    anchors = []
    for hidden_tag, content, tag, attributes, tail_text in zip(
        *[iter(parts)] * (_MARKUP.groups + 1)
    ):
        name = (tag or hidden_tag or "").lower()
        if name in ("a", "/a"):
            anchor_parts = []
        if name.lstrip("/") in BLOCK_ELEMENTS:
            lines.append([])
        elif name == "title" and title is None:
            title = _normalize_text(content)
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name in LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[name])
        ):
            links.append(
                {"path": f"{name.upper()}@/{LINK_ATTRIBUTES[name]}", "url": url}
            )
            if name == "a":
                anchors.append((links[-1], anchor_parts))
        if tail_text:
            lines[-1].append(tail_text)
            anchor_parts.append(tail_text)
    for link, anchor_parts in anchors:
        link["text"] = _normalize_text("".join(anchor_parts))
    text = "\n".join(
        filter(
            None, [title, *(_normalize_text("".join(line)) for line in lines if line)]
        )
    )
    return Page(text, title, metas, links)


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): _normalize_text("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(markup))
    }


def _normalize_text(text: str) -> str:
    """Unescape character references and collapse whitespace."""
    if "&" in text:
        text = unescape(_OVERLONG_NUMBER.sub("\ufffd", text))
    return " ".join(text.split())
