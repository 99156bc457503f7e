"""Cut HTML into leaf blocks of text, each with the elements around it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"<!--(?s:.*?)(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is never shown as text of the page.
HIDDEN = frozenset("head script style noscript template iframe svg object textarea select".split())
# Of these, the ones whose content is plain text up to the end tag; without one they reach to the end of the page.
RAW = frozenset("script style iframe textarea".split())
# What can stand in a head: anything else begins the body, as the tags between them may be left out.
_HEAD = re.compile(
    r"(?:\s+|<!--(?s:.*?)-->"
    r"|<(title|script|style|noscript|template)(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>(?s:.*?)</\1(?=[\s/>])[^>]*>"
    r"|</?(?:meta|link|base)(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>)*+", re.I)
_UNCLOSED_IN_HEAD = re.compile(r"<(?:title|script|style|noscript|template)(?=[\s/>])", re.I)
# A slash at the end of an unquoted value belongs to the value.
_VALUE_WITH_SLASH = re.compile(r"=\s*[^\s\"']*/\Z")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A start tag ends open elements of these names up to the nearest list, table or section.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table".split())
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    path: tuple[tuple[str, tuple[str, ...]], ...]  # name of every element around it, with the parts of its class, id and role


def _labels(attributes: str) -> tuple[str, ...]:
    return tuple(x for found in _NAMES.findall(attributes) for x in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", found).lower())) if attributes else ()


def page_blocks(html: str) -> list[Block]:
    """The page's visible text in order: references decoded, white space runs one space, blocks without text left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, at, links = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append(Block(text, linked, tuple(stack)))
            parts.clear()
        linked = 0

    def pop(to: int) -> None:
        nonlocal links
        links -= sum(name == "a" for name, _ in stack[to:])
        del stack[to:]

    def take(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text))
            if links:
                linked += len(text)

    while found := _MARKUP.search(html, at):
        take(html[at : found.start()])
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if name not in INLINE:
            flush()
        if found["close"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    pop(i)
                    break
                if name in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if name == "br":
            parts.append(" ")
        if name == "svg" and found["attributes"].endswith("/") and not _VALUE_WITH_SLASH.search(found["attributes"]):
            continue
        if name == "head" and not _UNCLOSED_IN_HEAD.match(html, body := _HEAD.match(html, at).end()):
            at = body
            continue
        if name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>" + (r"|(?=<body[\s>])" if name == "head" else ""), re.I).search(html, at)
            at = end.end() if end else len(html) if name in RAW else at
            continue
        if name in CLOSES_P:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p":
                    pop(i)
                    break
                if stack[i][0] not in INLINE:
                    break
        for i in range(len(stack) - 1, -1, -1) if name in ENDS else ():
            if stack[i][0] in SCOPES:
                break
            if stack[i][0] in ENDS[name]:
                pop(i)
        if name not in VOID:
            stack.append((name, _labels(found["attributes"])))
            links += name == "a"
    take(html[at:])
    flush()
    return blocks
