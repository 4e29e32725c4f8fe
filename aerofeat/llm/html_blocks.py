"""The leaf blocks of an HTML page: stretches of text with the elements around them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav "
    "ol option p pre search section select summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is not text of the page.
HIDDEN_TAGS = frozenset("head script style template noscript textarea title svg math iframe object".split())
_RAW_TAGS = frozenset("script style textarea title iframe".split())
#: Any other element, or text, ends an open head.
_HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of the same group, and what shields outer ones.
_REPLACES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
_SHIELDS = frozenset("ul ol menu dl table select body".split())
_ENDS_P = BLOCK_TAGS - {"body", "html", "button", "label", "option", "select", "td", "th", "tr", "caption", "li", "dd", "dt"} | {"li", "dd", "dt"}

#: Comment, declaration or tag at a place that opens one.  A quote that never ends is an ordinary sign.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/><]*+)((?>(?:[^>"']|"[^"]*"|'[^']*')*)|[^>]*)>""", re.DOTALL)
#: The same behind the last ">" of a page, where no tag can end.
_UNENDED = re.compile(r"<!--.*|<[!?].*", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Block:
    """One leaf block: text with single spaces, block tags around it, their class and id words."""

    text: str
    tag: str  # the innermost one
    tags: frozenset[str]
    names: frozenset[str]
    link_chars: int


def _next_markup(html: str, at: int, last: int) -> re.Match | None:
    """The first comment, declaration or tag from ``at`` on; ``last`` is where the last ">" stands."""
    while (at := html.find("<", at)) >= 0:
        if found := (_MARKUP if at < last else _UNENDED).match(html, at):
            return found
        at += 1
    return None


def leaf_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order.  Unclosed and misplaced tags are put up with.

    The time is in proportion to the length, however many elements stay open.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = []
    around: list[str] = []  # the open block tags
    open_tags, open_names = Counter(), Counter()
    parts: list[str] = []
    links = hidden = link_chars = 0
    at, end, last = 0, len(html), html.rfind(">")

    def flush() -> None:
        nonlocal link_chars
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, around[-1] if around else "", BLOCK_TAGS & open_tags.keys(), frozenset(open_names), link_chars))
        parts.clear()
        link_chars = 0

    def close(depth: int) -> None:
        nonlocal links, hidden
        for tag, names in stack[depth:]:
            links -= tag == "a"
            hidden -= tag in HIDDEN_TAGS
            if tag in BLOCK_TAGS:
                around.pop()
            for counter, gone in ((open_tags, (tag,)), (open_names, names)):
                for name in gone:
                    counter[name] -= 1
                    if not counter[name]:
                        del counter[name]
        del stack[depth:]

    while at < end:
        found = _next_markup(html, at, last)
        text = html[at:found.start() if found else end]
        if stack and stack[-1][0] == "head" and text.strip():
            close(len(stack) - 1)
        if text and not hidden:
            parts.append(unescape(text))
            link_chars += len(text) if links > 0 else 0
        if not found:
            break
        at = found.end()
        if found.re is _UNENDED or not found[2]:
            continue
        tag = found[2].lower()
        if tag in BLOCK_TAGS:
            flush()
        elif tag in ("br", "img", "input"):
            parts.append(" ")
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1) if tag in open_tags else ():
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        if stack and stack[-1][0] == "head" and tag not in _HEAD_TAGS:
            close(len(stack) - 1)
        if tag in _RAW_TAGS:  # its content is no markup
            stop = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = stop.start() if stop else end
        if tag in _VOID_TAGS:
            continue
        if tag == "body":  # whatever the head left open
            close(next((i for i, (open_tag, _) in enumerate(stack) if open_tag == "head"), len(stack)))
        ends = ("p",) if tag in _ENDS_P else ()
        ends += _REPLACES.get(tag, ())
        for depth in range(len(stack) - 1, -1, -1) if any(tag in open_tags for tag in ends) else ():
            if stack[depth][0] in ends:
                close(depth)
                break
            if stack[depth][0] in _SHIELDS or stack[depth][0] == "button":
                break
        names = frozenset(w for m in _NAMES.findall(found[3]) for w in _WORDS.findall("".join(m).lower())) if found[3] else frozenset()
        stack.append((tag, names))
        open_tags[tag] += 1
        open_names.update(names)
        if tag in BLOCK_TAGS:
            around.append(tag)
        links += tag == "a"
        hidden += tag in HIDDEN_TAGS
    flush()
    return blocks
