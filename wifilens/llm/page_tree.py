"""A small tree of a page's blocks, and the alignment of two such trees."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|math|select|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that start a block of text of their own; others are part of a line.
_BLOCKS = set("""address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
_SECTIONS = {"article", "body", "center", "div", "html", "main", "section", "table", "tbody", "td", "tr"}
_EMPTY = {"hr", "br", "img", "meta", "link", "input", "area", "base", "col", "embed", "source", "track", "wbr"}
_CLOSED_BY_NEXT = {"p": _BLOCKS, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"},
                   "th": {"td", "th", "tr"}, "tr": {"tr"}}
# Elements, and words in a class, id or role, that mark what surrounds an article.
_AROUND = {"nav", "aside", "form", "footer", "menu", "dialog", "button", "fieldset"}
_AROUND_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|login|menu|"
    r"nav\w*|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?:[^a-z]|$)", re.I)
# Of these, names of what others wrote: it differs from page to page as an article does, and still is none.
_OTHERS = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|comments?|promo\w*|replies|sponsor\w*)(?:[^a-z]|$)", re.I)
# Names such as has-sidebar tell how a page is laid out, not what the element holds.
_LAYOUT = re.compile(r"(?<![\w-])(?:has|with|without|no)[-_][\w-]+", re.I)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


@dataclass(slots=True)
class Node:
    """An element with blocks inside, or a piece of text if ``text`` is set."""

    tag: str
    around: bool = False            # belongs to a menu, footer, advert or the like
    article: bool = False           # inside an article or main element
    named: Node | None = None       # the element around it that only a name marks so, unless others wrote it
    children: list[Node] = field(default_factory=list)
    text: str = ""
    size: int = 0
    shape: int = 0
    mark: int = 0


def parse_page(page: str) -> Node:
    """The tree of a page; unclosed and stray tags are mended as browsers do."""
    root = Node("html")
    stack, line, at = [root], [], 0
    named: list[tuple[Node, bool]] = []

    def end_line() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            top = stack[-1]
            top.children.append(Node("#", top.around, top.article, text=text))
        line.clear()

    for token in _TOKEN.finditer(page):
        line.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            line.append(" ")
        if tag not in _BLOCKS:
            continue
        end_line()
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        while len(stack) > 1 and tag in _CLOSED_BY_NEXT.get(stack[-1].tag, ()):
            stack.pop()
        top = stack[-1]
        article = top.article or tag in ("article", "main")
        names = " ".join(_ATTRIBUTE.findall(token["attributes"]))
        node = Node(tag, top.around or tag in _AROUND or (tag == "header" and not article), article)
        if (names and not node.around and tag not in ("html", "body", "article", "main", "header", *_HEADINGS)
                and _AROUND_NAMES.search(names := _LAYOUT.sub(" ", names))):
            named.append((node, bool(_OTHERS.search(names))))
        top.children.append(node)
        if tag not in _EMPTY:
            stack.append(node)
    line.append(page[at:])
    end_line()
    if named:
        _mark_named(root, named)
    _measure(root)
    return root


def _mark_named(root: Node, named: list[tuple[Node, bool]]) -> None:
    """Counts elements with telling names as surroundings, unless they hold the article.

    That is the page's first article or main element, or else its main heading, if any, with most of the text.
    """
    order, rest = [], [root]
    while rest:
        order.append(node := rest.pop())
        rest.extend(reversed(node.children))
    body = next((n for n in order if n.tag in ("article", "main") and not n.around), None)
    title = min((n for n in order if n.tag in _HEADINGS and not n.around), key=lambda n: n.tag, default=None)
    total = sum(len(n.text) for n in order if not n.around)
    for node, others in sorted(named, key=lambda n: not n[1]):
        if node.around:
            continue
        inside, rest = [], [node]
        while rest:
            inside.append(n := rest.pop())
            rest.extend(n.children)
        if body is not None:
            holds = any(n is body for n in inside)
        else:
            holds = ((title is None or any(n is title for n in inside))
                     and 2 * sum(len(n.text) for n in inside if not n.around) > total)
        if not holds:
            for n in inside:
                if not n.around:
                    n.around, n.named = True, None if others else node


def leaves(node: Node) -> list[Node]:
    """Pieces of text in page order."""
    out, rest = [], [node]
    while rest:
        node = rest.pop()
        if node.text:
            out.append(node)
        rest.extend(reversed(node.children))
    return out


def heading_texts(node: Node) -> set[int]:
    """The texts in headings below an element."""
    found, rest = set(), [node]
    while rest:
        node = rest.pop()
        if node.tag in _HEADINGS:
            found.update(id(leaf) for leaf in leaves(node))
        rest.extend(node.children)
    return found


def _measure(root: Node) -> None:
    """Gives every element its size and two marks: of its tags, and of its tags and texts."""
    order, rest = [], [root]
    while rest:
        order.append(node := rest.pop())
        rest.extend(node.children)
    for node in reversed(order):
        node.size = 1 + sum(child.size for child in node.children)
        node.shape = hash((node.tag, *(child.shape for child in node.children)))
        node.mark = hash((node.tag, node.text, *(child.mark for child in node.children)))


def _shared_children(a: Node, b: Node) -> tuple[list[Node], list[Node]]:
    """Children of both that can repeat each other: single lines of text that only one side has never do."""
    is_line = lambda n: bool(n.text) or (len(n.children) == 1 and bool(n.children[0].text))
    ours, theirs = {n.mark for n in a.children}, {n.mark for n in b.children}
    return ([n for n in a.children if n.mark in theirs or not is_line(n)],
            [n for n in b.children if n.mark in ours or not is_line(n)])


def _anchors(rows: list[Node], columns: list[Node]) -> list[tuple[int, int]]:
    """The longest row of equal elements in order, among those that each side has once."""
    count = Counter(n.mark for n in rows), Counter(n.mark for n in columns)
    place = {n.mark: j for j, n in enumerate(columns) if count[1][n.mark] == 1}
    ends, chain, last = [], [], {}
    for i, node in enumerate(rows):
        j = place.get(node.mark) if count[0][node.mark] == 1 else None
        if j is not None:
            at = bisect_left(ends, j)
            ends[at:at + 1] = [j]
            chain[at:at + 1] = [i]
            last[i] = (chain[at - 1] if at else None, j)
    found, i = [], chain[-1] if chain else None
    while i is not None:
        found.append((i, last[i][1]))
        i = last[i][0]
    return found[::-1]


def _match_runs(rows: list[Node], columns: list[Node]) -> Iterator[tuple[Node, Node]]:
    """Matches two runs of alike siblings: equal ones first, and place by place what lies between."""
    score, same, i, j = 0, [], 0, 0
    for x, y in [*_anchors(rows, columns), (len(rows), len(columns))]:
        for left, right in zip(rows[i:x], columns[j:y]):
            gain, found = yield left, right
            score += gain
            same += found
        if x < len(rows):
            score += rows[x].size
            same += leaves(rows[x])
        i, j = x + 1, y + 1
    return score, same


def _match(a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
    """Yields pairs of children to be matched and returns the size of the common tree and its texts."""
    if a.tag != b.tag:
        return 0, []
    if a.mark == b.mark:
        return a.size, leaves(a)
    rows, columns = _shared_children(a, b)
    most = min(len(rows), len(columns))
    head = next((i for i in range(most) if rows[i].mark != columns[i].mark), most)
    tail = next((i for i in range(most - head) if rows[-1 - i].mark != columns[-1 - i].mark), most - head)
    equal = rows[:head] + rows[len(rows) - tail:]
    score, same = 1 + sum(n.size for n in equal), [leaf for n in equal for leaf in leaves(n)]
    left, right = ([list(run) for _, run in groupby(side[head:len(side) - tail], lambda n: (n.tag, n.shape))] for side in (rows, columns))
    best, gains = [[0] * (len(right) + 1)], {}
    for i, run in enumerate(left):
        now = [0]
        for j, other in enumerate(right):
            if run[0].tag == other[0].tag:
                gains[i, j] = yield from _match_runs(run, other)
            now.append(max(best[-1][j] + gains.get((i, j), (0,))[0], best[-1][j + 1], now[-1]))
        best.append(now)
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            same += gains[i, j][1]
    return score + best[-1][-1], same


def align(a: Node, b: Node) -> tuple[int, list[Node]]:
    """Tree matching: the size of a large common tree and the texts of ``a`` that ``b`` repeats in place.

    Children are matched in order, as in a longest common subsequence.  Siblings of one shape, such as the rows of a table,
    are matched as one run, so that time grows with a page's length.  Elements may be nested to any depth.
    """
    waiting, result = [_match(a, b)], None
    while waiting:
        try:
            pair = waiting[-1].send(result)
        except StopIteration as done:
            waiting.pop()
            result = done.value
        else:
            waiting.append(_match(*pair))
            result = None
    return result


def content_slot(root: Node, same: set[int]) -> Node:
    """The element that holds what varies: from the top down, the one child with nearly all varying text.

    An article or main element is never entered further, nor is an element left whose heading would stay behind.
    """
    def varying(node: Node) -> int:
        return sum(len(leaf.text) for leaf in leaves(node) if not leaf.around and id(leaf) not in same)

    node, total = root, varying(root)
    while node.tag not in ("article", "main"):
        inner = [child for child in node.children if child.tag in _SECTIONS and not child.around]
        sizes = [varying(child) for child in inner]
        if not inner or max(sizes) < 0.9 * total or not total:
            marked = [child for child in inner if child.tag in ("article", "main")]
            if len(marked) != 1:
                return node
            node = marked[0]
        else:
            chosen = inner[sizes.index(max(sizes))]
            if any(c is not chosen and not c.around and c.tag in ("h1", "h2") for c in node.children):
                return node
            node = chosen
        total = varying(node)
    return node
