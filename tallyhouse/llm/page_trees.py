"""Parse web pages into trees of block elements with text leaves, and extract node features."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from html.parser import HTMLParser

import numpy as np

from tallyhouse.llm.tree_model import Forest, group_nodes_by_depth

# Block elements, grouped by the feature they share. Other elements do not split a text run.
BLOCK_TAGS = {
    "text": "",
    "page": "",
    "box": "div section center details hgroup",
    "article": "article",
    "main": "main",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption caption summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "header": "header",
    "margin": "nav menu aside footer dialog address",
    "form": "form fieldset legend",
}
# Elements whose contents are not rendered as readable text.
HIDDEN_TAGS = set(
    "script style title template noscript noframes svg iframe object canvas audio video "
    "select datalist textarea button".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Keywords in class, id and role attributes that hint at an element's purpose.
HINT_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "banner": "banner head header masthead",
    "furniture": (
        "ad ads adsense adv advert advertisement advertising adverts alert aside bio breadcrumb "
        "breadcrumbs byline complementary consent contentinfo cookie cookies copyright dialog "
        "disclaimer foot footer gdpr legal login menu meta modal nav navbar navigation newsletter "
        "notice overlay pager pagination popular popup promo recommended related search share "
        "sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar "
        "topbar trending widget"
    ),
    "comments": "comment commentlist comments discussion disqus feedback replies reply responses",
}
HINT_TAGS = {
    "content": "article main",
    "banner": "header",
    "furniture": "nav menu aside footer dialog form",
}

TEXT, PAGE = 0, 1
_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(BLOCK_TAGS.values()) for tag in tags.split()
}
_HINT_BITS = {name: 1 << index for index, name in enumerate(HINT_KEYWORDS)}
_HINT_BY_WORD = {
    word: _HINT_BITS[name]
    for name, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_HINT_BY_TAG = {
    tag: _HINT_BITS[name] for name, tags in HINT_TAGS.items() for tag in tags.split()
}
_BOILERPLATE_MASK = _HINT_BITS["furniture"] | _HINT_BITS["comments"]
# Skip names such as "has-sidebar" or "tag-cookies", which do not describe the element itself.
_NAME_WORD = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits; truncated to eight, they are still out of range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class PageTrees(HTMLParser):
    """Parsed nodes of a batch of pages, in document order. Tolerates unclosed and unmatched tags."""

    def __init__(self, pages: Iterable[str]):
        super().__init__()
        self.texts: list[str] = []
        self._nodes: list[tuple] = []
        for page in pages:
            self._read(page)
        columns = np.array(self._nodes, np.int64).reshape(-1, 5).T
        self.parents, self.depths, self.kinds, self.hints, self.linked = columns
        self.pages = np.cumsum(self.parents < 0) - 1
        self.roots = np.flatnonzero(self.parents < 0)[self.pages]

    def _read(self, page: str) -> None:
        self.reset()
        # Stack of open elements: (tag, parent node of its children, their depth, hidden flag).
        self._open = [("", len(self._nodes), 1, False)]
        self._open_tags = Counter()
        self._run, self._run_linked, self._in_link = [], 0, False
        self._nodes.append((-1, 0, PAGE, 0, 0))
        self.texts.append("")
        self.feed(
            _LONG_CHAR_REFERENCE.sub(r"&#\1", page.removeprefix("\N{BYTE ORDER MARK}"))
        )
        self.close()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in ("html", "head", "body"):
            return
        hints, hidden = _read_attributes(attrs) if attrs else (0, False)
        kind = _KIND_BY_TAG.get(tag)
        if kind:
            self._in_link &= self._open[-1][0] != "p"
            while (
                last_tag := self._open[-1][0]
            ) == "p" or last_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
        elif (
            hints & _BOILERPLATE_MASK
            and tag not in HIDDEN_TAGS
            and not self._open_tags["pre"]
        ):
            # Treat inline boilerplate such as an ad as a block, but not comments in highlighted code.
            kind = _KIND_BY_TAG["div"]
        self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)

        _, node, depth, parent_hidden = self._open[-1]
        if kind and not (parent_hidden or hidden):
            self._end_run()
            self._nodes.append((node, depth, kind, hints | _HINT_BY_TAG.get(tag, 0), 0))
            self.texts.append("")
            node, depth = len(self._nodes) - 1, depth + 1
        elif not (kind or hidden or tag in HIDDEN_TAGS or self._open_tags[tag]):
            return
        self._open.append(
            (tag, node, depth, parent_hidden or hidden or tag in HIDDEN_TAGS)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "p":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1][3]:
            self._run.append(data)
            self._run_linked += self._in_link and len(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do; some Python versions would raise an error."""
        return self.parse_bogus_comment(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip the base class's line number tracking, which is unused here."""
        return j

    def _close_last(self) -> str:
        tag, node, _, _ = self._open[-1]
        if node != self._open[-2][1]:
            self._end_run()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                _, node, depth, _ = self._open[-1]
                self._nodes.append(
                    (node, depth, TEXT, 0, min(self._run_linked, len(text)))
                )
                self.texts.append(text)
            self._run, self._run_linked = [], 0


def _read_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    hints, hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value:
            for word in _NAME_WORD.findall(value):
                hints |= _HINT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or ""):
            hidden = True
    return hints, hidden


def as_forest(trees: PageTrees) -> Forest:
    """Build a `Forest` whose node features are independent of vocabulary and language."""
    parents, roots = trees.parents, trees.roots
    char_counts = np.fromiter(map(len, trees.texts), np.int64, len(parents))
    non_link_chars = char_counts - trees.linked
    ends_sentence = [
        text.rstrip("\"'”»)")[-1:] in (".", "!", "?", "。") for text in trees.texts
    ]
    longest_run = aggregate_descendants(trees, non_link_chars, np.maximum)
    char_counts, non_link_chars, sentence_counts = (
        aggregate_descendants(trees, np.array(values))
        for values in (char_counts, non_link_chars, ends_sentence)
    )
    run_counts, paragraph_counts, title_counts, article_counts = (
        aggregate_descendants(trees, trees.kinds == kind)
        for kind in (
            TEXT,
            _KIND_BY_TAG["p"],
            _KIND_BY_TAG["h1"],
            _KIND_BY_TAG["article"],
        )
    )

    # "post-footer" is not content, but a form or "content-sidebar-wrap" may just be a page wrapper.
    content_bit = _HINT_BITS["content"]
    is_mixed = (trees.hints == content_bit | _HINT_BITS["furniture"]) & (
        article_counts == article_counts[roots]
    )
    is_wrapper = ((title_counts > 0) | is_mixed) & (
        2 * non_link_chars > non_link_chars[roots]
    )
    is_wrapper |= (run_counts == run_counts[roots]) & (paragraph_counts > 1)
    own_hints = trees.hints & np.where(
        is_wrapper,
        content_bit,
        np.where(trees.hints & _BOILERPLATE_MASK, ~content_bit, -1),
    )
    inherited_hints = np.append(
        _aggregate_ancestors(trees, own_hints, np.bitwise_or), 0
    )[parents]
    nearest_hints = _aggregate_ancestors(
        trees, own_hints, lambda parent, child: np.where(child, child, parent)
    )

    is_candidate = (inherited_hints | own_hints) & _BOILERPLATE_MASK == 0
    candidate_chars = aggregate_descendants(
        trees, non_link_chars * (is_candidate & (trees.kinds == TEXT))
    )
    max_content_chars = aggregate_descendants(
        trees, candidate_chars * (own_hints & content_bit > 0), np.maximum
    )
    max_child_chars = np.zeros(len(parents) + 1, np.int64)
    np.maximum.at(max_child_chars, parents, candidate_chars)
    titles_seen = np.cumsum(trees.kinds == _KIND_BY_TAG["h1"])

    features = [
        np.ones(len(parents)),
        *(trees.kinds == kind for kind in range(len(BLOCK_TAGS))),
        *(
            hints & bit > 0
            for hints in (own_hints, inherited_hints, nearest_hints)
            for bit in _HINT_BITS.values()
        ),
        ~is_candidate,
        max_content_chars > 0,
        (inherited_hints & content_bit == 0)
        & (max_content_chars == 0)
        & (max_content_chars[roots] > 0),
        _is_outside_main_article(
            trees,
            candidate_chars
            + (title_counts > 0) * (candidate_chars > 0) * candidate_chars[roots],
        ),
        np.log1p(non_link_chars) / 4 - 1,
        np.log1p(longest_run) / 4 - 1,
        np.minimum(np.log1p(paragraph_counts), 2),
        char_counts == 0,
        1 - (non_link_chars + 1) / (char_counts + 1),
        sentence_counts / np.maximum(run_counts, 1),
        candidate_chars / np.maximum(candidate_chars[roots], 1),
        (candidate_chars == char_counts[roots]) & (candidate_chars > 0),
        candidate_chars == max_child_chars[parents],
        max_child_chars[:-1] / np.maximum(candidate_chars, 1),
        title_counts > 0,
        (titles_seen == titles_seen[roots])
        & (title_counts == 0)
        & (title_counts[roots] > 0),
    ]
    return Forest(np.array(features, np.float32).T, parents, trees.depths)


def aggregate_descendants(
    trees: PageTrees, values: np.ndarray, combine: np.ufunc = np.add
) -> np.ndarray:
    """Aggregate `values` over each node's subtree, including the node itself."""
    totals = values.astype(np.int64)
    for nodes in reversed(group_nodes_by_depth(trees.depths)[1:]):
        combine.at(totals, trees.parents[nodes], totals[nodes])
    return totals


def _aggregate_ancestors(
    trees: PageTrees, values: np.ndarray, combine: Callable
) -> np.ndarray:
    totals = values.copy()
    for nodes in group_nodes_by_depth(trees.depths)[1:]:
        totals[nodes] = combine(totals[trees.parents[nodes]], totals[nodes])
    return totals


def _is_outside_main_article(trees: PageTrees, scores: np.ndarray) -> np.ndarray:
    """Flag nodes that neither belong to nor contain their page's top-scoring `article` element."""
    scores = scores * (trees.kinds == _KIND_BY_TAG["article"])
    max_scores = aggregate_descendants(trees, scores, np.maximum)
    is_inside = _aggregate_ancestors(
        trees, scores == max_scores[trees.roots], np.logical_or
    )
    return (max_scores < max_scores[trees.roots]) & ~is_inside
