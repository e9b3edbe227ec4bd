"""Language- and site-independent features for the leaf blocks of an HTML page.

Features cover a block's ancestor tags, the roles inferred from their tags and names, its position
relative to the densest text on the page, and its own length, link density and punctuation.
"""

import re
from functools import lru_cache
from itertools import pairwise

from cartcast.llm.chain_crf import FeatureSequence
from cartcast.llm.dom_blocks import Block, Dom, Element

CONTENT = "content"

# Tags, and keywords in ids, classes and ARIA roles, that commonly identify page regions.
ROLE_TAGS = {
    "article": CONTENT,
    "main": CONTENT,
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "search": "form",
}
ROLE_WORDS = {
    CONTENT: "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip topnav",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular recommended related secondary side sidebar trending",
    "notice": "alert consent cookie cookies dialog gdpr modal notice paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement adverts banner promo sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "sharing": "share sharing social",
    "comments": "comment commentlist comments discussion disqus replies reply respond",
}
_WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}

# Names such as "has-sidebar" or "tag-cookies" describe the page or its topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_STRUCTURAL_TAGS = frozenset(
    {*ROLE_TAGS, *"blockquote dl figure ol section table ul".split()}
)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_SENTENCE_ENDS = tuple('.!?…。！？।؟"”»')

# Marks any non-content role. A heading in an article's own header does not count as boilerplate.
BOILERPLATE = "furniture"
_IN_CONTENT = f"role:{CONTENT}"
_ARTICLE_HEADER = "article_header"

# Edge type from the previous block: start of page, same container, different container, or
# marked boilerplate on either side (where one label says little about the other).
NUM_EDGE_TYPES = 4
FIRST, SIBLING, APART, BY_FURNITURE = range(NUM_EDGE_TYPES)


def extract_block_features(dom: Dom) -> FeatureSequence:
    """Extract the features of each block and the edge types between consecutive blocks."""
    element_contexts = compute_element_contexts(dom)
    contexts = [element_contexts[block.holder.number] for block in dom.blocks]
    body_contexts = [context for context in set(contexts) if BOILERPLATE not in context]
    markers = [
        x
        for x in ("in:article", _IN_CONTENT)
        if any(x in context for context in body_contexts)
    ]
    lengths = [
        0 if BOILERPLATE in context else len(block.text) - block.linked_chars
        for block, context in zip(dom.blocks, contexts)
    ]
    containers = _find_block_containers(dom)
    max_length = max(lengths, default=0)
    total_length = sum(lengths)
    positions = _classify_block_positions(dom, containers, lengths)
    features = []
    for block, context, length, position, container in zip(
        dom.blocks, contexts, lengths, positions, containers
    ):
        tag = (
            f"none_{position}"
            if container == block.element.number
            else block.element.tag
        )
        block_features = [*context, *_text_features(block, tag, dom.title)]
        if BOILERPLATE not in context:
            marker_state = ",".join(
                marker if marker in context else f"not_{marker}"
                for marker in markers[:1]
            )
            block_features += [
                position,
                f"{position}:{marker_state}",
                *(f"not_{x}" for x in markers if x not in context),
            ]
        if _ARTICLE_HEADER in context and block.element.tag not in _HEADINGS:
            block_features.append("byline")
        if length == max_length > 0:
            block_features += ["longest", f"alone:{length == total_length}"]
        features.append(block_features)
    edges = [
        (
            BY_FURNITURE
            if any(BOILERPLATE in context for context in pair)
            else APART if a != b else SIBLING
        )
        for pair, (a, b) in zip(pairwise(contexts), pairwise(containers))
    ]
    return FeatureSequence(features, [FIRST, *edges][: len(features)])


def compute_element_contexts(dom: Dom) -> list[frozenset[str]]:
    """Return each element's context features, including those inherited from its ancestors."""
    contexts = [frozenset({"bias"})]
    wrappers = _find_page_wrappers(dom)
    for element in dom.elements[1:]:
        context = contexts[element.parent]
        if element.names or element.tag in _STRUCTURAL_TAGS:
            context = _extend_context(
                context, element.tag, element.names, element.number in wrappers
            )
        contexts.append(context)
    return contexts


def is_declared_content(context: frozenset[str], element: Element) -> bool:
    """Return whether the markup places a block in an article, excluding boilerplate and bylines."""
    is_byline = _ARTICLE_HEADER in context and element.tag not in _HEADINGS
    return "in:article" in context and BOILERPLATE not in context and not is_byline


@lru_cache(maxsize=4096)
def _extend_context(
    outer: frozenset[str], tag: str, names: str, is_wrapper: bool
) -> frozenset[str]:
    words = _WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    roles = {_WORD_TO_ROLE.get(word.lower()) for word in words}
    if is_wrapper:
        roles &= {CONTENT}
    added = set()
    if tag in _STRUCTURAL_TAGS and not (is_wrapper and tag == "form"):
        roles.add(ROLE_TAGS.get(tag))
        added.add(f"in:{tag}")
    in_content = (
        outer & {"in:article", "in:main"} or CONTENT in roles and _IN_CONTENT in outer
    )
    if "header" in roles and in_content:
        roles.remove("header")
        added.add(_ARTICLE_HEADER)
    if boilerplate_roles := roles - {None, CONTENT}:
        return (
            outer
            | added
            | {BOILERPLATE, *(f"role:{role}" for role in boilerplate_roles)}
        )
    return outer | added | ({_IN_CONTENT} if CONTENT in roles else set())


def _find_page_wrappers(dom: Dom) -> set[int]:
    """Find page-level layout wrappers regardless of their names: ``<main>`` and its ancestors,
    and elements holding most of the page's text that are a form or contain an ``<h1>``.
    """
    char_counts = [0] * len(dom.elements)
    has_main = set()
    has_heading = set()
    for block in dom.blocks:
        char_counts[block.element.number] += len(block.text) - block.linked_chars
    half_total, wrappers = sum(char_counts) / 2, set()
    for element in dom.elements[:0:-1]:
        index = element.number
        char_counts[element.parent] += char_counts[index]
        if element.tag == "h1" or index in has_heading:
            has_heading.add(element.parent)
        if element.tag == "main" or index in has_main:
            has_main.update((index, element.parent))
        if char_counts[index] > half_total and (
            index in has_heading or element.tag == "form"
        ):
            wrappers.add(index)
    if has_heading or has_main:
        wrappers &= has_heading
    return wrappers | has_main


def _find_block_containers(dom: Dom) -> list[int]:
    """Return each block's container: its element if that holds other blocks, else the parent."""
    indices = [block.element.number for block in dom.blocks]
    containers = {block.element.parent for block in dom.blocks}
    containers.update(curr for prev, curr in pairwise(indices) if prev == curr)
    return [
        index if index in containers else dom.elements[index].parent
        for index in indices
    ]


def _classify_block_positions(
    dom: Dom, containers: list[int], lengths: list[int]
) -> list[str]:
    """Classify each block relative to the main container, whose children and grandchildren hold
    the most non-link text: directly in it, nested deeper, elsewhere in its parent, or far away.
    """
    scores = [0.0] * len(dom.elements)
    for container, length in zip(containers, lengths):
        scores[container] += length
        if container:
            scores[dom.elements[container].parent] += length / 2
    main = dom.elements[scores.index(max(scores))]
    anchors = {
        0: "far",
        main.parent: "near" if main.parent else "far",
        main.number: "deeper",
    }
    positions = [anchors[0]]
    for element in dom.elements[1:]:
        positions.append(anchors.get(element.number) or positions[element.parent])
    return [
        "direct" if container == main.number else positions[block.element.number]
        for block, container in zip(dom.blocks, containers)
    ]


def _text_features(block: Block, tag: str, title: str) -> tuple[str, ...]:
    text = block.text
    return _format_features(
        tag,
        min(len(text).bit_length(), 10),
        -(-4 * block.linked_chars // len(text)),
        text.endswith(_SENTENCE_ENDS),
        "©" in text or " | " in text or " · " in text,
        2 * len(text) > len(title) and text in title,
    )


@lru_cache(maxsize=4096)
def _format_features(*values: object) -> tuple[str, ...]:
    names = (
        "tag",
        "log_length",
        "linked_quarters",
        "ends_sentence",
        "has_divider",
        "is_title",
    )
    return tuple(f"{name}:{value}" for name, value in zip(names, values, strict=True))
