"""Parse HTML into leaf text blocks and extract features from each block's tag path and words."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vaxlake.llm.arrays import split_words, to_utf8_buffer

# Elements that don't end a block of text.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
HIDDEN_TAGS = (
    "script style title textarea noscript noframes iframe template svg".split()
)

# Elements that group related blocks.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)

# Tag path markers as (tags, keywords). Each is set by a listed tag, or a keyword in a class, id or role.
MARKERS = {
    "article": ("article", "article entry post story"),
    "main": ("main", "main content primary"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb crumb pagination pager toc skip toolbar",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer foot contentinfo copyright colophon legal"),
    "sidebar": ("aside", "sidebar side aside widget rail complementary"),
    "notice": (
        "dialog",
        "notice cookie consent gdpr alert popup modal overlay dialog paywall disclaimer",
    ),
    "advert": (
        "",
        "ad advert advertisement advertising adsbygoogle banner promo sponsor sponsored",
    ),
    "form": ("form fieldset", "form newsletter subscribe signup login search"),
    "control": ("button label select option legend", "btn button"),
    "comment": ("", "comment reply replies respond discussion feedback"),
    "related": ("", "related recommended share sharing social tag trending popular"),
    "hidden": ("", "hidden"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p", ""),
    "list": ("ul ol li dl dt dd", ""),
    "table": ("table tr td th caption", ""),
    "quote": ("blockquote pre", ""),
    "figure": ("figure figcaption", ""),
    "division": ("div section", ""),
    "link": ("a", ""),
}
MARKER_BITS = {name: 1 << bit for bit, name in enumerate(MARKERS)}
# The markers before `title` describe the semantic role of a page region.
ROLE_MASK = MARKER_BITS["title"] - 1

WORD_BUCKETS = 32
N_FEATURES = 2 * len(MARKERS) + WORD_BUCKETS + 8

_TAG_BITS = {
    tag: MARKER_BITS[name]
    for name, (tags, _) in MARKERS.items()
    for tag in tags.split()
}
_WORD_BITS = {
    word + plural: MARKER_BITS[name]
    for name, (_, words) in MARKERS.items()
    for word in words.split()
    for plural in ("", "s")
}
# Classes such as `has-sidebar` or `tag-news` don't describe the role of the element itself.
_QUALIFIER_RE = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_](?!list|cloud|links)\S*", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""([^<]+)
    | <({"|".join(HIDDEN_TAGS)})(?![^\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\2(?![^\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*+>?
    | (<)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
_MAX_CLOSE_SEARCH_DEPTH = 16


class Block(NamedTuple):
    """A run of text between block-level tags.

    `path` is the marker bitmask of all ancestors, and `nearest` holds the role markers of the closest
    ancestor that has any. `box` is the id of the closest container, which is nested in `depth` - 1
    others. `link_share` is the link density: the fraction of the text inside links.
    """

    text: str
    path: int
    nearest: int
    box: int
    depth: int
    link_share: float


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed.

    Any string is accepted. As in a browser, end tags may be missing, and unmatched ones are ignored.
    """
    blocks: list[Block] = []
    text_runs: list[tuple] = []
    stack, open_counts = [("", 0, 0, 0, 0)], {}

    def pop_to_depth(depth: int) -> None:
        while len(stack) > depth:
            open_counts[stack.pop()[0]] -= 1

    for token_id, (text, _, is_end, tag, attributes, bracket) in enumerate(
        _TOKEN_RE.findall(html), 1
    ):
        tag = tag.lower()
        if not tag or tag == "br":
            if visible_text := " " if tag else text or bracket:
                text_runs.append((visible_text, *stack[-1][1:]))
            continue
        is_block = tag not in INLINE_TAGS
        if is_block and text_runs:
            blocks += _build_block(text_runs)
            text_runs = []
        if is_end:
            if open_counts.get(tag):
                pop_to_depth(
                    next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)
                )
            continue
        if is_block:
            pop_to_depth(_depth_after_implied_end_tags(tag, stack))
        if tag not in VOID_TAGS:
            markers = _TAG_BITS.get(tag, 0)
            if attributes and tag not in ("html", "body"):
                markers |= _parse_attribute_markers(attributes)
            _, path, nearest_role, container_id, depth = stack[-1]
            if tag in CONTAINER_TAGS:
                container_id, depth = token_id, depth + 1
            stack.append(
                (
                    tag,
                    path | markers,
                    markers & ROLE_MASK or nearest_role,
                    container_id,
                    depth,
                )
            )
            open_counts[tag] = open_counts.get(tag, 0) + 1
    return blocks + _build_block(text_runs)


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block and `N_FEATURES` columns."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return np.zeros((0, N_FEATURES), np.float32)
    texts, paths, nearest_roles, _, _, link_shares = zip(*blocks)
    markers = (
        np.array([paths, nearest_roles]).T[:, :, None] >> np.arange(len(MARKERS)) & 1
    )
    words = split_words(*to_utf8_buffer(pa.array(texts, pa.large_string())))
    n_words = np.diff(words.bounds)
    bucket_indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, n_words)
    bucket_indices += (words.hashes() % np.uint64(WORD_BUCKETS)).view(np.int64)
    bucket_counts = np.bincount(
        bucket_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    scaled_length = np.minimum(np.log1p(n_words) / 4, 1)
    ends_sentence = [text[-1] in ".!?。" for text in texts]
    structural_features = [
        row for page in pages for row in _iter_structural_features(page)
    ]
    vectors = (
        markers.reshape(len(blocks), -1),
        structural_features,
        bucket_counts / n_words[:, None],
    )
    return np.column_stack(
        [*vectors, scaled_length, link_shares, ends_sentence]
    ).astype(np.float32)


def _iter_structural_features(page: Sequence[Block]) -> Iterator[tuple]:
    """Yield each block's container and depth changes from the previous block, and its container's features."""
    non_link_chars: Counter = Counter()
    for block in page:
        non_link_chars[block.box] += len(block.text) * (1 - block.link_share)
    max_chars = max(non_link_chars.values(), default=0) or 1
    title_containers = {
        block.box for block in page if block.path & MARKER_BITS["title"]
    }
    for previous, block in zip([*page[:1], *page], page):
        transitions = (
            block.box != previous.box,
            block.depth > previous.depth,
            block.depth < previous.depth,
        )
        yield *transitions, non_link_chars[
            block.box
        ] / max_chars, block.box in title_containers


def _build_block(text_runs: Sequence[tuple]) -> list[Block]:
    decoded = []
    path = -1
    nearest_role = -1
    n_chars = 0
    n_link_chars = 0
    for text, run_path, run_role, _, _ in text_runs:
        decoded.append(text := unescape(text))
        if not text.isspace():
            # An inline element's markers apply only if it wraps the whole block.
            if run_path & path == run_path:
                nearest_role = run_role
            path &= run_path
            n_chars += len(text)
            n_link_chars += len(text) if run_path & MARKER_BITS["link"] else 0
    block_text = " ".join("".join(decoded).split())
    return (
        [
            Block(
                block_text,
                path,
                nearest_role & path,
                *text_runs[0][3:],
                n_link_chars / n_chars,
            )
        ]
        if block_text
        else []
    )


def _depth_after_implied_end_tags(tag: str, stack: list[tuple]) -> int:
    """Return the stack depth after `tag` closes an open paragraph or a previous list item, cell or row."""
    siblings, scope_boundaries = _IMPLIED_END_TAGS.get(tag, ((), ()))
    depth = len(stack)
    for index in range(
        len(stack) - 1, max(len(stack) - _MAX_CLOSE_SEARCH_DEPTH, 0), -1
    ):
        open_tag = stack[index][0]
        if open_tag in siblings:
            return index
        if open_tag == "p":
            depth = index
        elif open_tag in scope_boundaries or not (siblings or open_tag in INLINE_TAGS):
            break
    return depth


def _parse_attribute_markers(attributes: str) -> int:
    markers = 0
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD_RE.findall(_QUALIFIER_RE.sub("", value)):
                markers |= _WORD_BITS.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            markers |= MARKER_BITS["hidden"]
    return markers
