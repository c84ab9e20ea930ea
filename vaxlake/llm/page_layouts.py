"""Generate synthetic training pages for the block labeller, with no manual annotation.

Crawled text is inserted into random layouts in common styles: semantic elements, divs with
descriptive class names, or no markup hints. Labels are known by construction. All page sections
sample from the same text, so the model learns from structure and context regardless of language.
"""

import random
from collections.abc import Sequence
from html import escape

from vaxlake.llm.html_blocks import MARKERS, Block, parse_leaf_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Unicode private-use character that tags article blocks so they can be identified after parsing.
_ARTICLE_SENTINEL = "\ue000"
_STYLE_WEIGHTS = {"semantic": 0.3, "named": 0.2, "mixed": 0.2, "bare": 0.3}
_PASSAGE_TAG_WEIGHTS = {
    "p": 14,
    "h2": 2,
    "li": 1,
    "td": 1,
    "blockquote": 1,
    "figcaption": 1,
    "div": 2,
}
_BODY_TEMPLATES = (
    '<div class="entry-content">{}</div>',
    '<div class="content">{}</div>',
)
_TITLE_TEMPLATES = ("<header>{}</header>", '<div class="post-header">{}</div>')
_LINK_TEMPLATES = (
    "<li><a>{}</a></li>",
    "<a>{}</a> | ",
    "<div><a>{}</a></div>",
    "<td><a>{}</a></td>",
)
_MISLEADING_WRAPPERS = (
    "<form>{}</form>",
    '<div id="main">{}</div>',
    '<div class="content-sidebar-wrap">{}</div>',
)
_WRAPPER_TAGS = (
    "article",
    'article class="{}"',
    'div class="content"',
    'div class="{}-content"',
    "li",
)
_FALLBACK_WORDS = "some plain words to fill a page with when the crawl has none".split()


def generate_synthetic_pages(
    texts: Sequence[str], n_pages: int, seed: int = 0
) -> list[LabelledPage]:
    """Generate `n_pages` pages as (blocks, labels) pairs, with article blocks labelled True."""
    words = " ".join(texts).replace(_ARTICLE_SENTINEL, "").split() or _FALLBACK_WORDS
    rng = random.Random(seed)
    pages = []
    for style in rng.choices(
        list(_STYLE_WEIGHTS), list(_STYLE_WEIGHTS.values()), k=n_pages
    ):
        blocks = parse_leaf_blocks(_LayoutGenerator(rng, words, style).page())
        labels = [_ARTICLE_SENTINEL in block.text for block in blocks]
        pages.append(
            (
                [
                    b._replace(text=b.text.replace(_ARTICLE_SENTINEL, ""))
                    for b in blocks
                ],
                labels,
            )
        )
    return pages


class _LayoutGenerator:
    """Generates random HTML for a single page."""

    def __init__(self, rng: random.Random, words: Sequence[str], style: str):
        self._rng = rng
        self._words = words
        self._style = style
        self._busy = rng.choice([0, 0.5, 1, 1, 1.3])
        self._has_title = self._chance(0.75)

    def page(self) -> str:
        top = self._clutter(
            ["notice", "header", "menu", "advert", "form", "sidebar"], 0.4
        )
        aside = self._clutter(["related", "comment", "advert", "sidebar", "form"], 0.3)
        bottom = self._clutter(
            ["sidebar", "menu", "footer", "footer", "notice", "hidden"], 0.3
        )
        if self._style == "bare" or self._chance(0.1):
            middle = (
                self._maybe("<div>{}</div>", self._article(marked=False), 0.6) + aside
            )
        elif self._chance(0.25):
            middle = (
                self._stray()
                + self._part("main", self._article() + aside)
                + self._stray()
            )
        else:
            article = self._part("article", self._article())
            if self._chance(0.5):
                breadcrumbs = self._clutter(["menu"], 0.2)
                article = self._part("main", breadcrumbs + article + aside)
                aside = ""
            middle = self._stray() + article + aside + self._stray()
        body = self._maybe("<div>{}</div>", top + middle + bottom, 0.4)
        if self._style != "bare" and self._has_title:
            body = self._maybe(self._rng.choice(_MISLEADING_WRAPPERS), body, 0.2)
        table_prob = 0.2 if self._style == "bare" else 0.02
        return self._maybe("<table><tr><td>{}</table>", body, table_prob)

    def _article(self, marked: bool = True) -> str:
        title = f"<h1>{self._text(1, 14, True)}</h1>" if self._has_title else ""
        n_passages = self._rng.randint(
            1, self._rng.choices([2, 9, 100], [30, 67, 3])[0]
        )
        insert_roles = [
            "advert",
            "related",
            "sidebar",
            "form",
            "notice",
            "menu",
            "hidden",
            "control",
        ]
        insert_prob = 0.02 if self._style != "bare" else 0
        body = "".join(
            self._passage(marked) + self._clutter(insert_roles, insert_prob)
            for _ in range(n_passages)
        )
        if not marked:
            return title + self._maybe("<div>{}</div>", body, 0.2)
        if self._chance(0.25):
            body = self._rng.choice(_BODY_TEMPLATES).format(body)
        if self._chance(0.3):
            title = self._rng.choice(_TITLE_TEMPLATES).format(title)
        body = self._maybe("<section>{}</section>", body, 0.2)
        return title + body + self._clutter(["footer", "related", "comment"], 0.15)

    def _passage(self, marked: bool) -> str:
        """Generate an article passage. In a marked-up article, it may be one word or just a link."""
        tag = self._rng.choices(
            list(_PASSAGE_TAG_WEIGHTS), list(_PASSAGE_TAG_WEIGHTS.values())
        )[0]
        if tag in ("li", "td"):
            min_words = 1 if marked else 4
            items = self._repeat(
                1, 5, lambda: f"<{tag}>{self._text(min_words, 20, True)}</{tag}>"
            )
            return (
                f"<ul>{items}</ul>"
                if tag == "li"
                else f"<table><tr>{items}</tr></table>"
            )
        short_prob = 0.3 if marked else 0.15 * (tag == "p")
        is_short = tag in ("h2", "figcaption") or self._chance(short_prob)
        text = self._text(1, 9, True) if is_short else self._text(10, 70, True)
        if marked and self._chance(0.05):
            text = f"<a>{text}</a>"
        elif self._chance(0.2):
            text += f" <a>{self._text(1, 5)}</a> {self._text(1, 20, True)}"
        return (
            f"{text}<hr>"
            if tag == "div" and self._chance(0.3)
            else f"<{tag}>{text}</{tag}>"
        )

    def _clutter(self, roles: Sequence[str], probability: float) -> str:
        selected_roles = [
            role for role in roles if self._chance(probability * self._busy)
        ]
        if self._style == "bare":
            wrapper = self._rng.choice(["<div>{}</div>", "<center>{}</center>"])
            return "".join(
                wrapper.format(self._unmarked(role)) for role in selected_roles[:3]
            )
        self._rng.shuffle(selected_roles)
        return "".join(self._part(role, self._filling(role)) for role in selected_roles)

    def _unmarked(self, role: str) -> str:
        """Generate boilerplate with no markup hints, using prose only if a title marks the article."""
        if role == "menu" or not self._has_title or self._chance(0.35):
            return self._links() + self._stray()
        heading = f"<h3>{self._text(1, 4)}</h3>" if self._chance(0.4) else ""
        if role == "comment":
            return heading + self._repeat(
                1, 5, lambda: f"<div>{self._stray()}{self._prose()}</div>"
            )
        body = self._prose() if self._chance(0.6) else self._text(3, 40)
        return heading + body + (self._links() if self._chance(0.3) else "")

    def _filling(self, role: str) -> str:
        if role == "menu" and self._chance(0.8):
            return self._links()
        if role == "control" or self._chance(0.25):
            return self._text(1, 30)
        level = 1 if self._chance(0.7 if role == "header" else 0.1) else 3
        heading = (
            f"<h{level}>{self._text(1, 6)}</h{level}>" if self._chance(0.5) else ""
        )
        if role == "header" and self._chance(0.5):
            return heading + self._part("menu", self._links())
        if role in ("comment", "sidebar", "related", "advert") and self._chance(0.5):
            # These sections often look like small articles themselves.
            wrapper_tag = self._rng.choice(_WRAPPER_TAGS).format(role)
            return heading + self._repeat(
                1,
                4,
                lambda: f"<{wrapper_tag}>{self._prose()}</{wrapper_tag.split()[0]}>",
            )
        extra = (
            f"<label>{self._text(1, 4)}</label>" if role == "form" else self._links()
        )
        body = heading + self._prose() + (extra if self._chance(0.4) else "")
        return self._maybe(f'<div class="{role}-content">{{}}</div>', body, 0.15)

    def _prose(self) -> str:
        tag = self._rng.choices(
            ["p", "div", "blockquote", "td", "figure"], [8, 3, 1, 1, 1]
        )[0]
        return self._repeat(1, 2, lambda: f"<{tag}>{self._text(1, 70)}</{tag}>")

    def _links(self) -> str:
        template = self._rng.choice(_LINK_TEMPLATES)
        max_words = self._rng.choice([1, 3, 9])
        return self._repeat(1, 6, lambda: template.format(self._text(1, max_words)))

    def _stray(self) -> str:
        """Occasionally generate non-article content that has no identifying markup."""
        if not self._chance(0.3):
            return ""
        if self._style == "bare":
            return f"<div>{self._text(1, 7)}</div>"
        return f"<div>{self._rng.choice([self._prose, self._links])()}</div>"

    def _part(self, role: str, inner_html: str) -> str:
        tags, class_names = (options.split() for options in MARKERS[role])
        if tags and self._chance({"semantic": 1, "mixed": 0.5}.get(self._style, 0)):
            return f"<{tags[0]}>{inner_html}</{tags[0]}>"
        prefixes = ["", "main-", "" if role in ("header", "main") else "post-"]
        (prefix,) = self._rng.choices(prefixes, [8, 1, 1])
        return (
            f'<div class="{prefix}{self._rng.choice(class_names)}">{inner_html}</div>'
        )

    def _text(self, min_words: int, max_words: int, in_article: bool = False) -> str:
        text = escape(
            " ".join(
                self._rng.choices(
                    self._words, k=self._rng.randint(min_words, max_words)
                )
            )
        )
        full_stop = "." if self._chance(0.7 if max_words > 9 else 0.2) else ""
        return _ARTICLE_SENTINEL * in_article + text + full_stop

    def _repeat(self, min_count: int, max_count: int, generate_html) -> str:
        return "".join(
            generate_html() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _maybe(self, wrapper: str, inner_html: str, probability: float) -> str:
        return wrapper.format(inner_html) if self._chance(probability) else inner_html

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
