"""Synthetic labelled pages for teams that have no training data of their own yet.

Pages are generated from common layouts, with semantic tags, descriptive class names or neither. The
text is filler, since the model only uses structure and length features.
"""

import random
from collections.abc import Callable

from holdshort.llm.page_parts import PARTS

# Sampling weight of each passage type in an article.
_PASSAGE_WEIGHTS = {
    "paragraph": 24,
    "heading": 3,
    "list": 2,
    "quote": 1,
    "bare text": 1,
    "table": 1,
    "terms": 1,
    "section": 1,
    "interruption": 4,
}
_GENERIC_NAMES = (
    "box block a1 x clearfix left right module item panel grid list site".split()
)


def generate_starter_pages(count: int = 2000, seed: int = 7) -> list[tuple[str, str]]:
    """Generate synthetic (HTML, main text) pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).build() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._rng, self._lines = rng, []
        self._semantic = rng.choice([0.0, 0.5, 1.0, 1.0])
        self._longest = rng.choice([2, 5, 12, 40, 80, 150, 400])
        self._clutter = rng.choice([0.15, 0.3, 0.5])

    def build(self) -> tuple[str, str]:
        header = self._some(self._header, chance=0.6) + self._some(
            self._menu, chance=0.6
        )
        header += self._some(self._notice, self._advert)
        before = self._some(self._sidebar, self._advert, self._menu, chance=0.2)
        article = self._article() if self._chance(0.94) else ""
        after = self._some(
            self._comments, self._related, self._sidebar, self._advert, self._form
        )
        body = self._wrapped(before + self._wrapped(article, 0.2) + after, 0.4)
        footer = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        page = (
            article if self._chance(0.1) else self._wrapped(header + body + footer, 0.3)
        )
        return page, "\n".join(self._lines)

    def _article(self) -> str:
        title_tag = "h1" if self._chance(0.7) else "h2"
        title = (
            self._content(title_tag, min(self._longest, 12))
            if self._chance(0.75)
            else ""
        )
        body = "".join(
            self._passage() for _ in range(self._rng.choice([1, 1, 1, 2, 3, 5, 9, 14]))
        )
        if self._chance(0.05):
            body += "".join(self._content("p", self._longest) for _ in range(120))
        if self._chance(0.15):
            return title + body
        if self._chance(0.25):
            body = self._part("section", body, plain=0.3)
        boilerplate = self._some(
            self._related, self._footer, self._comments, self._form, chance=0.12
        )
        if title and self._chance(0.12):
            return f"<article><header>{title}</header>{body}{boilerplate}</article>"
        return self._part("article", title + body + boilerplate, plain=0.3)

    def _passage(self) -> str:
        match self._rng.choices(
            list(_PASSAGE_WEIGHTS), list(_PASSAGE_WEIGHTS.values())
        )[0]:
            case "paragraph":
                return self._content("p", self._longest)
            case "heading":
                return self._content(
                    self._rng.choice(["h2", "h3", "h4", "h5", "h6"]), 8
                )
            case "list":
                tag = self._rng.choice(["ul", "ol"])
                return (
                    f"<{tag}>{self._repeated(lambda: self._content('li', 20))}</{tag}>"
                )
            case "quote":
                tag, inner = self._rng.choice(
                    [("blockquote", "p"), ("figure", "figcaption")]
                )
                return f"<{tag}>{self._content(inner, 40)}</{tag}>"
            case "bare text":
                return self._content(self._rng.choice(["pre", "div", "blockquote"]), 60)
            case "table":
                rows = self._repeated(
                    lambda: f"<tr>{self._content('th', 3)}{self._content('td', 6)}"
                )
                return f"<table>{self._rng.choice(['', '<tbody>', '<thead>'])}{rows}</table>"
            case "terms":
                return f"<dl>{self._content('dt', 3)}{self._content('dd', 25)}</dl>"
            case "section":
                inner = self._content("h2", 8) + self._repeated(
                    lambda: self._content("p", 80)
                )
                return self._part("section", inner, plain=0.5)
        builders = [self._related, self._sidebar, self._notice, self._form, self._menu]
        build_boilerplate = (
            self._advert if self._chance(0.3) else self._rng.choice(builders)
        )
        return build_boilerplate() + self._content("p", self._longest)

    def _content(self, tag: str, max_words: int) -> str:
        self._lines.append(text := self._words(1, max_words))
        first, _, rest = text.partition(" ")
        if rest and self._chance(0.2):
            text = f'<a href="/">{first}</a> {rest}'
        return f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        tag = self._rng.choice(["h1", "h1", "div", "p", "span"])
        name = self._link(3) if self._chance(0.5) else self._words(1, 8)
        return self._part(
            "header", f"<{tag}>{name}</{tag}>" + self._some(self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2), plain=0.3)

    def _related(self) -> str:
        return self._part(
            "related", self._some(self._heading) + self._links(10), plain=0.3
        )

    def _sidebar(self) -> str:
        inner = self._some(self._heading, self._related, self._advert, self._form)
        return self._part("sidebar", inner + self._blurb(70))

    def _advert(self) -> str:
        inner = (
            self._link(10)
            if self._chance(0.2)
            else self._blurb(self._rng.choice([15, 90]))
        )
        return self._part("advert", inner, semantic=0.1)

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb(40) + self._link(2) * self._chance(0.4), 0.1
        )

    def _form(self) -> str:
        return self._part(
            "form", self._some(self._heading) + self._blurb(25) + "<input>", 0.7
        )

    def _comments(self) -> str:
        tag = self._rng.choice(["div", "div", "li", "article"])
        name = self._rng.choice(["comment", "comment", "comment-body", "reply", ""])
        max_words = self._rng.choice([15, 40, 120])

        def build_comment() -> str:
            return f'<{tag} class="{name}">{self._some(self._heading)}{self._blurb(max_words)}</{tag}>'

        thread = self._repeated(build_comment)
        if name and self._chance(0.15):
            return thread
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        outer_tag = self._rng.choice(["section", "div"])
        element_id = self._name("comments")
        return f'<{outer_tag} id="{element_id}">{self._some(self._heading)}{thread}</{outer_tag}>'

    def _footer(self) -> str:
        small_print = self._blurb(self._rng.choice([15, 90]))
        return self._part("footer", self._some(self._menu) + small_print)

    def _part(
        self, kind: str, inner: str, semantic: float | None = None, plain: float = 0
    ) -> str:
        """Wrap `inner` in an element identified by a semantic tag or a descriptive class name.

        If no semantic tag is chosen, the class name is also omitted with probability `plain`.
        """
        tag, css_class = "div", self._name(kind)
        if self._chance(self._semantic if semantic is None else semantic):
            tag = self._rng.choice(PARTS[kind][0].split())
            css_class = css_class * self._chance(0.2)
        elif self._chance(plain):
            css_class = ""
        extra_class = self._rng.choice(_GENERIC_NAMES) * self._chance(0.2)
        return f'<{tag} class="{css_class} {extra_class}">{inner}</{tag}>'

    def _wrapped(self, inner: str, chance: float) -> str:
        while self._chance(chance):
            inner = self._part("wrapper", inner, plain=0.3)
        return inner

    def _name(self, kind: str) -> str:
        return self._rng.choice(PARTS[kind][1].split())

    def _heading(self) -> str:
        tag = self._rng.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(1, 4)}</{tag}>"

    def _blurb(self, max_words: int) -> str:
        """Generate boilerplate text, sometimes with as many paragraphs as an article."""
        num_paragraphs = self._rng.choice([0, 0, 0, 1, 1, 1, 2, 4, 7])
        paragraphs = "".join(
            f"<p>{self._words(1, max_words)}</p>" for _ in range(num_paragraphs)
        )
        return paragraphs or self._words(2, max_words)

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeated(lambda: self._link(max_words) + " ")
        return f"<ul>{self._repeated(lambda: '<li>' + self._link(max_words))}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._rng.randint(min_words, max_words)
        return f"{self._rng.getrandbits(24):x}{' lorem' * (count - 1)}"

    def _repeated(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._rng.randint(1, 5)))

    def _some(self, *builders: Callable[[], str], chance: float | None = None) -> str:
        return "".join(
            builder() for builder in builders if self._chance(chance or self._clutter)
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
