"""Synthetic labelled pages used as the default training data for the block classifier.

The pages combine common page sections in four markup styles: semantic tags, semantic class names,
plain divs, and no wrapper elements. The text is filler, since no feature depends on the vocabulary.
"""

import random

N_PAGES = 1_600

_TAGGED, _NAMED, _BOXED, _FLAT = _STYLES = range(4)

# Boilerplate section specs: (tag, class name, word count range, whether the items are links).
_MENU_BOILERPLATE = ("nav", "menu", (1, 3), True)
_LEADING_BOILERPLATE = (
    ("header", "masthead", (1, 10), False),
    ("dialog", "cookie-notice", (8, 40), False),
    ("aside", "advert", (2, 25), False),
)
_INLINE_BOILERPLATE = (
    ("aside", "advert", (2, 40), False),
    ("nav", "share", (1, 6), True),
)
_TRAILING_BOILERPLATE = (
    ("aside", "related", (3, 12), True),
    ("section", "comments", (2, 70), False),
    ("form", "newsletter", (2, 20), False),
    ("aside", "sidebar", (2, 50), False),
    ("footer", "footer", (3, 30), False),
)


def generate_example_pages(n_pages: int = N_PAGES) -> list[tuple[str, str]]:
    """Generate a deterministic list of (HTML, main text) pairs."""
    return [
        _PageBuilder(random.Random(seed), seed % len(_STYLES)).write()
        for seed in range(n_pages)
    ]


class _PageBuilder:
    def __init__(self, rng: random.Random, style: int) -> None:
        self._chance = rng
        self._style = style
        self._main = []

    def write(self) -> tuple[str, str]:
        leading_sections = [
            *self._some(_LEADING_BOILERPLATE, 0.5),
            *self._some((_MENU_BOILERPLATE,), 0.8),
        ]
        self._chance.shuffle(leading_sections)
        if self._sometimes(0.05):
            body = self._furniture(*_MENU_BOILERPLATE)
        elif self._sometimes(0.15):
            body = self._article()
        else:
            body = "".join(
                [
                    *leading_sections,
                    self._article(),
                    *self._some(_TRAILING_BOILERPLATE, 0.6),
                ]
            )
        return f"<html><body>{body}</body></html>", " ".join(self._main)

    def _article(self) -> str:
        # Without semantic markup an article is only identifiable by its length, so it must not be
        # very short or split across containers.
        is_semantic = self._style in (_TAGGED, _NAMED)
        max_words = self._chance.choice([4, 20, 150, 150]) if is_semantic else 150
        title = (
            self._content("h1", 1, 14)
            if max_words < 150 or self._sometimes(0.6)
            else ""
        )
        if is_semantic and self._sometimes(0.3):
            title = self._wrap(
                "header", "header", f"{title}<p>{self._words('by', 2, 6)}</p>"
            )
        parts = [
            self._content("p", 1, max_words) for _ in range(self._chance.randint(0, 7))
        ]
        parts += [
            self._content("p", max_words // 2, max_words),
            *self._some(_INLINE_BOILERPLATE, 0.3),
        ]
        if self._sometimes(0.4):
            heading = self._content("h2", 1, 8)
            items = "".join(self._content("li", 1, 15) for _ in range(3))
            parts += [heading, f"<ul>{items}</ul>"]
        parts.append(self._content("p", 1, max_words))
        if is_semantic and self._sometimes(0.4):
            parts = [f"<div>{part}</div>" for part in parts]
        return self._wrap("article", "post", title + "".join(parts))

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        text = markup = self._words("main", min_words, max_words)
        if text.count(" ") > 3 and self._sometimes(0.3):
            markup = f'{text} <a href="#">main main</a>'
            text += " main main"
        elif tag == "h1" and self._sometimes(0.2):
            markup = f'<a href="#">{text}</a>'
        self._main.append(text)
        return f"<{tag}>{markup}</{tag}>"

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, specs: tuple, probability: float) -> list[str]:
        return [
            self._furniture(*spec) for spec in specs if self._sometimes(probability)
        ]

    def _furniture(
        self, tag: str, class_name: str, word_range: tuple[int, int], has_links: bool
    ) -> str:
        item_template = (
            '<li><a href="#">{}</a></li>' if has_links else "<div><p>{}</p></div>"
        )
        if self._style == _FLAT and not has_links:
            # These sections are only identifiable by their short length and neighbouring blocks.
            return f"<p>{self._words('other', 1, 12)}</p>"
        n_items = (
            self._chance.randint(2, 6) if has_links else self._chance.randint(1, 2)
        )
        content = "".join(
            item_template.format(self._words("other", *word_range))
            for _ in range(n_items)
        )
        if has_links and self._sometimes(0.25):
            return f"<ul>{content}</ul>"
        if self._sometimes(0.4):
            content = f"<h3>{self._words('other', 1, 5)}</h3>{content}"
        use_plain_div = (
            tag,
            class_name,
            word_range,
            has_links,
        ) not in _INLINE_BOILERPLATE and self._sometimes(0.25)
        return (
            f"<div>{content}</div>"
            if use_plain_div
            else self._wrap(tag, class_name, content)
        )

    def _wrap(self, tag: str, class_name: str, content: str) -> str:
        if self._style == _FLAT:
            return content
        start_tag = (f'{tag} class="{class_name}"', f'div class="{class_name}"', "div")[
            self._style
        ]
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def _words(self, filler: str, min_words: int, max_words: int) -> str:
        """Generate filler text with a log-uniformly distributed word count."""
        return " ".join(
            [filler]
            * round(min_words * (max_words / min_words) ** self._chance.random())
        )
