"""Generate a small training set of labelled blocks from synthetic pages in common web layouts.

The classifier's features do not depend on which words a block contains. Article text therefore
repeats one placeholder word and boilerplate repeats another, and that word serves as the label.
"""

import random

import numpy as np

from deskclock.llm.html_blocks import extract_block_features, flatten

ARTICLE_WORD, OTHER_WORD = "story", "other"

# The semantic tag and typical class names for each page section.
PAGE_SECTIONS = {
    "header": ("header", ["header", "masthead", "site-header"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs"]),
    "notice": ("div", ["cookie-banner", "notice", "alert"]),
    "advert": ("div", ["ad", "promo", "sponsored"]),
    "sidebar": ("aside", ["sidebar", "related", "widget"]),
    "comments": ("section", ["comments", "discussion", "replies"]),
    "footer": ("footer", ["footer", "legal", "siteFooter"]),
    "main": ("main", ["content", "main"]),
    "article": ("article", ["post", "entry-content", "story", "text"]),
}

# Layouts annotate sections with tags, with class names, only outside the article, or not at all.
# The flat layout also omits nesting, leaving a block's text and neighbours as the only signals.
ANNOTATED_LAYOUTS = ["semantic", "named", "landmarks"]
LAYOUT_WEIGHTS = {
    "semantic": 2,
    "named": 1,
    "landmarks": 1,
    "bare": 1,
    "table": 1,
    "flat": 3,
}


def generate_labelled_blocks(
    pages: int = 800, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic pages and return block features and labels (True for article blocks)."""
    generator = _PageGenerator(seed)
    parsed_pages = [flatten(generator.page()) for _ in range(pages)]
    labels = [
        ARTICLE_WORD in block.text for page in parsed_pages for block in page.blocks
    ]
    return np.concatenate(
        [extract_block_features(page) for page in parsed_pages]
    ), np.array(labels)


class _PageGenerator(random.Random):
    def page(self) -> str:
        (self.layout,) = self.choices(
            list(LAYOUT_WEIGHTS), list(LAYOUT_WEIGHTS.values())
        )
        self.fullness = self.choice([0, 0.3, 0.6, 0.9])
        self.is_marked = self.layout in ANNOTATED_LAYOUTS
        max_words = 150 if self.is_marked else 14 if self.layout == "flat" else 40
        tag = self.choice(["h1", "div", "p"]) if self.is_marked else "div"
        title = f"<{tag}>{self.words(OTHER_WORD, 6)}</{tag}>"
        top = self.some(
            self.part("notice", self.text(OTHER_WORD, max_words)),
            self.part("header", title + self.some(self.links())),
            self.part("menu", self.links()),
            self.part("advert", self.text(OTHER_WORD, max_words)),
            self.stray_text(max_words),
        )
        teaser = f"<h3>{self.words(OTHER_WORD, 4)}</h3><p>{self.text(OTHER_WORD, max_words)}</p>"
        sidebar = self.some(self.part("sidebar", self.some(teaser) + self.links()))
        main_content = self.part("article", self.article()) + self.some(
            self.comments(max_words)
        )
        main_content = self.choice([main_content, self.part("main", main_content)])
        bottom = self.some(
            f"<form><p>{self.words(OTHER_WORD, 20)}</p><input></form>",
            self.part("footer", self.stray_text(14) + self.some(self.links())),
            self.stray_text(max_words),
        )
        middle = self.choice([main_content + sidebar, sidebar + main_content])
        return f"<html><body>{top}{middle}{bottom}</body></html>"

    def article(self) -> str:
        headline = f"<h1>{self.words(ARTICLE_WORD, 14)}</h1>"
        if self.layout == "semantic" and self.random() < 0.3:
            headline = f"<header>{headline}<p>{self.words(OTHER_WORD, 6)}</p></header>"
        tag = self.choices(["p", "div"], [19, 1] if self.layout == "flat" else [3, 1])[
            0
        ]
        passages = [self.passage(tag) for _ in range(self.choice([1, 1, 2, 4, 6, 9]))]
        if self.layout not in ("semantic", "named"):
            passages.insert(0, f"<{tag}>{self.text(ARTICLE_WORD, 200, 60)}</{tag}>")
        flat_body = "".join(passages)
        sections = ["".join(passages[:4]), "".join(passages[4:])]
        body_variants = [flat_body, flat_body, f"<div>{flat_body}</div>"]
        if self.is_marked:
            body_variants.append(
                "".join(f"<section>{section}</section>" for section in sections)
            )
        body = flat_body if self.layout == "flat" else self.choice(body_variants)
        return self.choice([headline, ""]) + body

    def passage(self, tag: str) -> str:
        def make_paragraph(max_words: int) -> str:
            return f"<{tag}>{self.text(ARTICLE_WORD, max_words)}</{tag}>"

        def make_items(item_tag: str) -> str:
            return "".join(
                f"<{item_tag}>{self.words(ARTICLE_WORD, 9)}</{item_tag}>"
                for _ in range(2)
            )

        inset_content = (
            self.some(f"<h3>{OTHER_WORD}</h3>") + f"<p>{self.text(OTHER_WORD, 30)}</p>"
        )
        inset = self.part(
            self.choice(["advert", "sidebar"]), inset_content + self.some(self.links())
        )
        passage_weights = {
            make_paragraph(160): 8,
            make_paragraph(8): 3,
            f"<h2>{self.words(ARTICLE_WORD, 8)}</h2>{make_paragraph(90)}": 2,
            f"<blockquote>{self.text(ARTICLE_WORD, 40)}</blockquote>": 1,
            f"<center>{self.text(ARTICLE_WORD, 25)}</center>": 2
            * (self.layout != "flat"),
            f"<ul>{make_items('li')}</ul>": 1,
            f"<table><tr>{make_items('td')}</tr></table>": 1,
            f"<div>{self.links()}</div>{make_paragraph(60)}": 1,
            inset + make_paragraph(70): self.is_marked,
        }
        return self.choices(list(passage_weights), list(passage_weights.values()))[0]

    def comments(self, max_words: int) -> str:
        author = f"<div><a href=/>{OTHER_WORD}</a></div>"
        texts = [self.text(OTHER_WORD, max_words) for _ in range(self.randint(1, 3))]
        comments = "".join(f"<div>{author}<p>{text}</p></div>" for text in texts)
        return self.part("comments", f"<h3>{OTHER_WORD}</h3>{comments}")

    def stray_text(self, max_words: int) -> str:
        max_words = 14 if self.layout == "landmarks" else max_words
        return f"<div>{self.text(OTHER_WORD, max_words)}</div>"

    def links(self) -> str:
        links = [
            f"<a href=/>{self.words(OTHER_WORD, 6)}</a>"
            for _ in range(self.randint(2, 3))
        ]
        return self.choice([" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])

    def part(self, name: str, content: str) -> str:
        tag, classes = PAGE_SECTIONS[name]
        is_main_content = name in ("main", "article")
        if is_main_content and self.layout == "flat":
            return content
        if self.layout == "table":
            return f"<table><tr><td>{content}</td></tr></table>"
        if not self.is_marked or name == "article" and self.layout == "landmarks":
            return f"<div>{content}</div>"
        tag = "div" if self.layout == "named" else tag
        return f'<{tag} class="{self.choice(classes)}">{content}</{tag}>'

    def some(self, *fragments: str) -> str:
        return "".join(
            fragment for fragment in fragments if self.random() < self.fullness
        )

    def text(self, word: str, max_words: int, min_words: int = 1) -> str:
        """Repeat ``word`` a random number of times, sometimes wrapping up to half in a link."""
        word_count = self.randint(min_words, max_words)
        linked_count = self.randint(0, word_count // 2) if self.random() < 0.3 else 0
        return (
            f"{word} " * (word_count - linked_count)
            + "<a href=/>"
            + f"{word} " * linked_count
            + "</a>"
        )

    def words(self, word: str, max_words: int) -> str:
        return " ".join([word] * self.randint(1, max_words))
