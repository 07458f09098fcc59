"""Generate a small synthetic training set for users who have no labelled pages.

Pages are assembled from common web page components in three markup styles: semantic HTML5 elements, ``div``s with
descriptive class names, and plain ``div``s. The text is random filler, since no feature depends on the actual words.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

# Maps each page component to its HTML5 tag (if any) and a typical class name.
_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "sidebar": ("aside", "sidebar"),
    "related": ("aside", "related"),
    "comments": (None, "comments"),
    "footer": ("footer", "footer"),
    "main": ("main", "content"),
    "article": ("article", "post"),
}
_STYLES = ("html5", "named", "plain")


class _PageWriter:
    """Generates one synthetic page and records which blocks are main text."""

    def __init__(self, rng: Random, style: str):
        self.random = rng
        self.style = style
        self.main_text = []
        self.longest_paragraph, self.most_paragraphs = rng.choice(
            [(40, 2), (160, 7), (160, 7)]
        )

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(f"w{self.random.randrange(100_000)}" for _ in range(count))

    def wrap(self, component: str, inner: str, may_be_plain: bool = True) -> str:
        tag, css_class = _MARKUP[component]
        if may_be_plain and (self.style == "plain" or self.sometimes(0.15)):
            return f"<div>{inner}</div>"
        return (
            f"<{tag}>{inner}</{tag}>"
            if tag and self.style == "html5"
            else f'<div class="{css_class}">{inner}</div>'
        )

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.sometimes(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def main_block(
        self, tag: str, min_words: int, max_words: int, link_chance: float = 0.0
    ) -> str:
        text = inner = self.words(min_words, max_words)
        if self.sometimes(link_chance):
            anchor = self.words(1, 12)
            text, inner = f"{text} {anchor}", f'{text} <a href="/">{anchor}</a>'
        self.main_text.append(text)
        return f"{inner}<br>" if tag == "br" else f"<{tag}>{inner}</{tag}>"

    def passage(self, tag: str) -> str:
        """Generate a paragraph, optionally followed by a list, blockquote, table or other embedded component."""
        word_range = (1, 15) if self.sometimes(0.3) else (15, self.longest_paragraph)
        paragraph = self.main_block(tag, *word_range, link_chance=0.2)
        match self.random.randrange(24):
            case 0 | 1:
                return f"{paragraph}<ul>{''.join(self.main_block('li', 1, 20) for _ in range(3))}</ul>"
            case 2:
                return paragraph + self.main_block("blockquote", 4, 50)
            case 3:
                return f"{paragraph}<table><tr>{''.join(self.main_block('td', 1, 5) for _ in range(4))}</table>"
            case 4 | 5:
                return paragraph + self.wrap(
                    "advert", self.words(2, 40), may_be_plain=False
                )
            case 6 if self.style != "plain":
                return paragraph + self.main_block("p", 1, 2, link_chance=1)
            case 7 if self.style != "plain":
                return f"{paragraph}<div>{self.main_block('p', 1, 30)}{self.main_block('div', 1, 10)}</div>"
            case 8 | 9:
                sidebar = f"<h3>{self.words(1, 5)}</h3><p>{self.words(5, 60)}</p>"
                return paragraph + self.wrap("sidebar", sidebar, may_be_plain=False)
            case 10:
                return paragraph + self.wrap("related", self.links(8))
        return paragraph

    def section(self, tag: str, headed: bool) -> str:
        heading = self.main_block("h2", 1, 9) if headed else ""
        return heading + "".join(
            self.passage(tag)
            for _ in range(self.random.randint(1, self.most_paragraphs))
        )

    def article(self) -> str:
        title = (
            self.main_block("h1" if self.sometimes(0.85) else "h2", 2, 16)
            if self.sometimes(0.9)
            else ""
        )
        tag = self.random.choice(["p", "p", "p", "p", "div", "br"])
        sections = [
            self.section(tag, headed=index > 0)
            for index in range(self.random.randint(1, 3))
        ]
        body = "".join(
            map(
                self.random.choice(["{}"] * 6 + ["<section>{}</section>"]).format,
                sections,
            )
        )
        if self.sometimes(0.2):
            body += self.comments(may_be_plain=False)
        if title and self.style == "html5" and self.sometimes(0.4):
            return f"<article><header>{title}<p>{self.words(2, 8)}</p></header>{body}</article>"
        if title and self.sometimes(0.15):
            return f"<div>{title}{self.wrap('article', body)}</div>"
        return self.wrap("article", title + body)

    def comments(self, may_be_plain: bool = True) -> str:
        tag = "article" if self.style == "html5" and self.sometimes(0.3) else "div"
        authors = [
            self.link(2) if self.sometimes(0.5) else self.words(1, 5)
            for _ in range(self.random.randint(1, 5))
        ]
        template = self.random.choice(
            ["<{0}><div>{1}</div><p>{2}</p></{0}>"] * 2 + ["<{0}><p>{1} {2}</p></{0}>"]
        )
        posts = "".join(
            template.format(tag, author, self.words(4, 70)) for author in authors
        )
        return self.wrap(
            "comments",
            self.some_of(f"<h3>{self.words(1, 3)}</h3>") + posts,
            may_be_plain,
        )

    def some_of(self, *fragments: str) -> str:
        return "".join(fragment for fragment in fragments if self.sometimes(0.65))

    def page(self) -> tuple[str, str]:
        site_name = self.link(3) if self.sometimes(0.7) else self.words(1, 3)
        brand = self.random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>"]
        ).format(site_name)
        top = self.some_of(
            self.wrap(
                "notice", f"<p>{self.words(6, 45)} {self.some_of(self.link(3))}</p>"
            ),
            self.wrap("header", brand + self.some_of(f"<p>{self.words(2, 12)}</p>")),
            self.wrap("menu", self.links(3)),
            self.wrap("advert", self.words(2, 30)),
        )
        article = self.article() if self.sometimes(0.97) else ""
        form = f"<form><p>{self.words(3, 25)}</p><label>{self.words(1, 3)}</label><input></form>"
        main_content = article + self.some_of(
            self.wrap("related", self.links(10)), self.comments(), form
        )
        about = self.some_of(
            f"<h3>{self.words(1, 3)}</h3>", f"<p>{self.words(6, 60)}</p>"
        )
        bottom = self.some_of(
            self.wrap("sidebar", about + self.links(7)),
            self.wrap("advert", self.link(12)),
            self.wrap(
                "footer", self.some_of(self.links(3)) + f"<p>{self.words(3, 40)}</p>"
            ),
        )
        full_layout = (
            top
            + (self.wrap("main", main_content) if self.sometimes(0.5) else main_content)
            + bottom
        )
        body = full_layout if self.sometimes(0.95) else article
        return (
            f"<html><body>{f'<div>{body}</div>' if self.sometimes(0.4) else body}",
            "\n".join(self.main_text),
        )


def generate_example_pages(n_pages: int, seed: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        _PageWriter(rng, _STYLES[index % len(_STYLES)]).page()
        for index in range(n_pages)
    ]


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``(html, main_text)`` rows for ``train_block_tree``."""
    return spark.createDataFrame(
        generate_example_pages(n_pages, seed), "html string, main_text string"
    )
