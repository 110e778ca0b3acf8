"""Generate a small synthetic dataset of labelled web pages, to train the main-text classifier without your own labels.

Pages are built from common components and layouts, in four markup styles: semantic elements, divs with descriptive
class names, anonymous divs, and flat markup without containers. The classifier uses only counts and structure, so the
words are placeholder text.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_FILLER = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()

# Maps each page component to its semantic element, if any, and a typical class name.
_MARKUP = {
    "menu": ("nav", "menu"),
    "header": ("header", "site-header"),
    "footer": ("footer", "footer"),
    "sidebar": ("aside", "sidebar"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "related": (None, "related"),
    "comments": (None, "comments"),
    "main": ("main", "content"),
    "article": ("article", "post"),
}


def generate_sample_pages(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages, each with its ``html`` and expected ``main_text``."""
    pages = [
        generate_sample_page(Random(f"{seed}/{page_index}"))
        for page_index in range(count)
    ]
    columns = [pa.array([page[i] for page in pages], pa.string()) for i in range(2)]
    return spark.createDataFrame(pa.table(columns, ["html", "main_text"]))


def generate_sample_page(rng: Random) -> tuple[str, str]:
    generator = _PageGenerator(rng)
    return generator.page(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._dialect = rng.choice(["semantic", "named", "anonymous", "flat"])
        # Some pages have little or no boilerplate, and some render a few components as anonymous divs.
        self._clutter = rng.choice([0.15, 0.5, 1, 1])
        self._unmarked = rng.choice([0, 0, 0.25])
        self.main_text: list[str] = []

    def page(self) -> str:
        body = self._flat_body() if self._dialect == "flat" else self._boxed_body()
        return f"<html><body>{f'<div>{body}</div>' if self._chance(0.4) else body}</body></html>"

    def _flat_body(self) -> str:
        """Build a body without containers.

        Only the neighbouring blocks distinguish a caption or credit line from a short paragraph.
        """

        def build_links() -> str:
            return (
                self._link_list(6)
                if self._chance(0.5)
                else self._repeated(1, 3, self._inline_links)
            )

        def build_captioned_links() -> str:
            return (
                self._caption() if self._chance(0.5) else self._text(1, 3)
            ) + build_links()

        top = self._some(0.6, lambda: self._text(1, 4)) + build_links()
        bottom = self._repeated(1, 3, build_captioned_links) + self._some(
            0.8, lambda: self._text(3, 14)
        )
        return top + self._article() + bottom

    def _boxed_body(self) -> str:
        def maybe_build(probability: float, *builders: Callable[[], str]) -> str:
            return self._some(probability * self._clutter, *builders)

        main_column = self._article() + maybe_build(
            0.4, self._related, self._advert, self._comments, self._form
        )
        columns = [
            self._part("main", main_column) if self._chance(0.5) else main_column,
            maybe_build(0.6, self._sidebar),
        ]
        self._random.shuffle(columns)
        top = maybe_build(0.8, self._header, self._menu) + maybe_build(
            0.4, self._notice, self._advert
        )
        bottom = (
            maybe_build(0.2, self._advert, self._form)
            + maybe_build(1, self._footer)
            + maybe_build(0.2, self._notice)
        )
        if self._chance(0.15):
            top, bottom = (
                self._some(0.6, lambda: self._words(1, 40)) + cell
                for cell in (top, bottom)
            )
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row)
                for row in ([top], columns, [bottom])
            )
            return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        return top + "".join(columns) + bottom

    def _article(self) -> str:
        tag = "div" if self._chance(0.12) else "p"
        extras = (
            self._subheading,
            self._list,
            self._quotation,
            self._data_table,
            self._inline_links,
            self._inset,
        )
        num_paragraphs = self._random.choice([1, 1, 2, 3, 4, 6, 9, 14])
        paragraphs = [
            self._paragraph(tag) + self._some(0.04, *extras)
            for _ in range(num_paragraphs)
        ]
        if num_paragraphs > 3 and self._chance(0.2):
            paragraphs = [
                f"<section>{''.join(paragraphs[i : i + 3])}</section>"
                for i in range(0, num_paragraphs, 3)
            ]
        body = "".join(paragraphs) + (
            "" if self._dialect == "flat" else self._some(0.2, self._sign_off)
        )
        body = f"<div>{body}</div>" if self._chance(0.3) else body
        if self._chance(0.9):
            heading_tag = "h1" if self._chance(0.85) else "h2"
            title = self._words(1, 12)
            self.main_text.insert(0, title)
            header = f"<{heading_tag}>{title}</{heading_tag}>"
            if num_paragraphs > 1 and tag == "p" and self._chance(0.15):
                self.main_text.insert(1, f"{self._words(8, 50)}.")
                header = f"<div>{header}<p>{self.main_text[1]}</p></div>"
            body = header + body
        return (
            body
            if self._clutter < 0.5 and self._chance(0.2)
            else self._part("article", body)
        )

    def _paragraph(self, tag: str) -> str:
        words = (
            self._kept(1, 12) if self._chance(0.25) else self._kept(12, 130)
        ).split()
        if len(words) > 3 and self._chance(0.25):
            num_link_words = self._random.randint(1, min(8, len(words) - 2))
            words[1 : 1 + num_link_words] = [
                f'<a href="/">{" ".join(words[1 : 1 + num_link_words])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _sign_off(self) -> str:
        return f"<p>{self._kept(1, 4)}</p>" + self._some(0.7, self._inline_links)

    def _subheading(self) -> str:
        return f"<h3>{self._kept(1, 8)}</h3>"

    def _list(self) -> str:
        return (
            f"<ul>{self._repeated(2, 5, lambda: f'<li>{self._kept(1, 20)}</li>')}</ul>"
        )

    def _quotation(self) -> str:
        return f"<blockquote>{self._kept(4, 50)}</blockquote>"

    def _data_table(self) -> str:
        rows = self._repeated(
            2,
            3,
            lambda: f"<tr><td>{self._kept(1, 4)}</td><td>{self._kept(1, 12)}</td></tr>",
        )
        return f"<table>{rows}</table>"

    def _inline_links(self) -> str:
        return f"<div>{self._repeated(1, 4, lambda: self._link(1, 6), ' | ')}</div>"

    def _inset(self) -> str:
        return f'<div class="advert">{self._words(2, 25)}</div>'

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "div"])
        site_name = self._link(1, 3) if self._chance(0.6) else self._words(1, 3)
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>" + self._some(0.5, lambda: self._text(3, 14)),
        )

    def _menu(self) -> str:
        return self._part(
            "menu", self._link_list(2) if self._chance(0.6) else self._inline_links()
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._text(8, 55) + self._some(0.5, self._inline_links)
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._text(2, 35) + self._some(0.4, self._inline_links)
        )

    def _related(self) -> str:
        return self._part("related", self._caption() + self._link_list(10))

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _sidebar(self) -> str:
        blurbs = self._repeated(0, 2, lambda: self._text(6, 50))
        return self._part(
            "sidebar",
            self._caption() + blurbs + self._some(0.8, lambda: self._link_list(7)),
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._link(1, 2) if self._chance(0.5) else self._words(1, 2)
            text = self._text(2, 70) if self._chance(0.8) else self._text(70, 400)
            return f"<div><div>{author} {self._words(1, 4)}</div>{text}</div>"

        return self._part(
            "comments",
            self._some(0.8, self._caption) + self._repeated(1, 6, build_comment),
        )

    def _form(self) -> str:
        return (
            f"<form>{self._text(2, 20)}<label>{self._words(1, 3)}</label><input></form>"
        )

    def _footer(self) -> str:
        small_print = self._some(
            0.3, lambda: self._repeated(1, 3, lambda: f"<p>{self._words(5, 70)}</p>")
        )
        return self._part(
            "footer",
            self._some(0.5, self._inline_links) + self._text(3, 40) + small_print,
        )

    def _part(self, name: str, content: str) -> str:
        element, class_name = _MARKUP[name]
        if self._dialect == "flat":
            return content
        if self._dialect == "anonymous" or self._chance(self._unmarked):
            return f"<div>{content}</div>"
        if self._dialect == "semantic" and element:
            return f"<{element}>{content}</{element}>"
        return f'<div class="{class_name}">{content}</div>'

    def _link_list(self, max_words: int) -> str:
        return f"<ul>{self._repeated(2, 7, lambda: f'<li>{self._link(1, max_words)}</li>')}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        tag = self._random.choice(["p", "div"])
        return f"<{tag}>{self._words(min_words, max_words)}</{tag}>"

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate and record a main-text block. The trailing full stop ensures it never equals a boilerplate block."""
        self.main_text.append(f"{self._words(min_words, max_words)}.")
        return self.main_text[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_FILLER, k=self._random.randint(min_words, max_words))
        )

    def _repeated(
        self,
        min_count: int,
        max_count: int,
        builder: Callable[[], str],
        separator: str = "",
    ) -> str:
        return separator.join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
