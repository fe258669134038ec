"""Synthetic labelled pages for bootstrapping the extraction model until a crawl has its own labelled data.

Pages contain filler text in common site layouts, marked up with semantic tags, descriptive class names, or neither.
Filler text is sufficient because the model only uses structure, lengths and a few boilerplate phrases.
"""

import random
import string

_STYLES = ("semantic", "named", "bare")

# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "header": ("header", ["header", "site-header", "masthead", "top"]),
    "footer": ("footer", ["footer", "site-footer", "bottom", "legal"]),
    "sidebar": ("aside", ["sidebar", "widget-area", "right-rail"]),
    "related": ("aside", ["related", "related-posts", "share", "tags"]),
    "advert": ("div", ["ad", "advert", "banner", "sponsored", "promo"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "modal"]),
    "form": ("form", ["newsletter", "search", "signup"]),
    "comments": ("section", ["comments", "comment-list", "discussion"]),
    "comment": ("article", ["comment", "comment-body", "reply"]),
    "byline": ("footer", ["byline", "post-meta", "author"]),
    "heading": ("header", ["entry-header", "article-head", "title"]),
    "article": ("article", ["post", "article", "story", "entry"]),
    "body": ("div", ["entry-content", "article-body", "content", "text"]),
    "main": ("main", ["main", "content", "primary"]),
    "wrapper": ("div", ["wrapper", "container", "page", "row", "content-sidebar-wrap"]),
}


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(_STYLES)
        # Some sites use descriptive markup only for the article.
        self._article_style = (
            rng.choice(_STYLES) if self._style == "bare" else self._style
        )
        self.main_blocks: list[str] = []

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _filler(self, min_words: int, max_words: int) -> str:
        lengths = self._chance.choices(
            range(2, 9), k=self._chance.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        style = self._article_style if section == "article" else self._style
        if (
            style == "semantic"
            and tag not in ("div", "section")
            and self._sometimes(0.7)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            f"x{self._chance.randrange(999)}"
            if style == "bare"
            else self._chance.choice(class_names)
        )
        tag = tag if style == "semantic" or section == "form" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._filler(1, max_words)}</a>'
            for _ in range(self._chance.randint(1, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._sometimes(0.6)
            else " | ".join(links)
        )

    def _remark(self, phrase: str, max_words: int) -> str:
        text = f"{phrase if self._sometimes(0.5) else ''} {self._filler(2, max_words)}"
        return f"<p>{text}</p>" if self._sometimes(0.5) else text

    def _comment(self) -> str:
        author = (
            f'<div><a href="/">{self._filler(1, 2)}</a> says:</div>'
            * self._sometimes(0.6)
        )
        return self._part(
            "comment",
            author + self._remark("", 40 if self._article_style == "bare" else 250),
        )

    def _boilerplate(self, section: str) -> str:
        heading = f"<h3>{self._filler(1, 3)}</h3>" * self._sometimes(0.5)
        inner_html = {
            "menu": lambda: self._links(2),
            "header": lambda: f"<h1>{self._filler(1, 3)}</h1>" * self._sometimes(0.3)
            + self._remark("", 8)
            + self._boilerplate("menu") * self._sometimes(0.6),
            "footer": lambda: self._remark("&copy;", 30)
            + self._links(2) * self._sometimes(0.5),
            "sidebar": lambda: heading
            + self._remark("", 50)
            + self._links(6) * self._sometimes(0.7),
            "related": lambda: heading + self._links(8),
            "advert": lambda: self._remark("Advertisement", 25)
            + self._links(3) * self._sometimes(0.3),
            "notice": lambda: self._remark("We use cookies.", 40)
            + "<button>OK</button>" * self._sometimes(0.6),
            "form": lambda: heading
            + self._remark("Subscribe", 20)
            + "<input><button>Send</button>",
            "comments": lambda: heading
            + "".join(self._comment() for _ in range(self._chance.randint(1, 4))),
            "byline": lambda: self._remark("", 6)
            + self._links(2) * self._sometimes(0.4),
        }[section]()
        return self._part(section, inner_html)

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._boilerplate(section)
            for section in sections
            if self._sometimes(probability)
        )

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._filler(min_words, max_words)
        link_text = (
            f" {self._filler(1, 4)}"
            if tag in ("p", "li") and self._sometimes(0.2)
            else ""
        )
        self.main_blocks.append(text + link_text)
        special_cases = {"br": f"{text}<br>", "wrapped": f"<div><p>{text}</p></div>"}
        return special_cases.get(
            tag, f'<{tag}>{text}<a href="/">{link_text}</a></{tag}>'
        )

    def _blocks(self, tag: str, min_words: int, max_words: int) -> str:
        return "".join(
            self._block(tag, min_words, max_words)
            for _ in range(self._chance.randint(1, 3))
        )

    def _passage(self, paragraph_tag: str) -> str:
        element_builders = [
            lambda: self._block(self._chance.choice(["h2", "h3", "h4"]), 1, 8),
            lambda: "<{0}>{1}</{0}>".format(
                self._chance.choice(["ul", "ol"]), self._blocks("li", 2, 15)
            ),
            lambda: f"<blockquote>{self._blocks('p', 4, 40)}</blockquote>",
            lambda: f"<table><tbody><tr>{self._blocks('th', 1, 3)}<tr>{self._blocks('td', 1, 5)}</table>",
            lambda: f"<figure><img>{self._block('figcaption', 2, 12)}</figure>",
            lambda: f"<dl>{self._block('dt', 1, 3)}{self._block('dd', 3, 20)}</dl>",
            lambda: self._block("pre", 3, 30),
        ]
        passage = self._block(
            paragraph_tag, *self._chance.choice([(1, 6), (5, 25), (20, 90), (20, 90)])
        )
        if self._sometimes(0.3):
            passage += self._chance.choice(element_builders)()
        inline_boilerplate = (
            ("related", "form")
            if self._style == "bare"
            else ("advert", "related", "form", "sidebar")
        )
        return (
            passage
            + self._some(0.04, *inline_boilerplate)
            + f"<div>{self._links(3)}</div>" * self._sometimes(0.04)
        )

    def _body(self) -> str:
        paragraph_tag = self._chance.choice(["p"] * 6 + ["div", "br", "wrapped"])
        count = self._chance.choice(
            [3, 5, 8] if self._article_style == "bare" else [1, 2, 4, 8]
        )
        passages = [self._passage(paragraph_tag) for _ in range(count)]
        if self._sometimes(0.2):
            tag = "section" if self._style == "semantic" else 'div class="part"'
            halves = "".join(passages[: count // 2]), "".join(passages[count // 2 :])
            return "".join(f"<{tag}>{half}</{tag.split()[0]}>" for half in halves)
        return "".join(passages)

    def _article(self) -> str:
        has_markup_hints = self._style != "bare"
        title = (
            self._block("h1", 2, 12) + self._some(0.3 * has_markup_hints, "byline")
            if self._sometimes(0.9)
            else ""
        )
        if title and self._sometimes(0.3):
            title = self._part("heading", title)
        body = (
            self._part("body", self._body()) if self._sometimes(0.4) else self._body()
        )
        trailing_html = self._some(
            0.2 * has_markup_hints, "byline", "related", "comments"
        )
        if self._sometimes(0.1):
            return title + self._part("article", body + trailing_html)
        return (
            title + body + trailing_html
            if self._sometimes(0.1 * has_markup_hints)
            else self._part("article", title + body + trailing_html)
        )

    def page(self) -> str:
        if self._sometimes(0.06):
            return self._passage(self._chance.choice(["p", "div", "br"]))
        content = (
            self._some(0.25, "menu", "advert")
            + self._article()
            + self._some(0.3, "related", "comments", "form")
        )
        if self._sometimes(0.5):
            content = self._part("main", content)
        content = self._some(0.2, "sidebar") + content + self._some(0.4, "sidebar")
        for _ in range(self._chance.choice([0, 0, 1, 2])):
            content = self._part("wrapper", content)
        leading_html = self._some(0.5, "notice", "header", "menu", "advert")
        return f"<html><body>{leading_html}{content}{self._some(0.2, 'advert')}{self._some(0.85, 'footer')}</body></html>"


def generate_synthetic_pages(count: int = 500, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs. The output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    generators = [_PageGenerator(rng) for _ in range(count)]
    return [
        (generator.page(), "\n".join(generator.main_blocks)) for generator in generators
    ]
