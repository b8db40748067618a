"""Generate synthetic labelled pages to train the block labeller without hand-labelled data.

Passages from a bounded sample of the corpus are inserted into random page layouts, so the main text
of each page is known. The same passages fill articles, sidebars, adverts and comments. Markup
ranges from semantic tags, through ``div`` elements with descriptive classes, to no hints at all. As
on real sites, names can mislead: a body class may mention a sidebar, and a section id its subject.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from html import escape
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame

from accrete.llm.batches import to_batch
from accrete.llm.columns import sanitize_text
from accrete.llm.page_blocks import LABEL_ATTRIBUTE, read_page
from accrete.llm.sampling import sample_by_hash

_INLINE_ONLY_PATTERN = re.compile("(?:[^<]|</?(?:a|span)>)+")

# Common tags and class names for each page section.
_MARKUP = {
    "wrapper": (
        "div",
        "wrapper container page site layout row col inner grid wrap app has-sidebar",
    ),
    "main": ("main", "main content primary main-content site-content"),
    "article": (
        "article article main",
        "article post entry story content main main-content blog",
    ),
    "text": (
        "div section",
        "entry-content post-body article-body story-text prose text body",
    ),
    "title": ("header", "entry-header post-title headline title"),
    "header": ("header", "header site-header masthead topbar top brand logo hdr head"),
    "menu": (
        "nav",
        "menu nav navbar navigation main-menu breadcrumbs crumbs pagination pager links",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail secondary aside related recommended popular more",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo ftr",
    ),
    "notice": (
        "dialog",
        "cookie-banner consent gdpr notice alert popup modal overlay dialog paywall hidden",
    ),
    "advert": (
        "",
        "ad ad ads advert advertisement ad-slot banner sponsor sponsored promo promotion"
        " werbung anzeige publicite publicidad",
    ),
    "form": ("form", "newsletter subscribe signup search login form contact"),
    "tools": (
        "footer aside",
        "share social sharing tags byline meta post-meta author-bio toolbar",
    ),
    "comments": (
        "",
        "comments comments comment-list discussion responses replies reviews feedback thread"
        " kommentare commentaires comentarios reacties",
    ),
    "comment": (
        "article div li",
        "comment comment-body reply response review user-comment cmt",
    ),
}
# Modifier classes that mention a section on an element that is not that section.
_MODIFIER_CLASS_TEMPLATES = (
    "has-{} no-{} with-{} tag-{} category-{} {}-open {}-left {}-right {}-fixed".split()
)
_BOILERPLATE_SECTIONS = (
    "header menu sidebar footer notice advert form tools comments".split()
)
# Common article section ids, derived from their headings.
_SUBJECTS = """introduction background methods results discussion conclusion related-work reviews
    responses feedback social-impact legal-status popular-culture notes sources""".split()
# Typical text for each boilerplate section.
_BOILERPLATE_TEXT = {
    "header": "Skip to content|Log in|Sign up|Welcome to our site|News and stories since 1998",
    "menu": "Home|About|News|Contact|Blog|Shop|Help|Archive|Previous|Next|Privacy|Terms|Log in",
    "sidebar": "Related articles|Popular posts|Most read|Categories|You may also like|About us",
    "footer": "© 2021 All rights reserved.|Copyright 2019|Privacy policy and terms of use"
    "|Powered by",
    "notice": "We use cookies to improve your experience. By continuing you accept our cookie "
    "policy.|This site uses cookies.|Accept|Please enable JavaScript.|Subscribe to keep reading.",
    "advert": "Advertisement|Sponsored|Buy now and save 50%!|Click here for a free offer|Ad",
    "form": "Subscribe to our newsletter|Your email address|Search|Sign up for updates.|Name",
    "tools": "Share this article|Share on social media|Tags:|Posted on 3 May 2020 by|5 min read",
    "comments": "Comments|3 comments|Leave a reply|Reader comments|Join the discussion",
    "comment": "Reply|2 days ago|Anonymous says:|wrote:|Report",
}


def generate_labelled_pages(
    pages: DataFrame,
    num_pages: int = 3_200,
    sample_size: int = 200,
    max_paragraph_words: int = 200,
) -> DataFrame:
    """Generate ``num_pages`` labelled ``html`` pages from at most ``sample_size`` input pages.

    The output is deterministic. Paragraphs have up to ``max_paragraph_words`` words, drawn from
    anywhere in the sampled text. Random words fill in when the corpus has little or no text.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            texts = [block.text for block in read_page(html)[1] if not block.linked]
            yield to_batch("passage string", passage=texts)

    sample = sample_by_hash(
        pages.select(sanitize_text("html").alias("html")), "html", sample_size
    )
    passages = sorted(
        sample.mapInArrow(extract_passages, "passage string").toArrow()[0].to_pylist()
    )

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = list(map(str.split, passages))
        for batch in batches:
            generators = (
                _PageGenerator(seed.as_py(), tokenized, max_paragraph_words)
                for seed in batch["id"]
            )
            yield to_batch(
                "html string", html=[generator.page() for generator in generators]
            )

    return pages.sparkSession.range(num_pages).mapInArrow(generate_pages, "html string")


class _PageGenerator:
    """Generate one page, with the rates of semantic tags and descriptive classes sampled once."""

    def __init__(
        self, seed: int, passages: Sequence[list[str]], max_paragraph_words: int
    ):
        self._chance = random.Random(seed)
        self._passages = passages
        self._paragraph_words = max_paragraph_words
        styles = [
            (1, 0),
            (1, 0.5),
            (1, 1),
            (0.5, 1),
            (0, 1),
            (0, 1),
            (0, 0),
            (0, 0),
            (0.5, 0.3),
        ]
        self._semantic, self._named = self._chance.choice(styles)
        self._is_telling = self._semantic + self._named >= 1
        self._stock_wording = self._chance.choice([0, 0.5, 0.9])
        self._terse = self._chance.choice([0, 0.05, 0.1, 0.6 * self._is_telling])

    def page(self) -> str:
        boilerplate = (
            self._advert,
            self._tools,
            self._sidebar,
            self._form,
            self._menu,
            self._notice,
        )
        content = self._some(0.08, *boilerplate) + self._some(0.96, self._article)
        content += self._some(0.15, *boilerplate) + self._some(0.45, self._comments)
        columns = [self._part("main", content) if self._roll(0.5) else content]
        for _ in range(self._chance.choice([0, 0, 1, 1, 2])):
            columns.insert(self._chance.randint(0, len(columns)), self._sidebar())
        top = [
            self._some(0.15, self._notice),
            self._some(0.75, self._header, self._menu),
        ]
        top.append(self._some(0.3, self._advert, self._notice))
        bottom = [self._some(0.1, *boilerplate), self._some(0.9, self._footer)]
        if not self._semantic and self._roll(0.25):
            cells = (*zip(top), columns, *zip(bottom))
            rows = ["".join(f"<td>{cell}" for cell in row) for row in cells]
            body = f"<table><tr>{'<tr>'.join(rows)}</table>"
        elif self._roll(0.08):
            body = content
        else:
            body = "".join([*top, self._wrapped("".join(columns)), *bottom])
        body = self._wrapped(body + self._some(0.15, self._notice))
        body = f"<form>{body}</form>" if self._roll(0.12) else body
        classes = " ".join(self._mentions())
        return (
            f'<html><body class="{classes}">{body}</body></html>'
            if self._roll(0.9)
            else body
        )

    def _article(self) -> str:
        boilerplate = (
            self._advert,
            self._sidebar,
            self._form,
            self._tools,
            self._notice,
            self._menu,
        )
        boilerplate = boilerplate if self._is_telling else (self._menu,)
        tag = self._chance.choice(["p"] * 9 + ["div"])
        text = "".join(
            (self._paragraph(tag) if self._roll(0.8) else self._feature())
            + self._some(0.025, *boilerplate)
            for _ in range(self._chance.choice([1, 1, 2, 3, 4, 5, 6, 8, 12, 30]))
        )
        text += self._some(0.2 * self._is_telling, self._sources)
        text = self._part("text", text) if self._roll(0.3) else text
        title = self._line(self._chance.choice(["h1"] * 5 + ["h2"]), 14) * self._roll(
            0.9
        )
        title = self._part("title", title) if self._roll(0.15) else title
        ending = self._some(0.12, self._tools, self._comments) * self._is_telling
        return self._part("article", title + text + ending)

    def _feature(self) -> str:
        tags = (
            "h2 h2 h3 h4 pre ul ol blockquote section section table figure dl".split()
        )
        tag = self._chance.choice(tags)
        build_content = {
            "ul": lambda: self._several(5, lambda: self._line("li", 20)),
            "ol": lambda: self._several(5, lambda: self._paragraph("li")),
            "dl": lambda: self._several(
                3, lambda: self._line("dt", 3) + self._line("dd", 20)
            ),
            "blockquote": lambda: (
                self._paragraph("p") if self._roll(0.5) else self._words(60)
            ),
            "section": lambda: self._line("h2", 8)
            + self._several(3, lambda: self._paragraph("p")),
            "table": lambda: self._several(3, self._table_row),
            "figure": lambda: "<img>" + self._line("figcaption", 15),
        }.get(tag, lambda: self._words(10))
        subject = self._chance.choice(_SUBJECTS) * (
            tag in ("section", "h2") and self._roll(0.7)
        )
        return f'<{tag} id="{subject}">{build_content()}</{tag}>'

    def _sources(self) -> str:
        tag = self._chance.choice(["ul", "ol"])
        heading = self._line("h2", 2) * self._roll(0.5)
        links = self._several(5, lambda: f"<li><a>{self._words(10)}</a></li>")
        return (
            f"{heading}<{tag}>{links}</{tag}>{self._paragraph('p') * self._roll(0.3)}"
        )

    def _table_row(self) -> str:
        tag = self._chance.choice(["td", "td", "th"])
        return f"<tr>{self._several(4, lambda: self._line(tag, 5))}</tr>"

    def _header(self) -> str:
        site_name = self._link("header") if self._roll(0.5) else self._says("header", 4)
        tag = self._chance.choice(["h1", "div", "span"])
        extras = self._some(0.4, self._menu, lambda: self._remark("header", 15))
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>{extras}{self._some(0.15, self._form)}",
        )

    def _menu(self) -> str:
        links = self._links(3)
        return self._part(
            "menu", links + self._some(0.1, lambda: self._remark("menu", 30))
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._roll(self._semantic / 2) else "div"
            return (
                f"<{tag}><h3><a>{self._words(10)}</a></h3>{self._line('p', 40)}</{tag}>"
            )

        def build_widget() -> str:
            tag = self._chance.choice(["h2", "h3", "h4", "div"])
            heading = f"<{tag}>{self._says('sidebar', 4)}</{tag}>" * self._roll(0.7)
            bodies = [
                self._links(10),
                self._several(3, build_teaser),
                self._remark("sidebar", 80),
            ]
            return heading + self._chance.choice(bodies)

        return self._part(
            "sidebar", self._several(2, build_widget) + self._some(0.15, self._advert)
        )

    def _footer(self) -> str:
        text = self._several(2, lambda: self._remark("footer", 40))
        return self._part("footer", self._some(0.4, lambda: self._links(3)) + text)

    def _notice(self) -> str:
        message = self._remark("notice", 40)
        return self._part("notice", message + self._link("menu") * self._roll(0.4))

    def _advert(self) -> str:
        is_plain_text = self._is_telling and self._roll(0.7) or self._roll(0.3)
        content = self._remark("advert", 40) if is_plain_text else self._link("advert")
        return self._part("advert", content)

    def _form(self) -> str:
        content = f"{self._several(2, lambda: self._remark('form', 20))}<input>"
        return self._part(
            "form", f"<form>{content}</form>" if self._roll(0.7) else content
        )

    def _tools(self) -> str:
        return self._part(
            "tools", self._links(2) if self._roll(0.5) else self._remark("tools", 12)
        )

    def _comments(self) -> str:
        has_author = self._roll(0.75) or not self._is_telling
        has_reply_link = self._roll(0.4)
        tag = self._chance.choice(["div", "b", "a", "span", "h4", "p", "cite"])

        def build_comment() -> str:
            author = (
                f"<{tag}>{self._words(2)} {self._says('comment', 2)}</{tag}>"
                * has_author
            )
            text = self._several(
                2, lambda: self._line("p", self._chance.choice([30, 200]))
            )
            return self._part(
                "comment", author + text + self._link("comment") * has_reply_link
            )

        heading = self._chance.choice(["h2", "h3", "h4"])
        heading = f"<{heading}>{self._says('comments', 3)}</{heading}>" * self._roll(
            0.7
        )
        content = (
            heading + self._several(5, build_comment) + self._some(0.3, self._form)
        )
        return self._part("comments", content)

    def _part(self, section: str, content: str) -> str:
        semantic_tags, class_names = map(str.split, _MARKUP[section])
        is_semantic = semantic_tags and self._roll(self._semantic)
        generic_tags = (
            ["div"] * 9
            + ["section"]
            + ["p"] * 4 * bool(_INLINE_ONLY_PATTERN.fullmatch(content))
        )
        is_named = self._roll(self._named) or self._is_telling and not is_semantic
        generic_tags += ["span", "ins"] * 3 * (is_named and "p" in generic_tags)
        tag = self._chance.choice(semantic_tags if is_semantic else generic_tags)
        name = self._chance.choice(class_names)
        # Out-of-vocabulary compound names train the model to rely on their stems.
        classes = [
            name + self._made_up() * (len(name) > 4 and self._roll(0.15))
        ] * is_named
        if section in ("wrapper", "main", "article"):
            classes += self._mentions()
        if self._roll(0.25):
            classes.append(
                self._chance.choice([self._made_up(), "box", "block", "item", "col"])
            )
        label = f' {LABEL_ATTRIBUTE}="{int(section in ("article", "text", "title"))}"'
        if not (is_semantic or is_named) and self._roll(0.3):
            # Simulate a section with no container element: an unnamed span gives the model no hint.
            return f"<hr><span{label}>{content}</span><hr>"
        element = f'<{tag} class="{" ".join(classes)}"{label}>{content}</{tag}>'
        return f"<hr>{element}<hr>" if tag in ("span", "ins") else element

    def _mentions(self) -> list[str]:
        sections = self._chance.choices(
            _BOILERPLATE_SECTIONS, k=self._chance.choice([0, 0, 0, 1, 2, 4])
        )
        names = (
            self._chance.choice(_MARKUP[section][1].split()) for section in sections
        )
        return [
            self._chance.choice(_MODIFIER_CLASS_TEMPLATES).format(name)
            for name in names
        ]

    def _wrapped(self, content: str) -> str:
        return (
            self._wrapped(self._part("wrapper", content))
            if self._roll(0.35)
            else content
        )

    def _links(self, max_words: int) -> str:
        links = [
            self._link("menu", max_words) for _ in range(self._chance.randint(1, 7))
        ]
        if self._roll(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return self._chance.choice([" ", " | ", " &gt; "]).join(links)

    def _link(self, section: str, max_words: int = 6) -> str:
        return f"<a>{self._says(section, max_words)}</a>"

    def _remark(self, section: str, max_words: int) -> str:
        tag = self._chance.choice(["p", "p", "span", "span", "div"])
        return f"<{tag}>{self._says(section, max_words)}</{tag}>"

    def _paragraph(self, tag: str) -> str:
        link = f" <a>{self._words(6)}</a>" * self._roll(0.15)
        max_words = 5 if self._roll(self._terse) else self._paragraph_words
        return f"<{tag}>{self._words(max_words, self._roll(0.7))}{link}</{tag}>"

    def _line(self, tag: str, max_words: int) -> str:
        return f"<{tag}>{self._words(max_words)}</{tag}>"

    def _says(self, section: str, max_words: int) -> str:
        if self._roll(self._stock_wording):
            return self._chance.choice(_BOILERPLATE_TEXT[section].split("|"))
        return self._words(max_words)

    def _words(self, max_words: int, use_max_length: bool = False) -> str:
        if self._roll(min(len(self._passages) / 500, 0.9)):
            words = self._chance.choice(self._passages)
        else:
            words = [
                self._made_up() for _ in range(self._chance.choice([2, 8, 20, 40, 70]))
            ]
            words[-1] += "."
        count = max_words if use_max_length else self._chance.randint(1, max_words)
        start = self._chance.randrange(len(words)) * (
            len(words) > self._paragraph_words
        )
        return escape(" ".join(words[start : start + count]))

    def _made_up(self) -> str:
        return "".join(self._chance.choices(ascii_lowercase, k=5))

    def _several(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self._chance.randint(1, max_count)))

    def _some(self, probability: float, *builders) -> str:
        shuffled = self._chance.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._roll(probability))

    def _roll(self, probability: float) -> bool:
        return self._chance.random() < probability
