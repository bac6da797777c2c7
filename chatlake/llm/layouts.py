"""Synthetic training pages for the default extractor, built from common article page components.

Crawled pages are unlabelled, whereas a synthetic page's main text is known by construction. Components are marked by
a semantic tag, by a descriptive CSS class or not at all, so the trees must learn structure as well as names. No
feature depends on the words, so all text is filler: ``m`` in the article and ``x`` elsewhere.
"""

import random
from collections.abc import Callable

from chatlake.llm.dom import HINT_WORDS

(
    _CONTENT,
    _MENU,
    _HEADER,
    _FOOTER,
    _SIDEBAR,
    _NOTICE,
    _ADVERT,
    _FORM,
    _COMMENTS,
    _EXTRAS,
    _HIDDEN,
) = (words.split() for words in HINT_WORDS)
_MAX_TEXT_LENGTH = 3000
# Per-site probabilities of marking a component with a semantic tag and, failing that, with a descriptive CSS class.
_STYLES = [(1, 1), (0.7, 1), (0.7, 0.8), (0, 1), (0, 0.8), (0.5, 0), (0, 0)]


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Return (HTML, reference text) pairs. A text run occurs in the reference if and only if it is main text."""
    rng = random.Random(seed)
    return [(_PageGenerator(rng).page(), "m" * _MAX_TEXT_LENGTH) for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._dice = rng
        self._semantic, self._named = rng.choice(_STYLES)

    def page(self) -> str:
        boilerplate = [self._advert, self._related, self._notice, self._form]
        column = (
            self._some(boilerplate, 0.08)
            + self._article()
            + self._some([*boilerplate, self._comments], 0.3)
        )
        column = self._box(_CONTENT, column, "main") if self._chance(0.4) else column
        columns = self._dice.sample([column, self._some([self._sidebar], 0.6)], 2)
        if self._chance(0.08):
            columns = [
                "<table><tr>",
                *[f"<td>{cell}</td>" for cell in columns],
                "</tr></table>",
            ]
        elif self._chance(0.06):
            columns = ['<div class="content-sidebar-wrap">', *columns, "</div>"]
        top = self._some([self._header, self._menu], 0.7) + self._some(
            [self._notice, self._advert], 0.35
        )
        bottom = self._some(
            [self._comments, self._advert, self._notice], 0.15
        ) + self._some([self._footer], 0.9)
        body = self._nested(top + self._nested("".join(columns)) + bottom)
        return (
            f"<body><form>{body}</form></body>"
            if self._chance(0.04)
            else f"<body>{body}</body>"
        )

    def _article(self) -> str:
        is_marked = self._named == 1
        if is_marked and self._chance(0.03):
            return ""
        is_short = self._semantic + self._named >= 1 and self._chance(0.2)
        blocks = [f"<p>{self._filler('m', 1, 80)}</p>"] if is_short else self._body()
        insertions = [
            self._related,
            self._form,
            *([self._advert, self._notice, self._hidden] if is_marked else []),
        ]
        for insertion in [
            *insertions,
            *([self._sidebar] if self._semantic == 1 else []),
        ]:
            blocks.insert(
                self._dice.randint(0, len(blocks)), self._some([insertion], 0.12)
            )
        body = (
            self._box(_CONTENT, "".join(blocks))
            if self._chance(0.3)
            else "".join(blocks)
        )
        title = (
            f"<h1>{self._filler('m', 1 if is_short else 10, 90)}</h1>"
            if self._chance(0.85)
            else ""
        )
        if is_marked and not is_short and self._chance(0.08):
            return title + body
        if is_marked and title and self._chance(0.2):
            title = self._box(
                _HEADER, title + self._some([self._byline], 0.6), "header"
            )
        ending = self._some([self._footer, self._comments], 0.15) if is_marked else ""
        return self._box(_CONTENT, title + body + ending, "article")

    def _body(self) -> list[str]:
        if self._chance(0.2):
            return self._many(
                self._dice.choice([self._section, self._part, self._bare_paragraph]),
                1,
                5,
            )
        first_block = self._block() if self._chance(0.3) else self._paragraph()
        return [
            first_block,
            *self._many(self._block, 0, self._dice.choice([2, 12, 12, 30])),
        ]

    def _part(self) -> str:
        return self._box(_CONTENT, "".join(self._many(self._paragraph, 2, 5)))

    def _byline(self) -> str:
        return self._dice.choice(['<p class="byline">{}</p>', "<div>{}</div>"]).format(
            self._filler("x", 10, 50)
        )

    def _block(self) -> str:
        if self._chance(0.65):
            return self._paragraph()
        outer, inner, max_len = self._dice.choice(
            [
                ("<h2>{}</h2>", "{}", 20),
                ("<h3>{}</h3>", "{}", 20),
                ("<ul>{}</ul>", "<li>{}</li>", 200),
                ("<ol>{}</ol>", "<li><p>{}</p></li>", 200),
                ("<dl>{}</dl>", "<dt>{0}</dt><dd>{0}</dd>", 200),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 300),
                ("<blockquote>{}</blockquote>", "{}", 300),
                ("<pre>{}</pre>", "{}", 200),
                ("<figure><img><figcaption>{}</figcaption></figure>", "{}", 40),
                ("<table>{}</table>", "<tr><td>{0}</td><td>{0}</td></tr>", 60),
            ]
        )
        return outer.format(
            "".join(
                self._many(lambda: inner.format(self._filler("m", 3, max_len)), 1, 4)
            )
        )

    def _section(self) -> str:
        return f"<section><h2>{self._filler('m', 8, 50)}</h2>{''.join(self._many(self._paragraph, 1, 4))}</section>"

    def _paragraph(self) -> str:
        text = (
            self._filler("m", 1, 40)
            if self._chance(0.12)
            else self._filler("m", 50, 1500)
        )
        inline = self._dice.choice(["", "", "", "a", "b"])
        return (
            f"<p>{text}<{inline}>{self._filler('m', 4, 90)}</{inline}></p>"
            if inline
            else f"<p>{text}</p>"
        )

    def _bare_paragraph(self) -> str:
        return self._dice.choice(["<div>{}</div>", "{}<hr>"]).format(
            self._filler("m", 60, _MAX_TEXT_LENGTH)
        )

    def _menu(self) -> str:
        return self._box(_MENU, self._links(15), "nav")

    def _header(self) -> str:
        template = self._dice.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
        )
        parts = template.format(self._filler("x", 5, 30)) + self._some(
            [self._remark, self._menu, self._form], 0.4
        )
        return self._box(_HEADER, parts, "header")

    def _footer(self) -> str:
        return self._box(
            _FOOTER,
            self._some([self._menu, self._remark], 0.3) + self._remark(),
            "footer",
        )

    def _sidebar(self) -> str:
        parts = self._some(
            [
                self._heading,
                self._remark,
                self._related,
                self._menu,
                self._advert,
                self._form,
            ],
            0.45,
        )
        return self._box(_SIDEBAR, parts, "aside")

    def _notice(self) -> str:
        return self._box(
            _NOTICE,
            self._remark()
            + self._dice.choice(["", "<button>xx</button>", "<a>xxxxxx</a>"]),
        )

    def _advert(self) -> str:
        return self._box(
            _ADVERT, self._dice.choice([self._remark(), f"<a>{self._remark()}</a>"])
        )

    def _hidden(self) -> str:
        return self._dice.choice(["<div hidden>{}</div>", "<video>{}</video>"]).format(
            self._remark()
        )

    def _form(self) -> str:
        controls = self._dice.choice(
            ["<label>xxxxx</label><input>", "<input><button>xxxx</button>", "<input>"]
        )
        return (
            f"<form>{self._some([self._heading, self._remark], 0.5)}{controls}</form>"
        )

    def _related(self) -> str:
        def build_teaser() -> str:
            return self._box(
                _EXTRAS,
                f"<h3><a>{self._filler('x', 15, 70)}</a></h3>{self._remark(150)}",
                "article",
            )

        entries = (
            "".join(self._many(build_teaser, 2, 3))
            if self._chance(0.3)
            else self._links(70)
        )
        return self._box(_EXTRAS, self._some([self._heading], 0.6) + entries)

    def _comments(self) -> str:
        tag = self._dice.choice(["div", "div", "li", "article"])
        author = self._dice.choice(
            [
                "<div><a>{}</a></div>",
                "<b>{}</b>",
                "<h4>{}</h4>",
                *[""] * (self._named == 1),
            ]
        )
        class_attr = (
            f' class="{self._dice.choice(_COMMENTS)}"'
            if self._chance(self._named * 0.6)
            else ""
        )

        def build_comment() -> str:
            text = f"<p>{self._filler('x', 20, 1200)}</p>"
            text = self._box(_CONTENT, text) if self._chance(0.2) else text
            return f"<{tag}{class_attr}>{author.format(self._filler('x', 5, 25))}{text}</{tag}>"

        return self._box(
            _COMMENTS,
            self._some([self._heading], 0.7) + "".join(self._many(build_comment, 1, 6)),
        )

    def _links(self, max_len: int) -> str:
        templates = [
            ("<ul>{}</ul>", "<li><a>{}</a></li>"),
            ("{}", "<a>{}</a> x "),
            ("{}", "<p><a>{}</a>"),
        ]
        outer, inner = self._dice.choice(templates)
        return outer.format(
            "".join(
                self._many(
                    lambda: inner.format(self._filler("x", max_len // 4, max_len)), 1, 6
                )
            )
        )

    def _heading(self) -> str:
        return f"<h3>{self._filler('x', 6, 30)}</h3>"

    def _remark(self, max_len: int | None = None) -> str:
        text = self._filler("x", 10, max_len or (900 if self._named == 1 else 200))
        return self._dice.choice(["<p>{}</p>", " {} "]).format(text)

    def _box(self, class_names: list[str], inner_html: str, tag: str = "") -> str:
        if tag and self._chance(self._semantic):
            return f"<{tag}>{self._nested(inner_html)}</{tag}>"
        class_attr = (
            f' class="{self._dice.choice(class_names)}"'
            if self._chance(self._named)
            else ""
        )
        return f"<div{class_attr}>{self._nested(inner_html)}</div>"

    def _nested(self, inner_html: str) -> str:
        return (
            self._nested(f"<div>{inner_html}</div>")
            if self._chance(0.2)
            else inner_html
        )

    def _some(self, builders: list[Callable[[], str]], probability: float) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _many(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> list[str]:
        return [builder() for _ in range(self._dice.randint(min_count, max_count))]

    def _filler(self, char: str, min_len: int, max_len: int) -> str:
        return char * int(min_len * (max_len / min_len) ** self._dice.random())

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
