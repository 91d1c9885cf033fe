"""Generate labelled pages without manual annotation by placing crawled prose in layouts with known main text."""

import random
from html import escape

from eventimpact.llm.html_blocks import BOILERPLATE_PHRASES
from eventimpact.llm.html_cues import CAPTIONS
from eventimpact.llm.html_names import CONTENT_NAMES, BOILERPLATE_NAMES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Elements inserted between article paragraphs: standalone blocks, and containers mapped to their item tags.
_SINGLE_BLOCK_TAGS = ("h2", "h2", "h3", "h4", "pre")
_ITEM_TAGS = dict(
    ul="li",
    ol="li",
    dl="dd",
    table="td",
    blockquote="p",
    figure="figcaption",
    section="p",
)

# Generic containers that give no hint about their content, with sampling weights.
_CONTAINER_TEMPLATE_WEIGHTS = {
    "<div>{}</div>": 7,
    "<section>{}</section>": 2,
    "<table><tr><td>{}</table>": 1,
}

# Templates for a comment's author and body.
_REPLY_TEMPLATES = (
    '<div><a href="/">{}</a><p>{}</p></div>',
    "<div><span>{}</span><p>{}</p></div>",
    "<div><p>{} wrote:</p><p>{}</p></div>",
    "<div><div>{}, 3 hours ago</div><div>{}</div></div>",
    '<li><b>{}</b><p>{}</p><a href="/">Reply</a></li>',
    "<article><h5>{} says</h5><p>{}</p></article>",
    "<p><b>{}</b> wrote: {}</p>",
)


class RandomLayout:
    """A synthetic page whose sections are marked with semantic tags, with class names, or not at all."""

    def __init__(self, words: list[str], seed: int):
        self._words = words
        self._draw = random.Random(seed)
        self._manner = self._draw.choice(["tags", "names", "none"])
        self._clutter = self._draw.choice([0, 0.4, 1, 1, 1])
        self.main_blocks: list[str] = []
        self._in_article = False
        self._is_titled = self._draw.random() < (0.85 if self._clutter else 0.4)
        self._is_boxed = self._draw.random() < (0.85 if self._clutter else 0.5)
        top_html = self._some(header=0.7, notice=0.3, menu=0.9, advert=0.4, sidebar=0.3)
        main_html = self._article() + self._some(sidebar=0.3, comments=0.5)
        if self._draw.random() < 0.5:
            main_html = self._content_box("main", main_html)
        bottom_html = self._some(sidebar=0.4, form=0.3, notice=0.2, footer=0.9)
        layout = (
            "<table><tr><td>{}<td>{}<tr><td>{}</table>"
            if self._draw.random() < 0.1
            else "{}{}{}"
        )
        wrapper = self._draw.choice(
            ["{}", "{}", "<div>{}</div>", "<div>{}</div>", '<div id="main">{}</div>']
        )
        self.html = f"<body>{wrapper.format(layout.format(top_html, main_html, bottom_html))}</body>"

    def _article(self) -> str:
        rng, self._in_article = self._draw, True
        tag = rng.choice(["p", "p", "p", "div"])
        parts = [self._heading() if self._is_titled else ""]
        wrapper = rng.choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            n_paragraphs = rng.choice([1, 1, 2, 4, 9])
            paragraphs = "".join(
                self._paragraph(tag) + self._between_paragraphs()
                for _ in range(n_paragraphs)
            )
            parts += [wrapper.format(paragraphs), self._some(advert=0.3)]
        parts.append(self._some(form=0.1, footer=0.1, comments=0.2))
        self._in_article = False
        return self._content_box("article", "".join(parts))

    def _heading(self) -> str:
        """Render the title, optionally in its own container with a lead paragraph."""
        title = self._main_block(
            self._draw.choice(["h1", "h1", "h1", "h1", "h2"]), self._run(2, 12)
        )
        if self._draw.random() < 0.6:
            return title
        title += self._paragraph("p") if self._draw.random() < 0.4 else ""
        wrappers = {
            "tags": "<header>{}</header>",
            "names": '<div class="post-header">{}</div>',
            "none": "<div>{}</div>",
        }
        return wrappers[self._manner].format(title)

    def _paragraph(self, tag: str) -> str:
        """Render a paragraph, occasionally prefixed with a quote attribution or a boilerplate phrase."""
        words = self._run(1, self._draw.choice([6, 40, 60, 60, 150]))
        random_value = self._draw.random()
        if random_value < 0.03:
            words = [*self._run(1, 2), "said:", *words]
        elif random_value < 0.07:
            words = [self._one_of(BOILERPLATE_PHRASES), *words]
        return self._main_block(
            tag, [*words[:-1], words[-1] + self._draw.choice([".", ".", ".", ".", ""])]
        )

    def _between_paragraphs(self) -> str:
        if self._draw.random() > 0.3:
            return self._some(advert=0.1, sidebar=0.07, form=0.03)
        kind = self._draw.choice([*_SINGLE_BLOCK_TAGS, *_ITEM_TAGS, "steps"])
        if kind in _SINGLE_BLOCK_TAGS:
            return self._main_block(kind, self._run(1, 9))
        if kind == "steps":
            steps = (
                self._main_block("h4", self._run(1, 4)) + self._paragraph("p")
                for _ in range(2)
            )
            return f"<ol><li>{'<li>'.join(steps)}</ol>"
        max_words = self._draw.choice([3, 20])
        blocks = "".join(
            self._main_block(_ITEM_TAGS[kind], self._run(1, max_words))
            for _ in range(3)
        )
        return (
            f"<table><tr>{blocks}</tr></table>"
            if kind == "table"
            else f"<{kind}>{blocks}</{kind}>"
        )

    def _main_block(self, tag: str, words: list[str]) -> str:
        self.main_blocks.append(" ".join(words))
        if self._draw.random() < 0.15:
            return f'<{tag}><a href="/">{escape(" ".join(words[:3]))}</a> {escape(" ".join(words[3:]))}</{tag}>'
        return f"<{tag}>{escape(self.main_blocks[-1])}</{tag}>"

    def _some(self, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._draw.random() < self._clutter * probability
        ]
        return "".join(map(self._furniture, kinds))

    def _furniture(self, kind: str) -> str:
        """Render a boilerplate section. Some stay unmarked in any markup style, as sites may use custom names."""
        rng = self._draw
        if self._manner == "none" or rng.random() < 0.25:
            # Inside the article, an unmarked footer would be indistinguishable from a paragraph.
            if self._in_article:
                return "" if kind == "footer" else self._plain_box(self._telling(kind))
            # Plain prose is distinguishable from the article only if the article has a title and its own container.
            use_plain_prose = (
                kind not in ("header", "menu")
                and self._is_titled
                and self._is_boxed
                and rng.random() < 0.25
            )
            return self._plain_box(
                self._prose(rng.choice([1, 1, 3]))
                if use_plain_prose
                else self._telling(kind)
            )
        inner_html = (
            self._telling(kind)
            if rng.random() < 0.6
            else self._prose(rng.randint(1, 3))
        )
        if self._manner == "tags" and kind in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[kind]}>{inner_html}</{_SEMANTIC_TAGS[kind]}>"
        tag = rng.choice(["div", "div", "section"])
        return f'<{tag} class="{rng.choice(BOILERPLATE_NAMES[kind].split())}">{inner_html}</{tag}>'

    def _telling(self, kind: str) -> str:
        """Render content typical of a boilerplate kind. Outside the article, position alone may identify it."""
        choose = self._draw.choice
        line = self._text(4, self._draw.choice([12, 35]))
        caption = self._one_of(CAPTIONS.get(kind, BOILERPLATE_PHRASES)).capitalize()
        heading = f"<h3>{caption if self._in_article else choose([caption, self._text(1, 3)])}</h3>"
        match kind:
            case "menu":
                return self._links(2)
            case "header":
                site_name = choose(
                    ['<a href="/">{}</a>', "<h1>{}</h1>", "<p>{}</p>", "{}"]
                ).format(self._text(1, 6))
                return site_name + choose(["", self._links(2)])
            case "footer":
                footer_text = choose(
                    [line, f"{caption} {line}", f"&copy; {self._text(1, 5)}"]
                )
                return choose(["<p>{}</p>", "{}"]).format(footer_text) + choose(
                    ["", self._links(2)]
                )
            case "notice":
                return choose(
                    [
                        f"<p>{line}.</p><button>OK</button>",
                        f"<p>{caption} {line}.</p>",
                        f"{line} {caption}",
                    ]
                )
            case "form":
                return (
                    f"{choose(['', heading])}<p>{line}.</p><input><button>OK</button>"
                )
            case "advert":
                advert = choose(
                    ['<a href="/">{1}</a>', "<b>{0}</b><p>{1}.</p>", "<p>{0}: {1}.</p>"]
                )
                return advert.format(caption, line)
            case "sidebar":
                teaser = choose(
                    [
                        '<div><a href="/">{}</a>{}</div>',
                        '<article><h2><a href="/">{}</a></h2>{}</article>',
                    ]
                )
                teasers = "".join(
                    teaser.format(self._text(2, 8), self._prose(1)) for _ in range(3)
                )
                return heading + choose(
                    [self._links(9), self._prose(1) + self._links(9), teasers]
                )
        reply = choose(_REPLY_TEMPLATES)
        replies = (
            reply.format(self._text(1, 2), f"{self._text(3, 60)}.")
            for _ in range(self._draw.randint(1, 4))
        )
        return (heading if self._in_article else choose(["", heading])) + "".join(
            replies
        )

    def _content_box(self, tag: str, inner_html: str) -> str:
        if self._manner == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        if self._manner == "names":
            return f'<div class="{self._draw.choice(CONTENT_NAMES)}">{inner_html}</div>'
        return self._plain_box(inner_html) if self._is_boxed else inner_html

    def _plain_box(self, inner_html: str) -> str:
        return self._draw.choices(
            list(_CONTAINER_TEMPLATE_WEIGHTS), _CONTAINER_TEMPLATE_WEIGHTS.values()
        )[0].format(inner_html)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._text(1, max_words)}</a>'
            for _ in range(self._draw.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._draw.random() < 0.7
            else f"<div>{' | '.join(links)}</div>"
        )

    def _prose(self, n_paragraphs: int) -> str:
        return "".join(f"<p>{self._text(4, 60)}.</p>" for _ in range(n_paragraphs))

    def _one_of(self, alternatives: str) -> str:
        return self._draw.choice(alternatives.split("|"))

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self._run(min_words, max_words)).rstrip("."))

    def _run(self, min_words: int, max_words: int) -> list[str]:
        start = self._draw.randrange(len(self._words))
        return [
            self._words[(start + i) % len(self._words)]
            for i in range(self._draw.randint(min_words, max_words))
        ]
