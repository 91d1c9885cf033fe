"""Synthetic HTML page templates modelled on common website software."""

import random
from html import escape

# The article consists of ``title`` and the paragraphs in ``body``, which some templates split into ``first`` and ``rest``.
SITE_TEMPLATES = {
    "blog theme": """<body class="single-post has-comments"><div id="page" class="site">
        <header class="site-header"><p class="site-title">{name}</p><nav>{menu}</nav></header>
        <div id="primary" class="content-area"><div class="post type-post category-social tag-search comments-open">
        <div class="entry-header"><h1>{title}</h1></div><div class="entry-content">{body}</div></div>
        <div id="comments"><h2>3 thoughts</h2><ol>{listed_remarks}</ol></div></div>
        <div id="secondary" class="widget-area"><p>{blurb}</p>{teasers}</div><footer>{blurb}</footer></div>""",
    "layout classes": """<div class="l-header">{menu}</div><div class="layout sidebar-right">
        <div class="col-8 no-ads"><h1>{title}</h1>{body}</div><div class="col-4 sidebar">{blurbs}</div></div>
        <div id="disqus_thread">{remarks}</div>""",
    "joined names": """<div id="topnav">{menu}</div><div class="cookiebar"><p>{blurb}</p></div>
        <div id="maincontent"><h1>{title}</h1>{first}<div class="adbox"><p>{blurb}</p></div>{rest}</div>
        <div id="rightsidebar">{blurbs}</div><div class="usercomments">{blurbs}</div>
        <div id="sitefooter"><p>{blurb}</p></div>""",
    "roles": """<div role="banner">{name}</div><div role="navigation">{menu}</div>
        <div role="alertdialog"><p>{blurb}</p></div><div role="main"><h1>{title}</h1>{body}</div>
        <div role="complementary">{blurbs}</div><div role="contentinfo"><p>{blurb}</p></div>""",
    "microdata": """<div class="a1">{menu}</div><div class="b2" itemprop="articleBody"><h1>{title}</h1>{body}</div>
        <div class="c3" aria-label="Comments">{blurbs}</div><div class="d4" data-ad-slot="7"><p>{blurb}</p></div>""",
    "layout table": """<table><tr><td colspan=3>{name}</td></tr><tr><td>{menu}</td>
        <td><h1>{title}</h1>{body}</td><td>{teasers}</td></tr>
        <tr><td colspan=3>Copyright 2020 {name}</td></tr></table>""",
    "line breaks": """<div>{menu}</div><div><h1>{title}</h1>{lines}</div><div>&copy; {name}</div>""",
    "opaque names": """<div class="x1">{menu}</div>
        <div class="x2"><p>This site uses cookies to improve your experience.</p><button>Accept</button></div>
        <div class="x3"><div class="x4"><h1>{title}</h1>{body}</div><div class="x5"><h3>More</h3>{teasers}</div></div>
        <div class="x6"><h3>12 Comments</h3>{remarks}</div><div class="x7"><p>&copy; {name}</p></div>""",
    "unnamed replies": """<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{remarks}</div></div>
        <div>{menu}</div>""",
    "unnamed sidebar": """<div>{menu}</div><div><div><h3>About</h3><p>{blurb}</p>{teasers}</div>
        <div><h1>{title}</h1>{body}</div></div><div>{menu}<p>{blurb}</p></div>""",
    "title apart": """<div>{menu}</div><div><div><h1>{title}</h1></div><div>{body}</div></div>
        <div><h3>Related</h3>{teasers}</div><div>&copy; {name}</div>""",
    "split by advert": """<div>{menu}</div><div><h1>{title}</h1><div>{first}</div>
        <div><span>Advertisement</span><p>{blurb}</p></div><div>{rest}</div></div><div>&copy; {name}</div>""",
    "flat": """<body>{menu}<h1>{title}</h1>{body}<h3>Comments</h3>{remarks}<p>&copy; {name}</p>""",
    "replies in article": """<nav>{menu}</nav><article><header><h1>{title}</h1></header>{body}
        <section><h2>Reader comments</h2>{remarks}</section></article><footer>{blurb}</footer>""",
    "replies as articles": """<nav>{menu}</nav><main><article><h1>{title}</h1>{body}</article>
        <section>{article_remarks}</section></main>""",
    "teasers as articles": """<nav>{menu}</nav><main><h1>{title}</h1>{body}</main>
        <section>{article_teasers}</section><footer>{name}</footer>""",
    "second-level title": """<div id="header"><h1>{name}</h1>{menu}</div>
        <div class="post"><div class="post-header"><h2>{title}</h2></div>{body}</div>
        <div class="sidebar">{blurbs}</div><div class="comments">{remarks}</div>""",
    "page in a form": """<form id="form1"><div class="header"><h1>{name}</h1></div><div class="menu">{menu}</div>
        <div class="text"><h2>{title}</h2>{body}</div><div class="footer">{blurb}</div></form>""",
    "sign-up box": """<div>{menu}</div><div><h1>{title}</h1>{first}
        <div><p>{blurb}</p><input type="email"><button>Go</button></div>{rest}</div><div>&copy; {name}</div>""",
    "lead in header": """<header>{menu}</header><article><header><h1>{title}</h1>{first}</header>{rest}
        <footer>{blurb}</footer></article><aside>{blurbs}</aside>""",
}


def render_page(template: str, words: list[str], seed: int) -> tuple[str, str]:
    """Return a rendered HTML page and its expected main text. The article may be shorter than the boilerplate."""
    rng = random.Random(seed)

    def generate_phrase(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(min_words, max_words)))

    def render_items(pattern: str, min_words: int, max_words: int) -> str:
        count = rng.randint(2, 5)
        return "".join(
            pattern.format(
                escape(generate_phrase(min_words, max_words)),
                escape(generate_phrase(1, 2)),
            )
            for _ in range(count)
        )

    def render_paragraphs(texts: list[str]) -> str:
        return "".join(f"<p>{escape(text)}</p>" for text in texts)

    title = generate_phrase(3, 9)
    paragraphs = [
        f"{generate_phrase(8, 70)}." for _ in range(rng.choice([2, 2, 3, 6, 12]))
    ]
    page = template.format(
        title=escape(title),
        body=render_paragraphs(paragraphs),
        first=render_paragraphs(paragraphs[:1]),
        rest=render_paragraphs(paragraphs[1:]),
        lines="<br><br>".join(map(escape, paragraphs)),
        name=escape(generate_phrase(1, 3)),
        blurb=f"{escape(generate_phrase(10, 40))}.",
        blurbs=render_items("<p>{}.</p>", 10, 50),
        menu=f"<ul>{render_items('<li><a href=/x>{}</a></li>', 1, 2)}</ul>",
        teasers=f"<ul>{render_items('<li><a href=/x>{}</a></li>', 4, 9)}</ul>",
        article_teasers=render_items(
            "<article><h3><a href=/x>{1}</a></h3><p>{0}.</p></article>", 10, 30
        ),
        remarks=render_items(
            "<div><div><b>{1}</b> 2 days ago</div><p>{0}.</p></div>", 8, 70
        ),
        listed_remarks=render_items(
            "<li><div>{1} says:</div><p>{0}.</p><a href=#r>Reply</a></li>", 8, 70
        ),
        article_remarks=render_items(
            "<article><h4>{1} wrote:</h4><p>{0}.</p></article>", 8, 70
        ),
    )
    return page, " ".join([title, *paragraphs])
