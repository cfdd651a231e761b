"""Labelled pages to learn from: common layouts, filled with made-up text.

In a layout, ``{H}`` is a heading and ``{P}`` one or more paragraphs of the article. All other
slots are not part of it: ``{L}`` list items with links, ``{S}`` a short sentence, ``{N}`` a
few words, ``{C}`` sentences as long as the article's.
"""

from __future__ import annotations

import random

#: Marks the beginning of each text that belongs to the article.
MARK = "\x02"

LAYOUTS = [
    '<nav><ul>{L}</ul></nav><div class="ad">{S}</div><article><h1>{H}</h1>{P}</article><footer>{S}</footer>',
    '<header><a href="/">{N}</a><nav>{L}</nav></header><main><article><h1>{H}</h1>{P}<h2>{H}</h2>{P}</article></main><aside><h3>{N}</h3><ul>{L}</ul></aside><footer><p>{S}</p></footer>',
    '<div id="header">{N}<div class="menu"><ul>{L}</ul></div></div><div id="content"><h1>{H}</h1>{P}</div><div id="sidebar"><p>{C}</p><ul>{L}</ul></div><div id="footer">{S}</div>',
    '<div class="cookie-notice"><p>{C}</p><button>{N}</button></div><div class="container"><div class="post"><h2>{H}</h2>{P}</div><div class="comments"><h3>{N}</h3><div class="comment"><p>{C}</p></div><div class="comment"><p>{C}</p></div></div></div>',
    '<ul class="breadcrumb">{L}</ul><section class="entry-content"><h1>{H}</h1>{P}<blockquote>{P}</blockquote></section><div class="related"><h4>{N}</h4><ul>{L}</ul></div><form><p>{S}</p><label>{N}</label><input></form>',
    '<article><header><h1>{H}</h1></header>{P}<div class="share">{N}</div>{P}<section id="comments"><ol><li><p>{C}</p></li><li><p>{C}</p></li></ol></section></article><footer>{C}</footer>',
    '<table><tr><td class="nav">{L}</td><td class="main"><h1>{H}</h1>{P}</td></tr></table><div class="copyright">{S}</div>',
    '<div role="navigation">{L}</div><div role="main"><h1>{H}</h1>{P}<ul><li>{H}</li><li>{H}</li></ul>{P}</div><div role="complementary"><p>{C}</p></div><div role="contentinfo">{S}</div>',
    "<h1>{H}</h1>{P}<hr><address>{N}</address>",
    '<div class="banner advert"><p>{C}</p></div><main><h1>{H}</h1>{P}<div class="newsletter subscribe"><p>{C}</p><form>{N}</form></div>{P}</main><aside class="promo"><p>{C}</p></aside>',
    '<div class="notice"><p>{S}</p></div><article class="story"><h1>{H}</h1><p>{H}</p>{P}<figure><figcaption>{H}</figcaption></figure><div class="ads sponsored">{C}</div></article><div class="reader-comments"><p>{C}</p><p>{C}</p></div>',
    '<body><div class="wrapper"><div class="topbar">{N}</div><div class="article-body">{P}</div><div class="disqus replies"><div><p>{C}</p></div></div><div class="popup modal"><p>{S}</p></div></div>',
]


def _words(pick: random.Random, least: int, most: int) -> str:
    return " ".join("".join(pick.choice("aeioubdklmnrst") for _ in range(pick.randint(1, 9))) for _ in range(pick.randint(least, most)))


def _sentences(pick: random.Random, least: int, most: int) -> str:
    return " ".join(_words(pick, 2, 18).capitalize() + pick.choice([".", ".", ".", "!", " ###", "?"]) for _ in range(pick.randint(least, most)))


def labelled_pages(copies: int = 12, seed: int = 3) -> list[str]:
    """Every layout several times, with other text each time."""
    pick, pages = random.Random(seed), []
    for _ in range(copies):
        for layout in LAYOUTS:
            page = layout
            for slot, fill in {
                "{H}": lambda: MARK + _words(pick, 1, 12).capitalize(),
                "{P}": lambda: "".join(f"<p>{MARK}{_sentences(pick, 1, 9)}</p>" for _ in range(pick.randint(1, 5))),
                "{L}": lambda: "".join(f'<li><a href="/x">{_words(pick, 1, 3)}</a></li>' for _ in range(pick.randint(2, 8))),
                "{S}": lambda: _sentences(pick, 1, 2),
                "{N}": lambda: _words(pick, 1, 4),
                "{C}": lambda: _sentences(pick, 1, 7),
            }.items():
                while slot in page:
                    page = page.replace(slot, fill(), 1)
            pages.append(page)
    return pages
