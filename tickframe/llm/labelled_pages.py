"""Made-up web pages with their content marked, from which the main-text model learns.

An element with ``data-content="1"`` is content, one with ``data-content="0"`` is
not; others are as their parent.
"""

from __future__ import annotations

from itertools import cycle, islice

#: Elements that hold an article.
ARTICLES = ("<article>", "<main>", "<article>", '<div class="post-content">', '<div id="content">', '<section class="article body">',
            '<div class="entry text">', '<div id="main" role="main">', '<article class="story post">')
#: Elements around and inside articles that hold something else, with %s for their text.
OTHERS = (
    "<nav><ul><li><a>%s</a></li><li><a>%s</a></li><li><a>%s</a></li></ul></nav>",
    '<header class="header"><a>%s</a><p>%s</p></header>',
    '<div class="menu"><a>%s</a><a>%s</a></div>',
    '<ul class="breadcrumb breadcrumbs"><li><a>%s</a></li><li>%s</li></ul>',
    "<footer><p>%s</p><a>%s</a></footer>",
    "<footer>%s</footer>",
    '<div id="footer" class="copyright legal">%s</div>',
    "<aside><h3>%s</h3><p>%s</p></aside>",
    '<div class="sidebar widget"><h3>%s</h3><ul><li><a>%s</a></li></ul></div>',
    '<div class="ad">%s</div>',
    '<div class="ads advert advertisement sponsored promo banner"><p>%s</p></div>',
    '<div class="cookie cookies consent notice"><p>%s</p><button>%s</button></div>',
    '<div class="popup modal overlay" role="dialog"><p>%s</p></div>',
    '<form class="search login"><label>%s</label><input></form>',
    '<form class="newsletter subscribe signup"><p>%s</p><input></form>',
    '<div class="share social"><a>%s</a><a>%s</a></div>',
    '<div class="related recommended more"><h3>%s</h3><ul><li><a>%s</a></li><li><a>%s</a></li></ul></div>',
    '<section class="comments discussion" id="comments"><h2>%s</h2><div class="comment"><p>%s</p></div><div class="comment reply"><p>%s</p></div></section>',
    '<ol class="comment list responses"><li class="comment"><article class="comment"><p>%s</p></article></li></ol>',
    '<div class="pagination pager tags"><a>%s</a><a>%s</a></div>',
)
#: A paragraph with an advert in it.
INLINE = '<p>%s <span class="ad ads advert advertisement sponsored promo" data-content="0">%s</span> <a class="link">more</a></p>'
#: What articles are made of.
BLOCKS = ("<h1>%s</h1>", "<p>%s</p>", "<p>%s</p>", "<p>%s</p>", "<h2>%s</h2>", "<p>%s <a>more</a> <em>%s</em></p>", INLINE, "<ul><li>%s</li><li>%s</li></ul>",
          "<p>%s</p>", "<blockquote><p>%s</p></blockquote>", "<h3>%s</h3>", "<div><p>%s</p><p>%s</p></div>", "<pre>%s</pre>", "%s",
          "<table><tr><th>%s</th><td>%s</td></tr></table>", "<figure><img><figcaption>%s</figcaption></figure>", "<ol><li>%s</li></ol>", "<section><p>%s</p></section>")
#: How many blocks articles have, taken in turn: many are short.
SIZES = (1, 10, 2, 12, 1, 9, 3, 16, 2, 11, 1)
#: Words in the texts of blocks and of other elements, taken in turn.
LENGTHS, SHORT = (4, 60, 1, 25, 200, 9, 90, 3, 450, 14), (1, 2, 8, 3, 1, 20, 5)


def _filled(template: str, lengths: cycle) -> str:
    return template % tuple("words " * n for n in islice(lengths, template.count("%s")))


def labelled_pages(pages: int = 160) -> list[str]:
    """Pages that combine the elements above in turn."""
    out, long, short = [], cycle(LENGTHS), cycle(SHORT)
    for n in range(pages):
        others = [_filled(OTHERS[(n * 3 + k * (1 + n % 7)) % len(OTHERS)], short).replace(">", ' data-content="0">', 1) for k in range(5)]
        blocks = [_filled(BLOCKS[(n + k * (1 + n % 3)) % len(BLOCKS)], long) for k in range(SIZES[n % len(SIZES)])]
        if n % 2 and len(blocks) > 2:
            blocks.insert(len(blocks) // 2, others.pop())
        article = ARTICLES[n % len(ARTICLES)]
        inner = article.replace(">", ' data-content="1">', 1) + "".join(blocks) + f"</{article[1:].split('>')[0].split()[0]}>"
        page = "<html>"
        if n % 7 == 6:  # a page without an element for its article
            inner, page = "".join(blocks), '<html data-content="1">'
        elif n % 3 == 0:
            inner = f'<div class="wrapper page container">{others.pop()}{inner}</div>'
        out.append(f"{page}<head><title>words</title></head><body>{others[0]}{others[1]}{inner}{''.join(others[2:])}</body></html>")
    return out
