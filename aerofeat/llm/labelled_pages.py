"""Made-up web pages with a label for every block: part of the article or not.

They serve to train the extraction of main text.  Each page draws a layout, the names of
its elements and the length of its texts; the words are random syllables, so that nothing
depends on a language.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: How sites name the places of the article and of everything else.
ARTICLE = ['article', 'main', 'article class="post"', 'div id="content"', 'div class="article-body"',
           'div class="entry-content"', 'div class="post-text"', 'section class="story"', 'div id="main-text"', 'div role="main"']
MENUS = ['nav', 'div class="menu"', 'div id="navigation"', 'ul class="breadcrumb"', 'div class="nav-links"', 'div class="pagination"',
         'div class="toolbar"', 'div class="topbar"']
HEADERS = ['header', 'div class="header"', 'div id="masthead"', 'div class="site-header"', 'div class="banner"', 'div class="site-title"']
FOOTERS = ['footer', 'div class="footer"', 'div id="site-footer"', 'div class="copyright"', 'div class="legal"', 'div class="bottom"']
SIDEBARS = ['aside', 'div class="sidebar"', 'div id="side-column"', 'div class="related"', 'section class="recommended"',
            'div class="widget"', 'div class="more-stories"', 'div class="trending"', 'div class="tags"', 'div class="author-bio"']
NOTICES = ['div class="cookie-notice"', 'div id="consent"', 'div class="alert"', 'div class="notice"', 'div class="popup"',
           'div class="newsletter"', 'div class="subscribe"', 'div role="dialog"', 'div class="gdpr"', 'div class="paywall"',
           'dialog', 'div class="modal overlay"']
ADVERTS = ['div class="ad"', 'div class="advert"', 'div class="sponsored"', 'div class="promo"', 'div id="ads"',
           'div class="advertisement"', 'aside class="ad"', 'section class="promotion"', 'div class="adsbygoogle"', 'p class="ad"']
FORMS = ['form', 'form class="search"', 'form id="login"', 'form class="contact"']
COMMENTS = ['section id="comments"', 'div class="comments"', 'div class="comment-list"', 'ol class="comment"',
            'div id="disqus"', 'div class="responses"', 'section class="discussion"', 'div class="replies"', 'div class="user-comments"']


class _Page:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.html: list[str] = []
        self.labels: list[int] = []

    def words(self, low: int, high: int, stop: bool = True) -> str:
        syllables = "ka lo mi tor en sa du ri pel an os ve chi um gra".split()
        text = " ".join("".join(self.draw.choices(syllables, k=self.draw.randint(1, 4)))
                        for _ in range(self.draw.randint(low, high)))
        return text.capitalize() + (self.draw.choice(".....?!") if stop else "")

    def block(self, tag: str, text: str, label: int, closed: bool = True) -> None:
        self.html.append(f"<{tag}>{text}" + (f"</{tag.split()[0]}>" if closed else ""))
        self.labels.append(label)

    def inside(self, element: str, fill) -> None:
        self.html.append(f"<{element}>")
        fill()
        self.html.append(f"</{element.split()[0]}>")

    def links(self) -> None:
        self.html.append("<ul>")
        for _ in range(self.draw.randint(2, 7)):
            self.block("li", f'<a href="/x">{self.words(1, 4, False)}</a>', 0)
        self.html.append("</ul>")

    def prose(self) -> None:
        """Short or long text outside the article, bare or in paragraphs."""
        kind = self.draw.random()
        if kind < 0.4:
            self.html.append(self.words(2, 25))
            self.labels.append(0)
        else:
            for _ in range(self.draw.randint(1, 3)):
                self.block(self.draw.choice(["p", "p", "div", "h3"]), self.words(3, 40), 0)

    def legal(self) -> None:
        self.html.append(f"&copy; {self.words(1, 3, False)} &middot; {self.words(2, 12)}")
        self.labels.append(0)

    def fields(self) -> None:
        self.block("label", self.words(1, 3, False), 0)
        self.html.append('<input name="q">')
        self.block("button", self.words(1, 2, False), 0)

    def reader_comments(self) -> None:
        for _ in range(self.draw.randint(1, 4)):
            self.block(self.draw.choice(["p", "p", "div", 'div class="comment-body"', "li"]), self.words(3, 60), 0)

    def extras(self, chance: float) -> None:
        kinds = [(MENUS, self.links), (ADVERTS, self.prose), (NOTICES, self.prose), (SIDEBARS, self.links),
                 (SIDEBARS, self.prose), (FORMS, self.fields), (HEADERS, self.prose)]
        for names, fill in self.draw.sample(kinds, len(kinds)):
            if self.draw.random() < chance:
                self.inside(self.draw.choice(names), fill)

    def article(self) -> None:
        if self.draw.random() < 0.8:
            self.block("h1", self.words(2, 12, self.draw.random() < 0.3), 1)
        for _ in range(self.draw.choice([1, 1, 2, 3, 5, 8, 14])):
            kind = self.draw.random()
            if kind < 0.7:
                text = self.words(1, self.draw.choice([3, 12, 60, 120]))
                if self.draw.random() < 0.2:
                    text += f' <a href="/y">{self.words(1, 4, False)}</a> {self.words(1, 9)}'
                self.block("p", ("<b>" if self.draw.random() < 0.1 else "") + text, 1, self.draw.random() < 0.8)
            elif kind < 0.78:
                self.block(self.draw.choice(["h2", "h3"]), self.words(1, 8, False), 1)
            elif kind < 0.86:
                self.html.append("<ul>")
                for _ in range(self.draw.randint(1, 4)):
                    self.block("li", self.words(1, 20), 1)
                self.html.append("</ul>")
            elif kind < 0.92:
                self.block(self.draw.choice(["blockquote", "pre", "div", "td"]), self.words(2, 30), 1)
            else:
                self.extras(0.12)

    def build(self) -> tuple[str, list[int]]:
        self.html.append("<!DOCTYPE html><html><head><title>x</title></head><body>")
        self.extras(0.4)
        place = self.draw.choice(ARTICLE) if self.draw.random() < 0.9 else "div"
        self.inside(place, self.article)
        if self.draw.random() < 0.5:
            self.inside(self.draw.choice(COMMENTS), self.reader_comments)
        self.extras(0.3)
        if self.draw.random() < 0.85:
            self.inside(self.draw.choice(FOOTERS), self.draw.choice([self.legal, self.prose, self.links]))
        self.html.append("</body></html>")
        return "".join(self.html), self.labels


def labelled_pages(count: int, seed: int = 1) -> Iterator[tuple[str, list[int]]]:
    """``count`` pages, each with the labels of its blocks in page order: 1 for the article."""
    for i in range(count):
        yield _Page(seed * 1_000_003 + i).build()
