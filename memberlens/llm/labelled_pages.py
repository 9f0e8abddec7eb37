"""Labelled web pages that the main text extractor learns from.

The pages are made up for training: each is put together at random from the parts that web pages
commonly have, under names that they commonly go by. ``data-main`` marks an element with main text and
``data-rest`` one inside it that isn't part of it.
"""

from __future__ import annotations

from random import Random

MAIN, REST = "data-main", "data-rest"

# Class names or ids of boxes around the page, and of those around the main text.
_FRAMES = "page wrapper container site layout content-sidebar-wrap row outer main-wrapper".split()
_BODIES = "content article post entry-content story article-body main main-content post-body text".split()
_SENTENCE = "A sentence that goes on for a while, as they do in a paragraph. "


class _Parts:
    """Random parts of pages; every method returns the markup of one."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def words(self) -> str:
        return self.pick(["word", "some words", "a few words here", "a line of text, not a long one", "Short and done."])

    def paragraph(self) -> str:
        return (_SENTENCE * self.pick([1, 2, 2, 3, 6])).strip()

    def links(self) -> str:
        items = [f'<a href="/">{self.words()}</a>' for _ in range(self.pick([2, 3, 6]))]
        return self.pick([" ".join(items), " | ".join(items), "<ul>" + "".join(f"<li>{a}</li>" for a in items) + "</ul>"])

    def box(self, inside: str, names: str, tags: str = "div", mark: str = "") -> str:
        tag, name = self.pick(tags.split()), self.pick(names.split())
        named = f' {self.pick(["class", "class", "id", "role"])}="{name}"' if tag == "div" or self.random.random() < 0.5 else ""
        return f"<{tag}{named}{mark}>{inside}</{tag}>"

    def several(self, part, least: int, most: int) -> str:
        return "".join(part() for _ in range(self.random.randint(least, most)))

    # What surrounds the main text.

    def menu(self) -> str:
        return self.box(self.links(), "menu nav navbar main-nav top-menu breadcrumbs navigation", "div nav nav")

    def header(self) -> str:
        title = self.pick(["", f"<h2>{self.words()}</h2>", f"<p>{self.words()}</p>"])
        return self.box(title + self.pick(["", self.menu(), self.links()]), "header site-header masthead banner", "div header header")

    def notice(self) -> str:
        button = self.pick(["", f"<button>{self.words()}</button>"])
        return self.box(f"<p>{self.pick([self.words(), self.paragraph()])}</p>{button}", "notice cookie-notice consent popup alert newsletter subscribe")

    def advert(self) -> str:
        return self.box(self.pick([self.words(), self.paragraph(), f"<p>{self.words()}</p>", f'<a href="/">{self.words()}</a>']), "ad ads advert sponsored promo ad-container", "div div aside")

    def sidebar(self) -> str:
        part = lambda: self.pick([f"<h3>{self.words()}</h3>{self.links()}", f"<h3>{self.words()}</h3><p>{self.pick([self.words(), self.paragraph()])}</p>", f"<p>{self.paragraph()}</p>", f"<p>{self.words()}</p>"])
        return self.box(self.several(part, 1, 3), "sidebar side-bar widget-area sidebar-right complementary", "div div aside")

    def comments(self) -> str:
        said = lambda: self.pick([self.words(), f"<p>{self.paragraph()}</p>", f"<p>{self.words()}</p>", f"<p>{self.paragraph()}</p><p>{self.paragraph()}</p>"])
        one = self.pick([lambda: self.box(said(), "comment comment-body reply", "div div article"), lambda: f"<li>{said()}</li>", said])
        title = self.pick(["", f"<h3>{self.words()}</h3>"])
        return self.box(title + self.several(one, 1, 5), "comments comment-list disqus post-comments replies", "div div section").replace("<section>", '<section id="comments">')

    def related(self) -> str:
        return self.box(f"<h3>{self.words()}</h3>{self.links()}", "related related-posts recommended share social", "div div aside")

    def form(self) -> str:
        if self.random.random() < 0.4:
            return f"<select><option>{self.words()}</option><option>{self.words()}</option></select>"
        return f"<form><label>{self.words()}</label><p>{self.words()}</p><button>{self.words()}</button></form>"

    def footer(self) -> str:
        return self.box(self.pick([self.words(), f"<p>{self.words()}</p>", self.links(), self.paragraph(), f"<p>{self.words()}</p>{self.links()}"]), "footer site-footer copyright contentinfo", "div footer footer")

    # The main text.

    def block(self) -> str:
        item = self.pick([self.words, self.paragraph])
        rows = lambda tag: "".join(f"<{tag}>{item()}</{tag}>" for _ in range(self.pick([1, 2, 3, 5])))
        heading = self.pick(["h2", "h3"])
        return self.pick([
            *[f"<p>{self.paragraph()}</p>"] * 6, *[f"<p>{self.words()}</p>"] * 2, f"<{heading}>{self.words()}</{heading}>",
            f"<ul>{rows('li')}</ul>", f"<ol>{rows('li')}</ol>", f"<ul><li><a href='/'>{self.words()}</a>, {self.words()}</li>{rows('li')}</ul>",
            f"<blockquote><p>{item()}</p></blockquote>", f"<blockquote>{item()}</blockquote>", f"<pre>{item()}</pre>",
            f"<figure><img src='/'><figcaption>{item()}</figcaption></figure>", f"<table><tr>{rows('td')}</tr><tr>{rows('td')}</tr></table>",
            f"<dl><dt>{self.words()}</dt><dd>{item()}</dd></dl>", f"<div>{item()}</div>", f"<div><p>{item()}</p></div>", f"<section><h2>{self.words()}</h2><p>{item()}</p></section>",
        ])

    def main_text(self) -> str:
        rest = lambda part: part().replace(">", f" {REST}>", 1)
        inner = self.pick([lambda: "", lambda: "", lambda: "", lambda: rest(self.pick([self.advert, self.related, self.form, self.form, self.comments, self.sidebar, self.footer]))])
        title = self.pick([f"<h1>{self.words()}</h1>", f"<header><h1>{self.words()}</h1></header>", ""])
        blocks = title + self.several(self.block, 1, 4) + inner() + self.several(self.block, 1, 5) + inner()
        kind = self.random.random()
        if kind < 0.05:
            return self._loose()
        if kind < 0.3:  # hardly any text
            blocks = title + self.several(lambda: f"<p>{self.pick([self.words, self.words, self.paragraph])()}</p>", 1, 2)
        return self.box(blocks, " ".join(_BODIES), "div div article article main", f" {MAIN}")

    def _loose(self) -> str:
        """Main text without an element of its own."""
        title = self.pick(["", f"<h1 {MAIN}>{self.words()}</h1>"])
        return title + self.several(lambda: f"<p {MAIN}>{self.pick([self.words, self.paragraph, self.paragraph])()}</p>", 2, 6)

    def page(self) -> str:
        maybe = lambda *parts: "".join(self.pick([part, str])() for part in parts)
        middle = maybe(self.notice, self.advert, self.sidebar) + self.main_text() + maybe(self.comments, self.sidebar, self.related, self.advert, self.form)
        for _ in range(self.pick([0, 0, 1, 1, 2])):
            middle = self.box(middle, " ".join(_FRAMES + _BODIES[:1]), "div div div main section")
        top, end = maybe(self.header, self.menu, self.notice), maybe(self.related, self.footer, self.notice)
        whole = top + middle + end
        return f"<html><body>{self.pick([whole, self.box(whole, ' '.join(_FRAMES))])}</body></html>"


def labelled_pages(count: int = 1000, seed: int = 1) -> list[str]:
    """``count`` pages; the same seed always gives the same ones."""
    parts = _Parts(seed)
    return [parts.page() for _ in range(count)]
