"""The main text of web pages, found by a probabilistic model over the page's element tree.

Every element and every run of text is a node that is main text, something else, or a frame around
both. A node's own features (its tag, hints in its class names, its length and links) speak for one
of these, and so does its parent: what lies inside main text mostly is main text, and what lies
inside a menu is no more than that. Messages passed from the leaves to
the root and back combine all of this exactly, since the graph is a tree, into each run's
probability of being main text. All tables of the model are counted from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from memberlens.llm.batches import append_columns, texts
from memberlens.llm.labelled_pages import MAIN, REST, labelled_pages

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
      | <(/?)([a-zA-Z][^\s/>]*)([^>]*)>  # with a quote that doesn't end""",
    re.VERBOSE | re.DOTALL,
)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
# Elements whose content is no part of the page's text; without an end tag they go on to its end.
_HIDDEN = {"script", "style", "template", "textarea", "title", "iframe"}
# Descriptions of a drawing that browsers don't show; without an end tag they are text.
_NOTES = {"desc", "metadata"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
# What stands in for something that a browser can't show is text like that around it.
_INLINE |= {"noscript", "object", "param"}
# Formulas and drawings stand within a line.
_INLINE |= set(
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtext munder munderover none semantics"
    " svg animate animatemotion animatetransform circle clippath defs ellipse filter foreignobject g image line lineargradient marker mask path pattern polygon polyline radialgradient rect set stop"
    " switch symbol textpath tspan use view".split()
)
# Parts of formulas and drawings that are set apart from the text before them.
_APART = {"br", "annotation", "annotation-xml", "mtr", "mlabeledtr", "mtd", "text"}
# An element that ends when one of these begins beside it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# A list of choices ends when anything else begins.
_CHOICES = {"select", "optgroup", "option"}
_KEEPS = {"ul", "ol", "dl", "table", "body", "html", "div", "article", "section", "main"}
# Elements that say nothing about their text by themselves, only by their hints.
_BOXES = {"div", "section", "aside", "nav", "header", "footer", "form"}
# Parts of tags, class names, ids and roles that tell what an element is for.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|aside|button|masthead|footer|contentinfo|copyright|side\w*|complementary|widget\w*"
    r"|comments?|repl(?:y|ies)|disqus|cookies?|consent|notice\w*|alert|popup|modal|overlay|newsletter|subscri\w*|share|sharing|social|related|recommended|search|login|form)(?=$|[\s_-])"
)
_AROUND = re.compile(r"(?:^|[\s_-])(?:page|wrap\w*|container|site|layout|outer|row|col\w*|grid)(?=$|[\s_-])")
_INSIDE = re.compile(r"(?:^|[\s_-])(?:main|content|article\w*|post|entry|story|body|text)(?=$|[\s_-])")

OTHER, MAIN_TEXT, FRAME = range(3)


@dataclass
class Page:
    """Nodes in page order, parents first; ``text`` is None for elements."""

    parents: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)

    def add(self, parent: int, features: tuple[str, ...], text: str | None, label: int) -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.text.append(text)
        self.labels.append(label)
        return len(self.parents) - 1


@lru_cache(1 << 14)
def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    named = {k.lower(): (v or "").strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    hints = " ".join([tag, *(named.get(a, "") for a in ("class", "id", "role"))])
    aside, inside, around = (bool(p.search(hints)) for p in (_ASIDE, _INSIDE, _AROUND))
    # A box around the main text and its surroundings may be named after both.
    hint = "around" if around and aside == inside else "aside" if aside else "inside" if inside else "none"
    return f"tag={'box' if tag in _BOXES else tag}", f"hint={hint}"


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    size = len(text)
    length = "words" if size < 35 else "sentence" if size < 120 else "long"
    links = "all" if 10 * linked > 8 * size else "some" if 10 * linked > 2 * size else "few"
    return (f"text={length}, links={links}",)


def parse_page(source: str) -> Page:
    """Build the tree of a page; markup may be unclosed, wrongly nested or cut off."""
    page = Page()
    root = page.add(-1, ("tag=html", "hint=none"), None, 0)
    open_elements, open_tags = [("html", root, 0)], Counter()
    endless = set()  # hidden elements that no end tag follows
    run: list[str] = []
    links = linked = 0  # depth of open links, characters inside them

    def end_run():
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            _, parent, label = open_elements[-1]
            page.add(parent, _text_features(text, linked), text, label)
        run.clear()
        linked = 0

    def add_text(raw: str):
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        run.append(text)
        linked += len(text.strip()) if links else 0

    def close(depth: int):
        open_tags.subtract(tag for tag, _, _ in open_elements[depth:])
        del open_elements[depth:]

    at, last = 0, source.rfind(">") + 1
    while match := _MARKUP.search(source, at, last):
        if match.start() > at:
            add_text(source[at : match.start()])
        at = match.end()
        if not match[2] and not match[5]:
            continue
        closing, tag, attributes = bool(match[1] or match[4]), (match[2] or match[5]).lower(), match[3] or match[6] or ""
        if tag in _HIDDEN or tag in _NOTES:
            if not closing and not attributes.endswith("/") and tag not in endless:
                end = re.compile(rf"</{re.escape(tag)}(?![^\s/>])[^>]*>", re.IGNORECASE).search(source, at)
                if end:
                    at = end.end()
                elif tag in _HIDDEN:
                    return page
                else:
                    endless.add(tag)
        elif tag == "a":
            links = max(0, links + (-1 if closing else 1))
        elif tag in _APART:
            run.append(" ")
        elif tag in _INLINE or tag in _VOID and tag != "hr" or tag.startswith("fe"):  # fe...: a drawing's filters
            continue
        else:
            end_run()
            links = 0
            if tag in _VOID:
                continue
            if closing:
                if open_tags[tag] > 0:
                    close(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag))
                continue
            if open_elements[-1][0] == "p" and tag != "select":
                close(-1)
            while tag not in _CHOICES and open_elements[-1][0] in _CHOICES:
                close(-1)
            closes = _CLOSES.get(tag, ())
            if any(open_tags[name] > 0 for name in closes):
                for depth in range(len(open_elements) - 1, 0, -1):
                    name = open_elements[depth][0]
                    if name in closes:
                        close(depth)
                        break
                    if name in _KEEPS:
                        break
            _, parent, label = open_elements[-1]
            if "data-" in attributes:
                label = 1 if MAIN in attributes else 0 if REST in attributes else label
            open_elements.append((tag, page.add(parent, _element_features(tag, attributes), None, label), label))
            open_tags[tag] += 1
    # A tag without an end takes the rest of the page with it.
    cut = _CUT_OFF.search(source, max(at, last))
    add_text(source[at : cut.start() if cut else len(source)])
    end_run()
    return page


@dataclass(frozen=True)
class TextModel:
    """Log tables: ``own`` by feature and state, ``given`` by the parent's and the node's state."""

    own: dict[str, np.ndarray]
    given: np.ndarray

    def marginals(self, page: Page) -> np.ndarray:
        """Each node's probability of being main text, by sum-product message passing."""
        nothing = np.zeros(len(self.given))
        given = np.exp(self.given - self.given.max()).tolist()
        own = {}
        for features in set(page.features):
            log = sum((self.own.get(f, nothing) for f in features), nothing)
            own[features] = np.exp(log - log.max()).tolist()
        # Plain floats, state by state: a page can have many nodes, and arrays this small are slow.
        (oo, om, of), (mo, mm, mf), (fo, fm, ff) = given
        belief = [own[features] for features in page.features]
        upward, parents = [None] * len(belief), page.parents
        for node in range(len(belief) - 1, 0, -1):
            o, m, f = belief[node]
            upward[node] = x, y, z = oo * o + om * m + of * f, mo * o + mm * m + mf * f, fo * o + fm * m + ff * f
            o, m, f = belief[parents[node]]
            o, m, f = o * x, m * y, f * z
            scale = o + m + f
            belief[parents[node]] = o / scale, m / scale, f / scale
        for node in range(1, len(belief)):
            o, m, f = belief[parents[node]]
            x, y, z = upward[node]
            x, y, z = o / x, m / y, f / z  # all but what the node itself told its parent
            o, m, f = belief[node]
            o, m, f = o * (oo * x + mo * y + fo * z), m * (om * x + mm * y + fm * z), f * (of * x + mf * y + ff * z)
            scale = o + m + f
            belief[node] = o / scale, m / scale, f / scale
        return np.array([b[MAIN_TEXT] / sum(b) for b in belief])


def node_states(page: Page) -> list[int]:
    """The state of each node of a labelled page; elements around the main text are frames."""
    states = [MAIN_TEXT if label else OTHER for label in page.labels]
    for node in range(len(states) - 1, 0, -1):
        parent = page.parents[node]
        if states[node] != OTHER and states[parent] == OTHER:
            states[parent] = FRAME
    return states


def train_text_model(pages: Iterable[str]) -> TextModel:
    """Count the model's tables from pages whose main text is marked (see ``labelled_pages``)."""
    own, given, seen = Counter(), np.full((3, 3), 0.2), np.zeros(3)
    for page in map(parse_page, pages):
        states = node_states(page)
        for parent, features, state in zip(page.parents, page.features, states):
            seen[state] += 1
            own.update((f, state) for f in features)
            if parent >= 0:
                given[states[parent], state] += 1
    tables = {f: np.log((np.array([own[f, s] for s in range(3)]) + 0.2) / (seen + 1)) for f in {f for f, _ in own}}
    return TextModel(tables, np.log(given / given.sum(axis=1, keepdims=True)))


@lru_cache(1)
def _own_model() -> TextModel:
    return train_text_model(labelled_pages())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: TextModel | None = None) -> DataFrame:
    """Add each page's main text: its runs of text in page order, one to a line.

    Character references are decoded and white space inside a run becomes one space. A page without
    main text, and a null or empty one, gives an empty text. ``model`` is by default trained on the
    labelled pages that come with the library.
    """
    model = model or _own_model()

    def start():
        def compute(batch):
            out = []
            for source in texts(batch, html_col):
                page = parse_page(source or "")
                likely = model.marginals(page)
                out.append("\n".join(t for t, p in zip(page.text, likely) if t is not None and p > 0.5))
            return [pa.array(out, pa.string())]

        return compute

    return append_columns(pages, html_col, f"`{text_col}` string", start)
