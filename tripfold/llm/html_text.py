"""Main text of web pages by composite text density.

For every element of a page the characters per tag are computed, lowered where
many characters or tags belong to links.  The element whose children have the
highest densities in sum holds the article.  Text beside it counts as well if
it is at least as dense as the sparsest element on the way up to the body.  An
<article> or <main> on that way counts as a whole.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from .texts import per_text

#: Elements that never hold article text.
SKIPPED = frozenset("""head script style noscript template svg canvas iframe object nav footer aside button select
    textarea dialog menu""".split())
#: Words in an element's class, id or role that mark menus, notices, adverts, comments and the like.
NOISE = frozenset("""ad ads advert advertisement adverts sponsor sponsored promo banner cookie cookies consent gdpr notice
    newsletter subscribe subscription signup login popup modal overlay sidebar aside menu nav navbar navigation breadcrumb
    breadcrumbs footer comment comments disqus respond replies share sharing social related recommended widget toolbar
    pagination pager copyright masthead complementary contentinfo search alert""".split())
#: Of these, words that mark what readers wrote.
REPLIES = frozenset("comment comments disqus respond replies".split())
#: Names that begin with these say what a layout has or lacks, not what an element is.
STATES = frozenset("has have is no not with without show hide".split())
#: Marks of elements: FRAME gives way to an article inside, ANSWERS and NEVER to nothing.
NONE, FRAME, ANSWERS, NEVER = range(4)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
#: Elements that end when one of the same group starts.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("""p div ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre section article header footer nav aside form
    hr figure main address fieldset details""".split())
CLOSED = frozenset("article main section div table ul ol dl body blockquote td th".split())


class Page(HTMLParser):
    """The page's elements in page order, each with its parent and texts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks = ["#root"], [-1], [NONE]
        self.texts: list[tuple[int, str]] = []  # (element, text or a break)
        self.open = [0]
        self.feed(html)
        self.close()
        self.noise = self._noise()

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_P:
            self._end({"p"})
        if tag in ENDED_BY:
            self._end(ENDED_BY[tag])
        above = self.open[-1]
        mark = FRAME if tag == "form" else NONE
        if tag in SKIPPED or (tag == "header" and not self._inside_article()):
            mark = NEVER
        elif attrs and tag not in ("body", "html", "article", "main"):
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
            words = {w for name in names if STATES.isdisjoint((parts := re.split(r"[^a-z]+", name))[:1]) for w in parts}
            if any(k == "hidden" for k, _ in attrs):
                mark = NEVER
            elif not REPLIES.isdisjoint(words):
                mark = ANSWERS
            elif not NOISE.isdisjoint(words):
                mark = FRAME
        self.tags.append(tag)
        self.parents.append(above)
        self.marks.append(mark)
        if tag not in INLINE:
            self.texts.append((above, " "))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.tags[self.open[depth]]
            if found == tag:
                del self.open[depth:]
                break
            if found in CLOSED and tag not in CLOSED and tag not in ("html", "nav", "footer", "aside", "form", "header"):
                break  # a stray end tag does not leave its block
        if tag not in INLINE:
            self.texts.append((self.open[-1], " "))

    def handle_data(self, data):
        self.texts.append((self.open[-1], data))

    def _end(self, tags):
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.tags[self.open[depth]]
            if found in tags:
                del self.open[depth:]
                return
            if found not in INLINE:
                return

    def _noise(self) -> list[bool]:
        """Which elements are left out: marked ones with all they hold.

        Around the page's article, marks of menus, notices and the like are taken
        for names of the layout.  Where they would leave no text at all, so are
        those of elements that hold marked ones themselves, as a form around a whole page does.
        """
        n = len(self.tags)
        marked, barred, chars, holds = [False] * n, [False] * n, [0] * n, [False] * n
        for i in range(1, n):
            above = self.parents[i]
            marked[i] = marked[above] or self.marks[i] != NONE
            barred[i] = barred[above] or self.marks[i] in (ANSWERS, NEVER)
        for element, text in self.texts:
            if not barred[element]:
                chars[element] += len(text.strip())
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            holds[self.parents[i]] |= holds[i] or self.marks[i] != NONE
        articles = [i for i in range(n) if self.tags[i] in ("article", "main") and not barred[i] and chars[i]]
        article = max([i for i in articles if not marked[i]] or articles, key=chars.__getitem__, default=0)
        layout = set()
        while article > 0:
            layout.add(article)
            article = self.parents[article]
        noise = self._left_out(layout)
        if not any(text.strip() and not noise[element] for element, text in self.texts):
            noise = self._left_out({i for i in range(n) if self.marks[i] == FRAME and holds[i]})
        return noise

    def _left_out(self, layout: set[int]) -> list[bool]:
        noise = [False] * len(self.tags)
        for i in range(1, len(noise)):
            noise[i] = noise[self.parents[i]] or self.marks[i] != NONE and i not in layout
        return noise

    def _inside_article(self):
        return any(self.tags[i] in ("article", "main") for i in self.open)


def main_text(html: str | None) -> str:
    """The article text of one page; empty for null, empty or textless pages."""
    if not html:
        return ""
    page = Page(html)
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [1] * n, [0] * n, [0] * n
    for element, text in page.texts:
        if not page.noise[element]:
            chars[element] += len(text) - text.count(" ") - text.count("\n")
    for i in range(n - 1, 0, -1):  # children come after their parents
        above = page.parents[i]
        if page.noise[i]:
            continue
        if page.tags[i] == "a":
            link_chars[i], link_tags[i] = chars[i], link_tags[i] + 1
        chars[above] += chars[i]
        tags[above] += tags[i]
        link_chars[above] += link_chars[i]
        link_tags[above] += link_tags[i]
    if not chars[0]:
        return ""

    general = link_chars[0] / chars[0]
    density, sums = [0.0] * n, [0.0] * n
    for i in range(n - 1, 0, -1):
        c, links = chars[i], link_chars[i]
        if c and not page.noise[i]:
            base = math.log(c / max(c - links, 1) * links + general * c + math.e)
            ratio = max(c / max(links, 1) * tags[i] / max(link_tags[i], 1), 1.0)
            density[i] = c / tags[i] * math.log(ratio + 1) / max(math.log(base + 1), 0.1)
        sums[page.parents[i]] += density[i]
    best = max(range(n), key=sums.__getitem__)
    path = [best]
    while path[-1] > 0:
        path.append(page.parents[path[-1]])
    limit = min((density[i] for i in path if i and page.tags[i] not in ("html", "#root")), default=0.0)
    article = next((i for i in reversed(path) if page.tags[i] in ("article", "main")), None)

    whole = {best if article is None else article}
    inside, on_path = [False] * n, set(path)
    for i in range(n):
        above = page.parents[i]
        inside[i] = not page.noise[i] and (i in whole or above >= 0 and (
            inside[above] or above in on_path and i not in on_path and density[i] >= limit > 0))
    return " ".join("".join(text if inside[element] or element in on_path and not page.noise[element] else " "
                            for element, text in page.texts).split())


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Rows (id, text), one for each row of ``pages``; text is never null."""
    return per_text(pages, id_col, html_col, lambda html: (main_text(html),), {"text": "string"})
