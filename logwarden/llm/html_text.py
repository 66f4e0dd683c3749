"""Extracts the main text of web pages with gradient-boosted trees over their elements.

Every block element of a page is described by the words of its class, id and role, its depth,
the text density and link share of its subtree, and its siblings.  The trees give each the odds
of belonging to the main text.  Decoding picks the set of elements with the best total odds in
which no element is kept below a dropped one.

How much a word tells is learned: the share of pages on which elements of that name are main text.
Words are whole names, so ``comments`` says nothing about ``comment-culture``.  A short list of
common English names gives them a weight before any page is seen.

The truth comes from publishers' own marks (``itemprop``), and on pages without these from the
elements that name the main part (``article`` or ``main``).  Of either kind at most ``TRAINING_PAGES``
pages of up to ``TRAINING_CHARS`` characters are read, those with the smallest hash of their id.
They are read as they are and with marks and names hidden, so that the trees also learn from
density, and pages without marks also with named page furniture among the main text.

Defined results: a null or empty page, or one without main text, gives the empty text;
unclosed and cut-off markup is closed at the end of the page, but elements without text of the
page (a button, say) at the next block or where the block around them ends; repeated rows give equal texts;
without a page that tells its main part every element is judged by its words alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions import markup
from logwarden.llm.sampling import smallest_hashes
from logwarden.sources.tables import read_table

TRAINING_PAGES = 400
TRAINING_CHARS = 100_000
ROUNDS, DEPTH, RATE, BINS = 30, 3, 0.3, 24

#: Names, classes, ids and roles that usually are no part of the main text.
FURNITURE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies copyright dialog disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination paywall popup promo promoted recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
#: Those that usually are.
CONTENT = frozenset("article articlebody body content entry main post story text".split())
#: Elements whose content is never text of the page.
_HIDDEN = frozenset("script style noscript template svg iframe object select textarea button title canvas".split())
_RAW = frozenset("script style textarea title".split())
#: Hidden elements that can hold others of their name.
_NESTING = frozenset("object svg template".split())
#: Elements that stand in hidden ones only.
_INNER = frozenset("circle defs g line optgroup option param path polygon rect text tspan use".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)
#: Open elements that a new block of the given name ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
_ENDS |= {"th": {"td", "th"}, "option": {"option"}}
_STOPS = re.compile(r"[.,;:!?]")
MAIN_MARK = "data-main-part"
#: Holds the publisher's marks where the trees are not to see them.
HIDDEN_MARKS = "data-marks"
#: Elements that are left out of a text that holds them.
_LEFT_OUT = frozenset("aside form nav".split())
#: Elements that never hold a page's main part, even if they hold an article.
_ASIDE = frozenset("aside footer nav".split())


@dataclass
class Page:
    """Block elements in page order and the runs of text directly in them."""

    names: list[str] = field(default_factory=list)
    words: list[frozenset] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    #: "text" for elements that the publisher marks as main text, "article" or "main" for those named so, else empty.
    marked: list[str] = field(default_factory=list)
    #: Elements that are no part of a main text around them.
    left_out: list[bool] = field(default_factory=list)
    #: (element, text, length of it inside links); a new entry begins a new block.
    runs: list[tuple[int, str, int]] = field(default_factory=list)

    def open(self, name: str, attributes: str, parent: int) -> int:
        own = markup.attributes_of(attributes) if attributes else {}
        words = {name} if name in FURNITURE or name in CONTENT else set()
        for attribute in ("class", "id", "role", "itemprop"):
            words.update(own.get(attribute, "").lower().split())
        if "hidden" in own:
            words.add("hidden")
        marks = (own.get("itemprop", "") + " " + own.get(HIDDEN_MARKS, "")).split()
        self.names.append(name)
        self.words.append(frozenset(words))
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        main = name if name in ("article", "main") else own.get(MAIN_MARK, "")
        self.marked.append("text" if "articleBody" in marks or "headline" in marks else main)
        self.left_out.append(name in _LEFT_OUT or "hidden" in own or "comment" in marks)
        return len(self.names) - 1


def parse(source: str | None) -> Page:
    """Reads a page into its block elements; inline markup belongs to the block around it."""
    source, page = source or "", Page()
    stack = [("", page.open("", "", -1))]
    opened: Counter[str] = Counter()
    links = 0
    #: Open elements from the outermost hidden one on; without an end tag it ends at the next block.
    hidden: list[str] = []
    endless: set[str] = set()
    parts: list[str] = []
    linked = at = 0
    loose = False

    def end_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            page.runs.append((stack[-1][1], text, linked))
        parts, linked = [], 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            linked += len(text) if links else 0

    def has_end(name: str) -> bool:
        if name in endless:
            return False
        tag = re.compile(rf"<(/{'' if name in _NESTING else '?'}){name}\b", re.I).search(source, at)
        if tag is None:
            endless.add(name)
        return tag is not None and tag[1] == "/"

    while found := markup.TOKEN.search(source, at):
        take(source[at : found.start()])
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3)
        if name is None:
            continue
        name = name.lower()
        if name in _INLINE:
            if name == "br":
                take(" ")
            elif name == "a":
                links = 0 if closing else 1
            continue
        if name == "head":
            # All that can stand in a head is hidden by itself, so the head may end anywhere.
            continue
        if name in _HIDDEN and not closing:
            if name in _RAW:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif not attributes.endswith("/"):
                loose = loose if hidden else not has_end(name)
                hidden.append(name)
            continue
        if hidden and closing and name in hidden:
            del hidden[len(hidden) - 1 - hidden[::-1].index(name) :]
            continue
        if name in _HIDDEN:
            continue
        if hidden and ((loose and name not in _INNER) or name == "body" or (closing and opened[name] > 0)):
            hidden.clear()
        if hidden:
            if not closing and name not in markup.VOID and not attributes.endswith("/"):
                hidden.append(name)
            continue
        end_block()
        if closing:
            while opened[name] > 0:
                block = stack.pop()[0]
                opened[block] -= 1
                if block == name:
                    break
            links = 0
        elif name not in markup.VOID:
            ended = _ENDS.get(name, set())
            while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] in ended):
                opened[stack.pop()[0]] -= 1
            opened[name] += 1
            stack.append((name, page.open(name, attributes, stack[-1][1])))
    take(source[at:])
    end_block()
    return page


def word_weights(pages: list[Page]) -> dict[str, float]:
    """How much each word speaks for main text (above zero) or against it: log odds over the pages that have it."""
    inside, outside = Counter(), Counter()
    for page in pages:
        main = main_elements(page)
        inside.update({word for words, is_main in zip(page.words, main) if is_main for word in words})
        outside.update({word for words, is_main in zip(page.words, main) if not is_main for word in words})
    weights = {}
    for word in FURNITURE | CONTENT | inside.keys() | outside.keys():
        before = (1, 7) if word in FURNITURE else (4, 1) if word in CONTENT else (2, 2)
        weights[word] = float(np.log((inside[word] + before[0]) / (outside[word] + before[1])))
    return weights


def furniture_elements(page: Page, named: np.ndarray) -> np.ndarray:
    """Which of the elements ``named`` as furniture are furniture.

    The body is none, and neither is an article or main element with half of the page's text or what
    holds it: there, such words tell what else is on the page.
    """
    named = named & np.array([name not in ("html", "body") for name in page.names])
    found, text = named.copy(), np.zeros(len(named))
    if not any(name in ("article", "main") for name in page.names) or not named.any():
        return found
    for element, run, _ in page.runs:
        text[element] += len(run)
    for i in range(len(text) - 1, 0, -1):
        text[page.parents[i]] += text[i]
    for part in ("article", "main"):
        parts = [i for i, name in enumerate(page.names) if name == part and 2 * text[i] >= text[0]]
        at = max(parts, key=text.__getitem__, default=0)
        while at > 0:
            found[at] &= page.names[at] in _ASIDE
            at = page.parents[at]
    return found


def element_features(page: Page, weights: dict[str, float]) -> np.ndarray:
    """One row per block element."""
    n = len(page.names)
    text, linked, stops, tags = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    for element, run, in_links in page.runs:
        text[element] += len(run)
        linked[element] += min(in_links, len(run))
        stops[element] += len(_STOPS.findall(run))
    own = text.copy()
    children, child_text = np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        for column in (text, linked, stops, tags):
            column[parent] += column[i]
        children[parent] += 1
        child_text[parent] += text[i]
    parents = np.maximum(0, np.array(page.parents))
    told = [[weights.get(word, 0.0) for word in words] for words in page.words]
    against = np.array([min(values, default=0.0) for values in told])
    # From 1 for furniture with all text of the page, which may be a wrapper, to 2 for furniture without text.
    furniture = furniture_elements(page, against < -1) * (2 - text / max(1.0, text[0]))
    content = np.array([max(values, default=0.0) > 1 and name != "body" for values, name in zip(told, page.names)], float)
    above_furniture, above_content = np.zeros(n), np.zeros(n)
    for i in range(1, n):
        above_furniture[i] = max(above_furniture[parents[i]], furniture[parents[i]])
        above_content[i] = max(above_content[parents[i]], content[parents[i]])
    siblings = children[parents]
    return np.column_stack(
        [
            np.maximum(furniture, above_furniture),
            furniture,
            content,
            above_content,
            np.array([name in ("p", "h1", "h2", "h3", "blockquote", "pre") for name in page.names], float),
            np.array([name in ("ul", "ol", "li") for name in page.names], float),
            np.array(page.depths, float),
            np.log1p(text),
            np.log1p(own),
            text / tags,
            linked / np.maximum(1, text),
            stops / np.maximum(1, text) * 100,
            text / max(1.0, text[0]),
            siblings,
            np.log1p(child_text[parents] / np.maximum(1, siblings)),
        ]
    )


def main_elements(page: Page) -> np.ndarray:
    """Which elements lie in the parts that a page tells to be its main ones, or hold them."""
    told = "text" in page.marked
    inside, dropped = np.zeros(len(page.names), dtype=bool), np.zeros(len(page.names), dtype=bool)
    for i, parent in enumerate(page.parents):
        begins = page.marked[i] == "text" if told else page.marked[i] != ""
        within = parent >= 0 and inside[parent]
        # Without marks, only its usual name tells furniture within an article.
        left_out = page.left_out[i] or (not told and not begins and not page.words[i].isdisjoint(FURNITURE))
        dropped[i] = (parent >= 0 and dropped[parent]) or (left_out and (within or (not told and page.names[i] in _ASIDE)))
        inside[i] = not dropped[i] and (begins or within)
    holds = inside.copy()
    for i in range(len(holds) - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    return holds


#: A page whose publisher marks its text.
MARKED = r"(?i)\bitemprop\s*=[^>]*\barticleBody\b"
_MARKED = re.compile(MARKED)


def training_variants(source: str) -> list[str]:
    """A marked page as it is, without its marks, and without the names of its parts as well.

    Any other page as it is, with its main part's name hidden, with furniture put into its main part, and in wrappers.

    That furniture holds prose of the page itself, so only its name tells it from main text.  The
    wrappers bear names of furniture as well.
    """
    if _MARKED.search(source):
        unmarked = re.sub(r"(?i)\bitemprop(?=\s*=)", HIDDEN_MARKS, source)
        return [source, unmarked, _hide_main(unmarked)]
    prose = re.findall(r"<p\b[^>]*>([^<]+)", source)
    name = sorted(FURNITURE)[len(source) % len(FURNITURE)]
    box = f'<div class="{name}"><p>{prose[len(source) % len(prose)] if prose else name}</p></div>'
    hidden = _hide_main(source)
    mixed = [re.sub(r"</p>|</h1>", lambda end: end[0] + box, page, count=2) for page in (source, hidden)]
    wrapper = f'<div class="with-{name}">'
    around_page = re.sub(r"<body\b[^>]*>", lambda body: body[0] + wrapper, hidden, count=1)
    around_main = re.sub(r"<(?:article|main)\b", lambda start: wrapper + start[0], mixed[0])
    around_main = re.sub(r"</(?:article|main)\s*>", lambda end: end[0] + "</div>", around_main)
    return [source, hidden, *mixed, around_page, _hide_main(around_main)]


def _hide_main(source: str) -> str:
    """A page whose article and main elements are plain ones with a mark."""
    return re.sub(r"</(?:article|main)\b", "</div", re.sub(r"<(article|main)\b", rf"<div {MAIN_MARK}=\1 ", source))


@dataclass
class Trees:
    """Boosted regression trees of fixed depth; each has a feature and bound per inner node and a value per leaf."""

    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, bounds, leaves in self.trees:
            at = np.zeros(len(x), dtype=int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, features[at]] > bounds[at])
            total += leaves[at - len(features)]
        return total


def fit_trees(x: np.ndarray, truth: np.ndarray) -> Trees:
    """Gradient boosting with the logistic loss on binned features."""
    share = np.clip(truth.mean(), 0.01, 0.99)
    model = Trees(float(np.log(share / (1 - share))))
    bounds = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(b, column, side="left") for b, column in zip(bounds, x.T)])
    odds = np.full(len(x), model.base)
    inner = 2**DEPTH - 1
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-odds))
        slope, weight = truth - chance, chance * (1 - chance)
        features, cuts, at = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(x), int)
        for node in range(inner):
            mine = np.flatnonzero(at == node)
            best = 1e-6
            for f, limits in enumerate(bounds):
                g = np.bincount(binned[mine, f], slope[mine], len(limits) + 1).cumsum()
                h = np.bincount(binned[mine, f], weight[mine], len(limits) + 1).cumsum()
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                cut = int(gain[:-1].argmax())
                if gain[cut] > best:
                    best, features[node], cuts[node] = gain[cut], f, limits[cut]
            at[mine] = 2 * node + 1 + (x[mine, features[node]] > cuts[node])
        leaf = at - inner
        leaves = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        odds += leaves[leaf]
        model.trees.append((features, cuts, leaves))
    return model


def decode(page: Page, odds: np.ndarray) -> np.ndarray:
    """The elements to keep: best total odds with every kept element's ancestors kept."""
    value = odds.copy()
    for i in range(len(value) - 1, 0, -1):
        value[page.parents[i]] += max(0.0, value[i])
    keep = value > 0
    for i in range(1, len(keep)):
        keep[i] &= keep[page.parents[i]]
    return keep


@dataclass
class Extractor:
    """What words tell, and the trees that weigh it against the page's structure."""

    weights: dict[str, float]
    trees: Trees

    def texts(self, sources: list[str | None]) -> list[str]:
        """The main text of each page."""
        pages = [parse(source) for source in sources]
        if not pages:
            return []
        odds = self.trees.odds(np.concatenate([element_features(page, self.weights) for page in pages]))
        texts = []
        for page, own in zip(pages, np.split(odds, np.cumsum([len(page.names) for page in pages])[:-1])):
            keep = decode(page, own)
            texts.append("\n\n".join(text for element, text, _ in page.runs if keep[element]))
        return texts


def learn(sources: list[str]) -> Extractor:
    """Trains on pages that tell their main part."""
    weights = word_weights([parse(source) for source in sources])
    read = [parse(variant) for source in sources for variant in training_variants(source)]
    if not read:
        return Extractor(weights, Trees(1.0, [(np.zeros(7, int), np.full(7, 0.5), np.repeat([0.0, -9.0], 4))]))
    features = np.concatenate([element_features(page, weights) for page in read])
    return Extractor(weights, fit_trees(features, np.concatenate([main_elements(page) for page in read])))


def fit_extractor(pages: DataFrame, max_pages: int = TRAINING_PAGES, max_chars: int = TRAINING_CHARS) -> Extractor:
    """Trains on ``pages`` (page_id, html) that mark or name their main part, at most ``max_pages`` of either kind."""
    short = pages.filter(F.length("html") <= max_chars).select("page_id", "html")
    marked = F.col("html").rlike(MARKED)
    named = ~marked & F.col("html").rlike(r"<(article|main)\b")
    return learn([row.html for kind in (marked, named) for row in smallest_hashes(short.filter(kind), "page_id", max_pages).collect()])


def extract_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """page_id, url, text and n_chars of every page; blocks are joined by an empty line."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = model.texts(batch["html"])
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kind}, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, learned from these pages and from those whose publishers mark it."""
    pages = read_table(spark, tables_dir, "pages")
    known = pages.select("page_id", "html").unionByName(read_table(spark, tables_dir, "site_pages").select("page_id", "html"))
    return extract_text(pages, fit_extractor(known))
