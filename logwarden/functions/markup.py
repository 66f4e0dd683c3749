"""Reads HTML into elements by the rules that browsers follow for open, implied and stray tags.

Contents that a table may not hold stay where they are written; browsers show them before it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import Any, NamedTuple

_SPACE = " \t\n\f\r"
_ATTRIBUTE = (
    rf"([^{_SPACE}/>][^{_SPACE}/>=]*+)"
    rf"(?:[{_SPACE}]*+=[{_SPACE}]*+(?:\"([^\"]*+)(?:\"|\Z)|'([^']*+)(?:'|\Z)|([^{_SPACE}\"'>][^{_SPACE}>]*+)|(?=>)))?+"
)
_ANY_ATTRIBUTE = re.sub(r"\((?=\[)", "(?:", _ATTRIBUTE)
#: A comment, a tag (its slash, name and attributes), or what is dropped: declarations and a tag cut off by the end.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(/?)([a-zA-Z][^{_SPACE}/>]*+)((?:[{_SPACE}/]++|{_ANY_ATTRIBUTE})*+)>"
    r"|<(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z)|</>|</?[a-zA-Z].*\Z",
    re.S,
)
_ATTRIBUTES = re.compile(_ATTRIBUTE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content holds no tags; references count in the last two only.
_RAW = frozenset("script style xmp iframe noembed noframes title textarea".split())
_DECODED = frozenset("title textarea".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSE_P = _HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header "
    "hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp".split()
)
_FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
#: Elements that end tags of other names do not close.
_SPECIAL = _CLOSE_P | VOID - {"wbr"} | frozenset(
    "applet body button caption colgroup head html iframe marquee noscript object script select style tbody td template "
    "textarea tfoot th thead title tr".split()
)
_SCOPE = frozenset("applet caption html table td th marquee object template".split())
_PARTS = frozenset("caption colgroup tbody td tfoot th thead tr".split())
#: What a new part of a table ends, up to the table around it.
_TABLE_ENDS = {"tr": {"table", "tbody", "thead", "tfoot"}, "td": {"table", "tbody", "thead", "tfoot", "tr"}}
_TABLE_ENDS["th"] = _TABLE_ENDS["td"]
_LISTS = {"li": ({"li"}, {"ol", "ul"}), "dd": ({"dd", "dt"}, set()), "dt": ({"dd", "dt"}, set())}


class Element:
    """An open element; ``state`` is free for the reader's user and starts as that of the parent."""

    __slots__ = ("attributes", "name", "parent", "state")

    def __init__(self, name: str, attributes: dict[str, str], parent: Element | None, state: Any = None):
        self.name, self.attributes, self.parent = name, attributes, parent
        self.state = state if parent is None else parent.state


class Event(NamedTuple):
    """A start tag, an end tag or a text; ``element`` is the one begun, or the one that is open after it."""

    kind: str
    value: str
    element: Element


def attributes_of(text: str) -> dict[str, str]:
    """Attributes by lower-case name; of two with one name the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTES.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


class _Stack:
    def __init__(self, state: Any):
        self.open = [Element("", {}, None, state)]
        self.names: Counter[str] = Counter()

    def push(self, name: str, attributes: dict[str, str]) -> Element:
        self.open.append(Element(name, attributes, self.open[-1]))
        self.names[name] += 1
        return self.open[-1]

    def cut(self, at: int) -> None:
        self.names.subtract(element.name for element in self.open[at:])
        del self.open[at:]

    def find(self, names: set[str] | frozenset[str], stops: set[str] | frozenset[str]) -> int:
        """Where the innermost open element of these names is, 0 if none is open within ``stops``."""
        if any(self.names[name] > 0 for name in names):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].name in names:
                    return at
                if self.open[at].name in stops:
                    break
        return 0

    def close(self, names: set[str] | frozenset[str], stops: set[str] | frozenset[str]) -> bool:
        at = self.find(names, stops)
        if at:
            self.cut(at)
        return at > 0

    def make_room(self, name: str) -> None:
        """Ends what cannot hold a new element of this name."""
        if name in _CLOSE_P:
            if name in _LISTS:
                self.close(_LISTS[name][0], _SPECIAL - _LISTS[name][0] - {"address", "div", "p"})
            self.close({"p"}, _SCOPE | {"button"})
            if name in _HEADINGS and self.open[-1].name in _HEADINGS:
                self.cut(len(self.open) - 1)
        elif name in _PARTS:
            at = self.find(_TABLE_ENDS.get(name, {"table"}), {"template"})
            if at:
                self.cut(at + 1)
        elif name == "button":
            self.close({"button"}, _SCOPE)
        elif name in ("option", "optgroup") and self.open[-1].name == "option":
            self.cut(len(self.open) - 1)

    def end(self, name: str) -> None:
        if name == "form":
            at = self.find({name}, _SCOPE)
            if at:
                # What is still open in a form stays open, and stays in it.
                self.names[name] -= 1
                del self.open[at]
        elif name in _HEADINGS:
            self.close(_HEADINGS, _SCOPE)
        elif name in _PARTS or name == "table":
            self.close({name}, {"template"} if name == "table" else {"table", "template"})
        elif name in _LISTS or name == "p":
            self.close({name}, _SCOPE | (_LISTS[name][1] if name in _LISTS else {"button"}))
        elif name in _SPECIAL or name in _FORMATTING:
            self.close({name}, _SCOPE - {name})
        else:
            self.close({name}, _SPECIAL)


def read(source: str | None, state: Any = None) -> Iterator[Event]:
    """Start tags, end tags and decoded texts of a page in order; comments and declarations are left out."""
    source, at = source or "", 0
    stack = _Stack(state)
    while at < len(source):
        found = TOKEN.search(source, at)
        text = source[at : found.start() if found else len(source)]
        if text:
            yield Event("text", html.unescape(text), stack.open[-1])
        if found is None:
            return
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3)
        if name is None:
            continue
        name = name.lower()
        if closing:
            if name not in ("html", "head", "body"):
                stack.end(name)
            yield Event("end", name, stack.open[-1])
            continue
        if name in ("html", "head") or (name == "body" and stack.names["body"]) or (name == "form" and stack.names["form"]):
            yield Event("start", name, stack.open[-1])
            continue
        stack.make_room(name)
        element = stack.push(name, attributes_of(attributes))
        yield Event("start", name, element)
        if name in _RAW:
            end = re.compile(rf"</{name}(?=[{_SPACE}/>])", re.I).search(source, at)
            text = source[at : end.start() if end else len(source)]
            at = end.start() if end else len(source)
            if text:
                yield Event("text", html.unescape(text) if name in _DECODED else text, element)
        drawn = stack.names["svg"] + stack.names["math"] > 0 and attributes.endswith("/")
        if name in VOID or drawn:
            stack.cut(len(stack.open) - 1)
