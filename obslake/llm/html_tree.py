"""A lenient HTML tree builder that handles implied tags per the HTML standard and keeps only visible content.

Parsing runs in linear time and uses no recursion, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard that affect text extraction.
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
LISTS = tags("dir menu ol ul")
CELLS = tags("td th")
ROW_GROUPS = tags("tbody tfoot thead")
PREFORMATTED = tags("listing plaintext pre xmp")
BLOCKS = (HEADINGS | LISTS | PREFORMATTED) | tags(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr legend li main nav p search section summary table"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | tags("caption tr")
_TABLE_CONTAINERS = ROW_GROUPS | tags("table tr")
_VOID = tags(
    "area base br col embed frame hr img input keygen link meta param source track wbr"
)
_RAW_TEXT = tags(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_NON_RENDERED_TAGS = tags(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template "
    "title video"
)
# Scope boundaries: an explicit or implied end tag inside one cannot close an element outside it.
_SCOPES = CELLS | tags("applet button caption marquee object table template")
# These tags only group other elements and can be ignored. Valid <head> content is not rendered anyway.
_STRUCTURAL_TAGS = tags("body colgroup head html")

# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (tags("li"), LISTS),
    "dd": (tags("dd dt"), tags("dl")),
    "dt": (tags("dd dt"), tags("dl")),
    "option": (tags("option"), tags("select")),
    "optgroup": (tags("optgroup"), tags("select")),
    "rp": (tags("rp rt"), tags("ruby")),
    "rt": (tags("rp rt"), tags("ruby")),
    "button": (tags("button"), ()),
}

_MARKUP = re.compile(
    r"""<(?: (?P<end>/)? (?P<name>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"? | '[^']*+'? | [^\s>]*+))*+) >?
           | !--(?:-?> | .*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_DISPLAY_RULE = re.compile(r"\{[^{}]*?display", re.IGNORECASE)
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_CLASS_OR_ID = re.compile(r"[.#](?:[\w-]|\\.)++")
# Matches overlong numeric character references, which can exceed Python's digit limit for int conversion.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*", re.ASCII)


@dataclass(slots=True, eq=False, repr=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    shows_text: bool = True
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse the visible body content, based on the markup and embedded stylesheets. Nothing is fetched or executed."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    )
    builder = _TreeBuilder(*_find_visibility_selectors(html))
    for token_type, value, attributes in _tokenize(html):
        if token_type == "text":
            builder.add_text(value)
        elif token_type == "start":
            builder.start(value, attributes)
        else:
            builder.end(value)
    return builder.root


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#0\1", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield "text", _decode_entities(html[pos : match.start()]), ""
        pos = match.end()
        is_end, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        yield "end" if is_end else "start", name, attributes
        if name in _RAW_TEXT and not is_end and attributes != "/":
            end_match = name != "plaintext" and re.compile(
                rf"</{name}[\s/>]", re.IGNORECASE
            ).search(html, pos)
            end = end_match.start() if end_match else len(html)
            yield "text", (
                _decode_entities(html[pos:end]) if name == "textarea" else html[pos:end]
            ), ""
            pos = end
    if pos < len(html):
        yield "text", _decode_entities(html[pos:]), ""


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE.findall(raw_attributes)) if raw_attributes else ()
    return {name.lower(): _decode_entities("".join(value)) for name, *value in pairs}


def _find_visibility_selectors(html: str) -> tuple[set[str], set[str]]:
    """Return the '.class' and '#id' selectors that embedded stylesheets definitely hide, and those they may show.

    Errs on the side of keeping text: only an unconditional rule for a single class or id counts as hiding, while a
    rule with any other `display` value marks every class and id it references as possibly visible.
    """
    hidden, shown = set(), set()
    for (token_type, tag, raw_attributes), (_, css, _) in pairwise(
        _tokenize(html) if _DISPLAY_RULE.search(html) else ()
    ):
        if token_type != "start" or tag != "style":
            continue
        is_screen_media = _parse_attributes(raw_attributes).get(
            "media", ""
        ).strip().lower() in ("", "all", "screen")
        for selectors, display, is_nested in _parse_style_rules(css):
            if display == "none" and is_screen_media and not is_nested:
                hidden.update(
                    filter(_CLASS_OR_ID.fullmatch, map(str.strip, selectors.split(",")))
                )
            elif display not in (None, "none"):
                shown.update(_CLASS_OR_ID.findall(selectors))
    return {name.replace("\\", "") for name in hidden}, {
        name.replace("\\", "") for name in shown
    }


def _parse_style_rules(css: str) -> Iterator[tuple[str, str | None, bool]]:
    """Yield each CSS rule's selectors, its `display` value (or None), and whether it is nested, e.g. in @media."""
    parts = re.split(r"([{}])", _STYLE_COMMENT.sub("", css))
    rule_stack = []
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            rule_stack.append(text.rpartition(";")[2])
        elif rule_stack:
            selectors = rule_stack.pop()
            yield selectors, dict(_DECLARATION.findall(text.lower())).get(
                "display"
            ), bool(rule_stack)


class _TreeBuilder:
    def __init__(self, hidden_names: set[str], shown_names: set[str]):
        self._hidden_names = hidden_names
        self._shown_names = shown_names
        self.root = Element("body")
        self._open = [self.root]
        # Stack depths of open elements by tag. Scopes and blocks are also indexed under keys that no tag can match.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.shows_text and not (
            parent.tag in _TABLE_CONTAINERS and text.isspace()
        ):
            self._attach(text)

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _STRUCTURAL_TAGS:
            return
        if tag in _TABLE_PARTS:
            if not self._make_room_in_table(tag):
                return self.add_text(" ")
        else:
            self._end_what_is_implied(tag)
        self._push(tag, _parse_attributes(raw_attributes))
        if (
            tag in _VOID
            or raw_attributes.endswith("/")
            and (tag in _RAW_TEXT or self._innermost("math", "svg"))
        ):
            self._close(len(self._open) - 1)

    def end(self, tag: str) -> None:
        depth = self._innermost(*HEADINGS) if tag in HEADINGS else self._innermost(tag)
        if tag in _TABLE_PARTS or tag in ("table", "template"):
            scope_depth = (
                0 if tag == "template" else self._innermost("table", "template")
            )
        else:
            scope_depth = self._innermost("#scope")
        if not depth or depth < scope_depth:
            if tag in ("br", "p"):
                self._attach(Element(tag))
        elif depth < self._innermost("#block") and not (
            tag in BLOCKS or tag in _SCOPES or tag in _TABLE_PARTS
        ):
            self._end_misnested(depth)
        else:
            self._close(depth)

    def _end_misnested(self, depth: int) -> None:
        """Handle an inline end tag inside a nested block. Keep the block open unless that would hide later content."""
        element = self._open[depth]
        if _is_hidden(element) or not element.shows_text:
            self._close(depth)

    def _end_what_is_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(*tags_to_close)) and depth >= self._innermost(
                "#scope", *scope_tags
            ):
                self._close(depth)
        if tag in BLOCKS and (depth := self._innermost("p")) > self._innermost(
            "#scope"
        ):
            self._close(depth)
        current = self._open[-1].tag
        if (
            tag == "a"
            or tag in HEADINGS
            and current in HEADINGS
            or tag == "table"
            and current in _TABLE_CONTAINERS
        ):
            self.end(tag)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the previous cell, row or row group and open an implied row if needed. Return False outside a table."""
        parent_tags = ["table"]
        if self._innermost("table") <= self._innermost("template"):
            return False
        if tag == "tr" or tag in CELLS:
            parent_tags += ROW_GROUPS
        if tag in CELLS:
            parent_tags.append("tr")
        self._close(self._innermost(*parent_tags) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push("tr", {})
        return True

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        style = (
            dict(_DECLARATION.findall(attributes["style"].lower()))
            if "style" in attributes
            else {}
        )
        if self._hidden_names and self._is_hidden_by_name(attributes):
            style.setdefault("display", "none")
        inherited = self._open[-1].shows_text
        shows_text = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), inherited
        )
        element = Element(tag, attributes, style, shows_text)
        if not _is_hidden(element):
            self._attach(element)
        for key in _tag_lookup_keys(tag):
            self._depths[key].append(len(self._open))
        self._open.append(element)

    def _is_hidden_by_name(self, attributes: dict[str, str]) -> bool:
        selectors = {
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        return not selectors.isdisjoint(self._hidden_names) and selectors.isdisjoint(
            self._shown_names
        )

    def _attach(self, node: Element | str) -> None:
        parent = self._open[-1]
        if (
            parent.tag != "details"
            or "open" in parent.attributes
            or getattr(node, "tag", None) == "summary"
        ):
            parent.children.append(node)

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            for key in _tag_lookup_keys(self._open.pop().tag):
                self._depths[key].pop()

    def _innermost(self, *keys: str) -> int:
        """Return the depth of the innermost open element matching any of the lookup keys, or 0 if there is none."""
        max_depth = 0
        for key in keys:
            if (depths := self._depths.get(key)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth


def _tag_lookup_keys(tag: str) -> tuple[str, ...]:
    return (
        (tag, "#scope")
        if tag in _SCOPES
        else (tag, "#block") if tag in BLOCKS else (tag,)
    )


def _is_hidden(element: Element) -> bool:
    if element.tag in _NON_RENDERED_TAGS or "display" in element.style:
        return element.tag in _NON_RENDERED_TAGS or element.style["display"] == "none"
    return (
        "hidden" in element.attributes
        or element.tag == "dialog"
        and "open" not in element.attributes
    )
