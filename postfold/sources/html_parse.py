"""Small per-page HTML readers: a regular-expression tokenizer for the listing table and the
standard library's ``html.parser`` for folder links and the count heading.

These are the only Python that runs per row. Each reads one page body and returns plain
Python values; :mod:`postfold.sources.pages` runs them over Arrow batches on the executors.
Spark's XML functions cannot be used here because captured pages are HTML, not XML.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# HTML elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]
)


def _join_text(pieces: list[str]) -> str:
    """Text nodes trimmed, empty ones dropped, joined by two spaces."""
    return "  ".join(p.strip() for p in pieces if p.strip())


# Tokens of a page: a comment, or a start or end tag with its name, whose quoted attributes may
# hold a '>'. Text is what lies between.
_TOKEN = re.compile(r"<!--.*?-->|<(/?)([A-Za-z][A-Za-z0-9]*)\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>", re.S)
# Elements whose content is raw text: tags inside them are not markup.
_RAW_TEXT_END = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I)}


def first_table(html: str) -> list[list[str]] | None:
    """The rows of the page's first table (each a list of cell texts), or None when it has none.

    A cell is a <td> or <th> of the first table (not of a table nested in it); its text is its
    text nodes, trimmed, empty ones dropped, joined by two spaces, entities decoded. A new
    <tr> or cell closes an open one, as browsers do.
    """
    rows: list[list[str]] = []
    row: list[str] | None = None
    cell: list[str] | None = None
    depth = pos = 0
    started = False

    def close_cell():
        nonlocal cell, row
        if cell is not None:
            if row is None:
                row = []
            row.append(_join_text(cell))
            cell = None

    def close_row():
        nonlocal row
        close_cell()
        if row is not None:
            rows.append(row)
            row = None

    skip_to = 0
    for token in _TOKEN.finditer(html, pos):
        if token.start() < skip_to:
            continue
        if cell is not None and token.start() > pos:
            cell.append(unescape(html[pos:token.start()]))
        pos = token.end()
        name = token.group(2)
        if name is None:
            continue
        name = name.lower()
        closing = token.group(1) == "/"
        if not closing and name in _RAW_TEXT_END:
            end = _RAW_TEXT_END[name].search(html, pos)
            pos = skip_to = end.end() if end else len(html)
            continue
        if name == "table" and not started:
            started = not closing
            depth = int(started)
            continue
        if name == "table":
            depth += -1 if closing else 1
            if depth == 0:
                break
            continue
        if depth != 1:
            continue
        if name == "tr":
            close_row()
            if not closing:
                row = []
        elif name in ("td", "th"):
            close_cell()
            if not closing:
                if row is None:
                    row = []
                cell = []
    else:
        if cell is not None and pos < len(html):
            cell.append(unescape(html[pos:]))
    close_row()
    return rows if started else None


class _Scoped(HTMLParser):
    """Finds the first element whose class list holds ``css_class`` and tracks when it ends."""

    def __init__(self, css_class: str) -> None:
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.stack: list[str] = []
        self.scope_depth: int | None = None
        self.finished = False

    def inside(self) -> bool:
        return self.scope_depth is not None and not self.finished

    def on_start(self, tag, attrs):  # overridden
        pass

    def on_end(self, tag):  # overridden
        pass

    def handle_starttag(self, tag, attrs):
        if self.finished:
            return
        if self.scope_depth is None:
            classes = next((v for k, v in attrs if k == "class" and v), "")
            if self.css_class in classes.split() and tag not in VOID_ELEMENTS:
                self.stack.append(tag)
                self.scope_depth = len(self.stack)
                return
        elif self.inside():
            self.on_start(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        if self.inside():
            self.on_start(tag, attrs)
            self.on_end(tag)

    def handle_endtag(self, tag):
        if self.finished or tag not in self.stack:
            return
        if self.inside():
            self.on_end(tag)
        while self.stack:
            if self.stack.pop() == tag:
                break
        if self.scope_depth is not None and len(self.stack) < self.scope_depth:
            self.finished = True


class _FolderLinks(_Scoped):
    def __init__(self) -> None:
        super().__init__("folders")
        self.links: list[tuple[str | None, str]] = []
        self._href: str | None = None
        self._text: list[str] | None = None

    def on_start(self, tag, attrs):
        if tag == "a":
            self._finish_link()
            href = None
            for k, v in attrs:
                if k == "href":
                    href = "" if v is None else v
                    break
            self._href, self._text = href, []

    def on_end(self, tag):
        if tag == "a":
            self._finish_link()

    def _finish_link(self):
        if self._text is not None:
            self.links.append((self._href, "".join(self._text).strip()))
            self._href, self._text = None, None

    def handle_data(self, data):
        if self.inside() and self._text is not None:
            self._text.append(data)

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        if self.finished:
            self._finish_link()


def folder_links(html: str) -> list[tuple[str | None, str]]:
    """(href, text) of every <a> in the first 'folders' element, in document order."""
    parser = _FolderLinks()
    parser.feed(html)
    parser.close()
    parser._finish_link()
    return parser.links


class _HeaderHeading(_Scoped):
    def __init__(self) -> None:
        super().__init__("explorer-header")
        self.text: list[str] | None = None
        self._in_h2 = 0
        self.complete = False

    def on_start(self, tag, attrs):
        if tag == "h2" and self.text is None:
            self.text, self._in_h2 = [], 1
        elif self._in_h2 and tag == "h2":
            self._in_h2 += 1

    def on_end(self, tag):
        if tag == "h2" and self._in_h2:
            self._in_h2 -= 1
            if self._in_h2 == 0:
                self.complete = True

    def handle_data(self, data):
        if self.inside() and self._in_h2 and not self.complete:
            self.text.append(data)


class _Done(Exception):
    pass


class _StoppingHeading(_HeaderHeading):
    def on_end(self, tag):
        super().on_end(tag)
        if self.complete:
            raise _Done

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        if self.finished:
            raise _Done


def header_heading(html: str) -> str | None:
    """Text of the first <h2> inside the first 'explorer-header' element, or None."""
    parser = _StoppingHeading()
    try:
        parser.feed(html)
        parser.close()
    except _Done:
        pass
    return None if parser.text is None else "".join(parser.text)
