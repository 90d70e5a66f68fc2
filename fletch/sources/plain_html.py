"""The parts of many plain pages at once.

A page is plain if all of its markup is (PLAIN_MARKUP) and every element but the
void ones is ended by its own end tag, in order. Then its text and markup take
turns, so one loop over the markup finds what encloses what, and the numbers of
runs and nodes are counts over all pages together. Other pages are left to the
page reader in fletch.sources.html, which gives the same parts.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa

from fletch.sources.html import BR, ENDS, PLAIN_MARKUP, RAW_TEXT_END, RAW_TEXT_TAGS, VOID_TAGS, Table, attributes

# Scripts and styles are taken whole, as their text is no part of the page.
MARKUP = re.compile("(<(?i:script|style)[^>]*>(?s:.*?)</(?i:script|style)>|<[^>]*>)")
# VOID: an element without anything inside
START, END, VOID, NOTHING = 1, -1, 2, 0
# One bit for each way to end an element by a start tag: set while such an element is open.
ENDED = sorted(set(ENDS.values()))


class _Markup(dict):
    """What each different piece of markup means: (number, step, tag, bits of open
    elements that it would end, bits that stay set inside it, bits that it sets), or None if it
    isn't plain. The tags and attributes are listed by number; 0 stands for text."""

    def __init__(self):
        super().__init__()
        self.tags, self.attributes = ["#text"], [{}]

    def __missing__(self, markup: str):
        self[markup] = meaning = self._meaning(markup)
        return meaning

    def _meaning(self, markup: str):
        match = PLAIN_MARKUP.match(markup)
        if not match:
            return None
        end_tag, tag, attrs, closed = match.groups()
        raw = tag and tag.lower() in RAW_TEXT_TAGS
        text_end = RAW_TEXT_END.search(markup, match.end()) if raw else None
        if raw and not (text_end and text_end[1] and text_end[1].lower() == tag.lower()):
            return None
        if (text_end or match).end() < len(markup):
            return None
        if end_tag:
            return 0, END, end_tag.lower(), 0, 0, 0
        if not tag:
            return 0, NOTHING, None, 0, 0, 0
        tag = tag.lower()
        if closed and tag not in VOID_TAGS:
            return None
        ends = keeps = sets = 0
        for bit, (ended, stops) in enumerate(ENDED):
            ends |= (ENDS.get(tag) == (ended, stops)) << bit
            keeps |= (tag not in ended and tag not in stops) << bit
            sets |= (tag in ended) << bit
        self.tags.append(tag)
        self.attributes.append(attributes(attrs) if attrs else {})
        return len(self.tags) - 1, VOID if raw or tag in VOID_TAGS else START, tag, ends, keeps, sets


def _nesting(markup: list[str], known: _Markup, first: int):
    """What a plain page's markup encloses: for each piece its number, the piece that
    encloses it (-1: none) and the one that ends it, and the page's cells; None if the page isn't
    plain. Pieces are counted from `first`."""
    numbers, around, ends, tables, stack = [], [], list(range(first, first + len(markup) + 1)), [], []
    inside, open_tag, bits, table, in_row = -1, None, 0, None, False
    for at, piece in enumerate(markup, first):
        meaning = known[piece]
        if meaning is None:
            return None
        number, step, tag, ended, keeps, sets = meaning
        numbers.append(number)
        around.append(inside)
        if step == START:
            if bits & ended:
                return None
            stack.append((inside, open_tag, bits, table, in_row))
            inside, open_tag, bits = at, tag, bits & keeps | sets
            if tag == "td" or tag == "th":
                if in_row:
                    attrs = known.attributes[number]
                    table.place(at, tag, attrs.get("rowspan"), attrs.get("colspan"), 0, 0)
            elif tag == "tr":
                if table:
                    table.row, in_row = table.row + 1, True
            elif tag == "table":
                table, in_row = Table(at, len(tables) + 1), False
                tables.append(table)
        elif step == END:
            if tag != open_tag:
                return None
            ends[inside - first] = at
            inside, open_tag, bits, table, in_row = stack.pop()
        elif bits & ended:
            return None
    if stack:
        return None
    for each in tables:
        for cell in each.cells:
            cell[9] = each.last_row
    # the text after the last piece of markup has none behind it
    return numbers + [0], around + [-1], ends, [cell for each in tables for cell in each.cells]


def plain_parts(pages: list[str], kinds: list[pa.ListType]) -> tuple[list[int], list[pa.Array]]:
    """Which of the pages are plain, and their runs, nodes, links and cells."""
    known = _Markup()
    plain, sizes, n_cells = [], [0], []
    texts, numbers, around, ends, cells = [], [], [], [], []
    for i, html in enumerate(pages):
        pieces = MARKUP.split(html)
        own = pieces[::2]
        nesting = None if "<" in own[-1] else _nesting(pieces[1::2], known, len(texts))
        if nesting:
            plain.append(i)
            texts += [unescape(t) if "&" in t else t for t in own]
            for whole, part in zip((numbers, around, ends, cells), nesting):
                whole += part
            sizes.append(len(texts))
            n_cells.append(len(nesting[3]))
    # text and markup take turns: text i is token 2i, the markup behind it token 2i + 1
    n = len(texts)
    number = np.array(numbers, np.int32)
    by_tag = lambda *tags: np.array([t in tags for t in known.tags])[number]
    tokens = lambda of_text, of_markup: np.stack([of_text, of_markup], 1).ravel()
    no_text = np.zeros(n, bool)
    filled = np.fromiter(map(bool, texts), bool, n)
    is_run = tokens(filled, by_tag("br"))
    is_node = tokens(filled & ~np.fromiter(map(str.isspace, texts), bool, n), number > 0)
    is_link, is_bold = tokens(no_text, by_tag("a")), tokens(no_text, by_tag("b", "strong"))
    bounds = np.array(sizes) * 2
    page = np.repeat(np.arange(len(plain)), np.diff(bounds))
    end = tokens(np.arange(n) * 2, np.array(ends, np.int64) * 2 + 1)
    parent = np.repeat(np.array(around, np.int64) * 2 + 1, 2)

    def counted(marks):
        """Marks on the same page up to each token, and how many each page begins after."""
        total = np.concatenate([[0], np.cumsum(marks)])
        return (total[1:] - total[bounds[page]]).astype(np.int32), total[bounds].astype(np.int32)

    (runs, run_offsets), (nodes, node_offsets), (links, link_offsets) = map(counted, (is_run, is_node, is_link))
    bold = np.cumsum(is_bold)
    text_from = runs - is_run
    # a text's own run belongs to it; a <br> has none inside
    text_to = runs[end] - tokens(no_text, by_tag("br"))
    parent_ord = np.where(parent > 0, nodes[parent], 0).astype(np.int32)

    def lists(offsets, kind, columns):
        item = kind.value_type
        values = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, item)],
                                            fields=list(item))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, type=kind)

    number = tokens(np.zeros(n, np.int32), number)
    of = lambda at, values, kind: pa.array(values, kind).take(pa.array(number[at]))
    run_kind, node_kind, link_kind, cell_kind = kinds
    at = np.flatnonzero(is_run)
    run_values = pa.array(texts + [BR], run_kind.value_type).take(pa.array(np.where(at % 2, n, at // 2)))
    out = [pa.ListArray.from_arrays(pa.array(run_offsets), run_values, type=run_kind)]
    at = np.flatnonzero(is_node)
    classes = [None] + [(a.get("class") or "").split() for a in known.attributes[1:]]
    out.append(lists(node_offsets, node_kind, [
        nodes[at], nodes[end[at]], parent_ord[at], of(at, known.tags, pa.string()),
        of(at, [a.get("id") for a in known.attributes], pa.string()), of(at, classes, node_kind.value_type.field("classes").type),
        text_from[at], text_to[at]]))
    at = np.flatnonzero(is_link)
    out.append(lists(link_offsets, link_kind, [
        nodes[at], *[of(at, [a.get(c) for a in known.attributes], pa.string()) for c in ("href", "title")],
        text_from[at], text_to[at]]))
    columns = list(zip(*cells)) if cells else [()] * cell_kind.value_type.num_fields
    at, table = (np.array(columns[i], np.int64) * 2 + 1 for i in (0, 2))
    columns[0], columns[2] = nodes[at], nodes[table]
    columns[10:] = bold[end[at]] > bold[at], text_from[at], text_to[at], links[at], links[end[at]]
    out.append(lists(np.concatenate([[0], np.cumsum(n_cells)]), cell_kind, columns))
    return plain, out
