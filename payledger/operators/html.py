"""Page parsing: the main Python stage of the library.

Stored pages are raw HTML. Everything the jobs need from a page is its
tables, its table rows with their cells and its anchors, so one parse per
page produces exactly those, as a nested struct, inside an Arrow-batched
``mapInArrow`` task. Every later step (choosing a table, a cell position,
filtering links) is a built-in Spark expression on that struct.

Numbering follows the document:

* tables are numbered from 0 in start-tag order, nested tables included;
* rows (``tr``) are numbered from 0 in document order (``doc_row_idx``),
  and also within their innermost table (``row_idx``);
* a table's ``first_row``/``end_row`` and ``first_link``/``end_link``
  give the half-open ranges of document rows and anchors inside it,
  nested tables included, so "rows of table 4" or "links of the last
  table" is a range test;
* a cell is a direct ``td`` of a row; its value is the first text node
  anywhere inside it (entities decoded, not stripped), NULL if it has none.
  ``th`` elements end a cell but are not cells themselves;
* unclosed ``td`` and ``tr`` end at the next ``td``/``th``, ``tr`` or at
  the end of their table; markup cut off mid-page keeps what came before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from payledger.operators.batches import spans

ROW_TYPE = T.StructType([
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("doc_row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("texts", T.ArrayType(T.StringType())),
])
LINK_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
])
TABLE_TYPE = T.StructType([
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("first_row", T.IntegerType()),
    T.StructField("end_row", T.IntegerType()),
    T.StructField("first_link", T.IntegerType()),
    T.StructField("end_link", T.IntegerType()),
])
DOC_TYPE = T.StructType([
    T.StructField("ntables", T.IntegerType()),
    T.StructField("tables", T.ArrayType(TABLE_TYPE)),
    T.StructField("rows", T.ArrayType(ROW_TYPE)),
    T.StructField("links", T.ArrayType(LINK_TYPE)),
])

#: Html parsed at a time; a parsed page takes many times the memory of its text.
PART_BYTES = 1 << 20

_CELL_END = {"td", "th"}
UNFINISHED_TAG = re.compile(r"<(?:/?[a-zA-Z][^>]*|/|!-?)?\Z")


class _PageParser(HTMLParser):
    """Streams one page into tables, rows, cells and anchors."""

    def __init__(self, want_rows: bool, want_links: bool, want_texts):
        super().__init__(convert_charrefs=True)
        self.want_rows = want_rows
        self.want_links = want_links
        self.want_texts = want_texts
        self.tables: list[dict] = []
        self.rows: list[dict] = []
        self.links: list[dict] = []
        self.nlinks = 0
        # One context per open table; the bottom one stands for "no table".
        self.stack: list[dict] = [self._context(None)]
        self.pending_cells: list[list] = []  # open cells still lacking text
        self.open_anchors: list[dict] = []
        self.text: list[str] = []  # pieces of the text node being read

    @staticmethod
    def _context(table_idx):
        return {"table": table_idx, "row": None, "cell": None, "nrows": 0}

    # -- rows and cells -------------------------------------------------
    def _close_cell(self, ctx):
        cell = ctx["cell"]
        if cell is not None:
            if cell["slot"] is not None:
                self.pending_cells = [p for p in self.pending_cells if p is not cell["slot"]]
            ctx["cell"] = None

    def _close_row(self, ctx):
        self._close_cell(ctx)
        ctx["row"] = None

    def _open_row(self, ctx):
        self._close_row(ctx)
        row = {
            "table_idx": ctx["table"],
            "row_idx": ctx["nrows"] if ctx["table"] is not None else None,
            "doc_row_idx": len(self.rows),
            "cells": [],
            "texts": [] if self.want_texts is not False else None,
        }
        ctx["nrows"] += 1
        self.rows.append(row)
        ctx["row"] = row

    def _open_cell(self, ctx, tag):
        self._close_cell(ctx)
        row = ctx["row"]
        if row is None:
            return
        slot = None
        if tag == "td":
            slot = [None]
            row["cells"].append(slot)
            self.pending_cells.append(slot)
        ctx["cell"] = {"slot": slot, "row": row}

    # -- parser callbacks -----------------------------------------------
    def handle_data(self, data):
        """The parser parts a text at a bare ``<``; only a tag or comment ends a text node."""
        self.text.append(data)

    def handle_comment(self, data):
        self._end_text()

    def handle_starttag(self, tag, attrs):
        self._end_text()
        ctx = self.stack[-1]
        if tag == "table":
            idx = len(self.tables)
            self.tables.append({
                "table_idx": idx,
                "first_row": len(self.rows),
                "end_row": None,
                "first_link": self.nlinks,
                "end_link": None,
            })
            self.stack.append(self._context(idx))
        elif tag == "tr":
            self._open_row(ctx)
        elif tag in _CELL_END:
            self._open_cell(ctx, tag)
        elif tag == "a":
            for name, value in attrs:
                if name == "href":
                    link = {"pos": self.nlinks, "href": value if value is not None else "", "text": []}
                    self.nlinks += 1
                    if self.want_links:
                        self.links.append(link)
                        self.open_anchors.append(link)
                    break

    def handle_endtag(self, tag):
        self._end_text()
        ctx = self.stack[-1]
        if tag == "table":
            if len(self.stack) > 1:
                self._close_row(ctx)
                self.stack.pop()
                table = self.tables[ctx["table"]]
                table["end_row"] = len(self.rows)
                table["end_link"] = self.nlinks
        elif tag == "tr":
            self._close_row(ctx)
        elif tag in _CELL_END:
            self._close_cell(ctx)
        elif tag == "a":
            if self.open_anchors:
                self.open_anchors.pop()

    def _end_text(self):
        data = "".join(self.text)
        self.text.clear()
        if not data:
            return
        for slot in self.pending_cells:
            slot[0] = data
        self.pending_cells.clear()
        if self.want_texts is not False and self._texts_wanted_here():
            for ctx in self.stack:
                if ctx["cell"] is not None and ctx["row"] is not None:
                    ctx["row"]["texts"].append(data)
        for link in self.open_anchors:
            link["text"].append(data)

    def _texts_wanted_here(self) -> bool:
        """Texts are kept everywhere (True) or only inside one table (its index)."""
        if self.want_texts is True:
            return True
        return any(ctx["table"] == self.want_texts for ctx in self.stack)

    def finish(self) -> dict:
        # A page may be cut off inside a tag, which is no text.
        self.rawdata = UNFINISHED_TAG.sub("", self.rawdata)
        self.close()
        self._end_text()
        # Tables still open at the end of a cut-off page end here.
        for ctx in self.stack[1:]:
            table = self.tables[ctx["table"]]
            table["end_row"] = len(self.rows)
            table["end_link"] = self.nlinks
        for row in self.rows:
            row["cells"] = [slot[0] for slot in row["cells"]]
        for link in self.links:
            link["text"] = "".join(link["text"])
        return {
            "ntables": len(self.tables),
            "tables": self.tables,
            "rows": self.rows if self.want_rows else None,
            "links": self.links if self.want_links else None,
        }


def parse_html(html: str | None, rows: bool = True, links: bool = True, texts=False) -> dict | None:
    """Parse one page; NULL html gives NULL.

    ``texts`` keeps every text node of each row's cells: True for all rows,
    a table index to keep them only for rows inside that table, or False.
    """
    if html is None:
        return None
    parser = _PageParser(rows, links, texts)
    parser.feed(html)
    return parser.finish()


def parsed_batches(batches: Iterator[pa.RecordBatch], html_col: str = "html", rows: bool = True,
                   links: bool = True, texts=False) -> Iterator[pa.RecordBatch]:
    """The batches' rows with ``doc`` in place of the html, a bounded part at a time."""
    doc_arrow = to_arrow_type(DOC_TYPE)
    for batch in batches:
        keep = [name for name in batch.schema.names if name != html_col]
        for start, count in spans(batch.column(html_col), PART_BYTES):
            part = batch.slice(start, count)
            docs = [parse_html(h, rows, links, texts) for h in part.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in keep), pa.array(docs, type=doc_arrow)],
                                             names=[*keep, "doc"])


def parse_pages(pages: DataFrame, html_col: str = "html", rows: bool = True,
                links: bool = True, texts=False) -> DataFrame:
    """Replace the html column of ``pages`` by its parsed ``doc`` struct.

    Filter and project ``pages`` before calling: Catalyst cannot push
    predicates or column pruning through a Python map, so whatever reaches
    this step is parsed. ``rows``/``links``/``texts`` switch off parts of
    the output that a job does not need (they come out NULL); ``texts`` may
    name one table whose rows keep their text nodes.
    """
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + [T.StructField("doc", DOC_TYPE)])

    def run(batches):
        return parsed_batches(batches, html_col, rows, links, texts)

    return pages.mapInArrow(run, out_schema)
