"""HTML tables of directory listing pages, parsed on the executors.

Spark's ``xpath`` functions need well-formed XML, which listing pages are not
(``<br>``, ``&nbsp;``, unclosed cells), so each page is parsed with the
standard library's ``html.parser`` inside ``mapInPandas``. Pages are
independent, so the work spreads over as many tasks as there are partitions
of the page table; each task holds one page at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_ROWS_SCHEMA = "page_url string, row_no int, names array<string>, texts array<string>"


class _FirstTableParser(HTMLParser):
    """Collects the rows of the first ``<table>`` as lists of (tag, text) cells."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[tuple[str, str]]] = []
        self._depth = 0
        self._done = False
        self._row: list[tuple[str, str]] | None = None
        self._cell: list[str] | None = None
        self._cell_tag = ""

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append((self._cell_tag, "".join(self._cell).strip()))
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag: str, attrs) -> None:
        if self._done:
            return
        if tag == "table":
            self._depth += 1
            return
        if self._depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []
            self._cell_tag = tag

    def handle_endtag(self, tag: str) -> None:
        if self._done:
            return
        if tag == "table" and self._depth > 0:
            self._depth -= 1
            if self._depth == 0:
                self._close_row()
                self._done = True
            return
        if self._depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data: str) -> None:
        if not self._done and self._depth >= 1 and self._cell is not None:
            self._cell.append(data)


def first_table_rows(html: str) -> list[dict[str, str]]:
    """Data rows of the first table of ``html`` as header-text -> cell-text dicts.

    The header is the first row's ``th`` texts; later rows with at least one
    ``td`` are data rows (rows of ``th`` only, such as separators, are
    skipped). Header cells with empty text are left out of the mapping.
    """
    parser = _FirstTableParser()
    parser.feed(html or "")
    parser.close()
    if not parser.rows:
        return []
    header = [text for tag, text in parser.rows[0] if tag == "th"]
    out = []
    for row in parser.rows[1:]:
        if not any(tag == "td" for tag, _ in row):
            continue
        cells = {}
        for name, (_, text) in zip(header, row):
            if name:
                cells[name] = text
        out.append(cells)
    return out


def _table_rows(batches: Iterator[pd.DataFrame], url_col: str, html_col: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        urls, nums, names, texts = [], [], [], []
        for url, html in zip(batch[url_col], batch[html_col]):
            for i, cells in enumerate(first_table_rows(html), start=1):
                urls.append(url)
                nums.append(i)
                names.append(list(cells.keys()))
                texts.append(list(cells.values()))
        if urls:
            yield pd.DataFrame({"page_url": urls, "row_no": nums, "names": names, "texts": texts})


def extract_html_table(pages: DataFrame, url_col: str = "page_url", html_col: str = "html") -> DataFrame:
    """One row per data row of each page's first table: ``(page_url, row_no, cells)``.

    ``cells`` maps header text to cell text (entities decoded, white space
    trimmed, tags dropped). Pages without a table give no rows.
    """
    narrow = pages.select(F.col(url_col).alias(url_col), F.col(html_col).alias(html_col))
    rows = narrow.mapInPandas(lambda it: _table_rows(it, url_col, html_col), TABLE_ROWS_SCHEMA)
    return rows.select("page_url", "row_no", F.map_from_arrays("names", "texts").alias("cells"))
