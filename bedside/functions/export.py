"""Export file names and CSV lines.

A line is the six cells joined by commas and ended by CR LF.  A cell is quoted
only when it holds a comma, a double quote, CR or LF, with inner quotes doubled;
empty cells stay empty and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedside.schemas import EXPORT_CELLS

CRLF = "\r\n"
# Characters that force a cell into quotes.
_NEEDS_QUOTES = r'[,"\r\n]'


def file_name(day_text: Column, csn: Column, source_name: Column, unit_name: Column) -> Column:
    """``{day}.{csn}.{source}.{unit}.csv`` with parts as given (no escaping)."""
    return F.concat(day_text, F.lit("."), csn, F.lit("."), source_name, F.lit("."), unit_name, F.lit(".csv"))


def csv_cell(cell: Column) -> Column:
    text = F.coalesce(cell, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_line(*cells: Column) -> Column:
    """The CSV line of the given cells, ended by CR LF."""
    if not cells:
        cells = tuple(F.col(c) for c in EXPORT_CELLS)
    return F.concat(F.concat_ws(",", *[csv_cell(c) for c in cells]), F.lit(CRLF))
