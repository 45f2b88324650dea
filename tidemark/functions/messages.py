"""Reading change-log text back: cutting fused messages and parsing pieces.

Legacy exporters end only updates with a line break, so a delete or marker is
fused with whatever follows it on the same line (``delete: kupdate:=|...``).
A line is cut before every message start; each piece is then parsed by its
prefix.  The text is unescaped, so parsing is best effort: a value holding
``|Timestamp:`` or a key holding spaces cannot be told apart from the framing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefixes that start a message in the change log.
MESSAGE_STARTS = ("update:=|", "delete: ", "deleteColumnFamily: ", "deleteColumn: ", "compare: ", "flush", "close: ")

# Zero-width cut before each message start (Java regex lookahead).
CUT_PATTERN = r"(?=update:=\||delete: |deleteColumnFamily: |deleteColumn: |compare: |flush|close: )"

# One cell of an update: the five labelled fields.
# (?s) lets values span any line terminator the text still holds.
CELL_PATTERN = r"(?s)Key:(.*?)\|Family:(.*?)\|Qualifier:(.*?)\|Value:(.*?)\|Timestamp:(-?[0-9]+)\|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_pieces(line) -> Column:
    """array<string>: the line cut before every message start.  Pieces concatenate back to the line."""
    return F.split(_col(line), CUT_PATTERN, -1)


def _after(piece: Column, prefix: str) -> Column:
    return F.substring(piece, len(prefix) + 1, 1 << 30)


def parse_piece(piece) -> Column:
    """struct(op, row_key, family, qualifier, cells, complete) of one message piece.

    ``op`` is ``fragment`` for text that starts no message (the tail of an
    update broken by a line break).  ``complete`` is true when the piece has the
    full grammar of its message kind.
    """
    p = _col(piece)
    body_del = _after(p, "delete: ")
    body_fam = _after(p, "deleteColumnFamily: ")
    body_col = _after(p, "deleteColumn: ")
    fam_key = F.regexp_extract(body_fam, r"(?s)^(.*) ([^ ]*)$", 1)
    fam_fam = F.regexp_extract(body_fam, r"(?s)^(.*) ([^ ]*)$", 2)
    col_key = F.regexp_extract(body_col, r"(?s)^(.*) ([^ ]*) ([^ ]*)$", 1)
    col_fam = F.regexp_extract(body_col, r"(?s)^(.*) ([^ ]*) ([^ ]*)$", 2)
    col_qual = F.regexp_extract(body_col, r"(?s)^(.*) ([^ ]*) ([^ ]*)$", 3)
    cells = F.arrays_zip(
        F.regexp_extract_all(p, F.lit(CELL_PATTERN), 1).alias("key"),
        F.regexp_extract_all(p, F.lit(CELL_PATTERN), 2).alias("family"),
        F.regexp_extract_all(p, F.lit(CELL_PATTERN), 3).alias("qualifier"),
        F.regexp_extract_all(p, F.lit(CELL_PATTERN), 4).alias("value"),
        F.regexp_extract_all(p, F.lit(CELL_PATTERN), 5).alias("ts"),
    )
    typed_cells = F.transform(
        cells,
        lambda c: F.struct(
            c["family"].alias("family"), c["qualifier"].alias("qualifier"),
            c["value"].alias("value"), c["ts"].try_cast("bigint").alias("ts_ms"),
        ),
    )
    is_update = p.startswith("update:=|")
    is_fam = p.startswith("deleteColumnFamily: ")
    is_col = p.startswith("deleteColumn: ")
    is_del = p.startswith("delete: ")
    is_cmp = p.startswith("compare: ")
    is_flush = p.startswith("flush")
    is_close = p.startswith("close: ")
    op = (
        F.when(is_update, "update").when(is_fam, "delete_family").when(is_col, "delete_column")
        .when(is_del, "delete_row").when(is_cmp, "compare").when(is_flush, "flush").when(is_close, "close")
        .otherwise("fragment")
    )
    row_key = (
        F.when(is_update, F.regexp_extract(p, r"(?s)^update:=\|Key:(.*?)\|Family:", 1))
        .when(is_fam, fam_key).when(is_col, col_key).when(is_del, body_del).when(is_cmp, _after(p, "compare: "))
    )
    family = F.when(is_fam, fam_fam).when(is_col, col_fam)
    qualifier = F.when(is_col, col_qual)
    rebuilt = F.concat(
        F.lit("update:=|"),
        F.array_join(
            F.transform(cells, lambda c: F.concat(
                F.lit("Key:"), c["key"], F.lit("|Family:"), c["family"], F.lit("|Qualifier:"), c["qualifier"],
                F.lit("|Value:"), c["value"], F.lit("|Timestamp:"), c["ts"], F.lit("|"))),
            "",
        ),
    )
    complete = (
        F.when(is_update, (F.size(cells) > 0) & (rebuilt == p))
        .when(is_fam, body_fam.contains(" "))
        .when(is_col, F.size(F.split(body_col, " ")) >= 3)
        .when(is_flush, p == "flush").when(is_close, p == "close: ")
        .when(is_del | is_cmp, F.lit(True))
        .otherwise(F.lit(False))
    )
    return F.struct(
        op.alias("op"), row_key.alias("row_key"), family.alias("family"), qualifier.alias("qualifier"),
        F.when(is_update, typed_cells).alias("cells"), complete.alias("complete"),
    )
