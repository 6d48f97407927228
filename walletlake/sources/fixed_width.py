"""Decoding of fixed-width processor files into typed rows.

The files are landed as one row per line (``file_name``, ``line_no``,
``raw`` Latin-1 bytes).  Decoding is a single projection of ``substring``
expressions, so it runs inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.sources.layouts import Layout

LATIN1 = "ISO-8859-1"


def latin1_text(raw: str = "raw") -> Column:
    """Decode Latin-1 bytes (``read.text`` would assume UTF-8 and corrupt accents)."""
    return F.decode(F.col(raw), LATIN1)


def field_sql(layout: Layout, start: int, stop: int, kind: str) -> str:
    """Spark SQL expression for one field of ``_text`` (the decoded line).

    The layout is data, so each field is generated as SQL text and the whole
    record is sliced by one ``selectExpr``.  Semantics per kind: ``text``
    keeps the untrimmed slice and gives NULL for all spaces; ``text_noquote``
    also removes apostrophes; ``amount`` strips leading zeros and divides by
    the implied decimals (all zeros or all spaces is NULL); ``ts`` and
    ``date`` parse strictly, ``ts_lenient`` gives NULL for an invalid value.
    """
    if kind == "empty":
        return "CAST(NULL AS STRING)"
    piece = f"substring(_text, {start + 1}, {stop - start})"
    text = f"CASE WHEN trim({piece}) = '' THEN NULL ELSE {piece} END"
    if kind == "text":
        return text
    if kind == "text_noquote":
        return f"replace({text}, chr(39), '')"
    if kind == "amount":
        digits = f"nullif(regexp_replace(trim({piece}), '^0+', ''), '')"
        return (f"CAST(try_cast({digits} AS DECIMAL(38,0)) / {10 ** layout.scale} "
                f"AS DECIMAL(38,{layout.scale}))")
    if kind == "ts":
        return f"to_timestamp_ntz({text}, '{layout.ts_format}')"
    if kind == "ts_lenient":
        return f"CAST(try_to_timestamp({text}, '{layout.ts_format}') AS TIMESTAMP_NTZ)"
    if kind == "date":
        return f"to_date({text}, '{layout.date_format}')"
    raise ValueError(f"unknown field kind {kind}")


def decode_fields(lines: DataFrame, layout: Layout, keep=("file_name", "line_no"),
                  columns: list[str] | None = None) -> DataFrame:
    """Slice every field of ``layout`` (or only ``columns``) out of each line."""
    wanted = set(columns) if columns is not None else None
    kept = [f"`{k}`" for k in keep]
    exprs = [f"{field_sql(layout, start, stop, kind)} AS `{name}`"
             for name, start, stop, kind in layout.fields
             if wanted is None or name in wanted]
    text = lines.selectExpr(*kept, f"decode(raw, '{LATIN1}') AS _text")
    return text.selectExpr(*kept, *exprs)


def detail_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header (line 0) and trailer (its last line).

    The last line number per file is a small aggregate (one row per file)
    joined back on the file name, so no file has to fit in one task.
    """
    last = lines.groupBy("file_name").agg(F.max("line_no").alias("_last_line"))
    return (lines.join(last, "file_name", "inner")
            .where((F.col("line_no") != 0) & (F.col("line_no") != F.col("_last_line")))
            .drop("_last_line"))


def decode_feed(lines: DataFrame, layout: Layout, columns: list[str] | None = None,
                unique_lines: bool = False) -> DataFrame:
    """Typed detail records of one feed, one row per (file_name, line_no).

    ``lines`` may hold several feeds; only rows whose ``feed`` matches the
    layout are decoded.  A line number repeated within a file keeps the line
    with the smallest ``line_id``; with ``unique_lines`` (lines read straight
    from files) that step and its shuffle are skipped.
    """
    feed = lines.where(F.col("feed") == F.lit(layout.name))
    decoded = decode_fields(detail_lines(feed), layout, keep=("file_name", "line_no", "line_id"),
                            columns=[c for c in (columns or layout.field_names())
                                     if c not in ("file_name", "line_no")])
    fields = [c for c in decoded.columns if c not in ("file_name", "line_no", "line_id")]
    if unique_lines:
        return decoded.select("file_name", "line_no", *fields)
    record = ", ".join(f"`{c}`" for c in fields)
    one = decoded.groupBy("file_name", "line_no").agg(
        F.expr(f"min_by(struct({record}), line_id)").alias("_row"))
    return one.selectExpr("file_name", "line_no", "_row.*")
