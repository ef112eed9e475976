"""Parse delivered offer CSV lines into typed rows, with a quarantine.

The input is one row per line: (file_name, line_no, line).  Parsing is
column expressions only -- a quote-aware regular expression splits each
line into fields -- so every line is parsed independently, in parallel,
inside whole-stage code generation, with no Python in the hot path.

Rules, in the order a line is checked:

1. ``field_count``: exactly ten fields after quote-aware splitting;
2. ``bad_date``: both dates present and real, in an accepted layout;
3. ``bad_number``: integer fields are integers; prices and stars are
   empty or numbers, and stars fit an INT;
4. ``missing_hotel``: the hotel name is not empty.

Header lines (text equal to the header, wherever they stand) are skipped.
A leading byte order mark and a trailing carriage return are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.dates import parse_timestamp_ntz
from offerlens.schema import CSV_HEADER, CSV_TEXT_COLUMNS

# A field and the comma before it: either double-quoted to its end (with "" for a
# quote inside) or any run of characters other than a comma.  A field that goes on
# after its closing quote counts as unquoted and keeps its quotes.  The possessive
# quantifiers never step back, so the length of a field is not limited.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf',({_QUOTED}(?=,|\z)|[^,]*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_LAYOUTS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")

REJECT_REASONS = ["field_count", "bad_date", "bad_number", "missing_hotel"]


def clean_text(line: Column) -> Column:
    """The line without a leading U+FEFF and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Quote-aware split of a CSV line into unquoted field texts."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(rf"\A{_QUOTED}\z"),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _field(i: int) -> Column:
    """The i-th (1-based) field, or null when the line is shorter."""
    return F.try_element_at(F.col("_fields"), F.lit(i))


def tokenize(lines: DataFrame) -> DataFrame:
    """Add the cleaned text, the header flag and the field array to each line."""
    text = clean_text(F.col("line"))
    return lines.withColumn("_text", text).withColumns(
        {"_is_header": F.col("_text") == F.lit(CSV_HEADER), "_fields": split_fields(F.col("_text"))}
    )


def _typed_columns() -> dict:
    def integer(i, kind):
        f = _field(i)
        return F.when(f.rlike(_INTEGER), F.expr(f"try_cast(try_element_at(_fields, {i}) AS {kind})"))

    def number(i):
        f = _field(i)
        return F.when(f.rlike(_NUMBER), F.expr(f"try_cast(try_element_at(_fields, {i}) AS DOUBLE)"))

    snapshot = parse_timestamp_ntz(_field(2), _DATE_LAYOUTS)
    checkin = parse_timestamp_ntz(_field(3), _DATE_LAYOUTS)
    return {
        "snapshot_id": integer(1, "BIGINT"),
        "snapshot_date": snapshot,
        "checkin_date": F.to_date(checkin),
        "days": integer(4, "INT"),
        "original_price": number(5),
        "discount_price": number(6),
        "discount_code": integer(7, "INT"),
        "available_rooms": integer(8, "INT"),
        "hotel_name": _field(9),
        "hotel_stars": F.when(_field(10).rlike(_NUMBER), F.expr("try_cast(try_cast(try_element_at(_fields, 10) AS DOUBLE) AS INT)")),
    }


def _reason() -> Column:
    """The first rule that a line with typed columns breaks, or null."""
    n = F.size(F.col("_fields"))
    bad_date = F.col("snapshot_date").isNull() | F.col("checkin_date").isNull()
    required_int = [(1, "snapshot_id"), (4, "days"), (7, "discount_code"), (8, "available_rooms")]
    bad_int = None
    for i, name in required_int:
        cond = F.col(name).isNull()
        bad_int = cond if bad_int is None else bad_int | cond
    bad_optional = None
    for i, name in [(5, "original_price"), (6, "discount_price"), (10, "hotel_stars")]:
        cond = (_field(i) != F.lit("")) & ~_field(i).rlike(_NUMBER)
        bad_optional = cond if bad_optional is None else bad_optional | cond
    bad_optional = bad_optional | ((_field(10) != F.lit("")) & F.col("hotel_stars").isNull())
    return (
        F.when(n != 10, F.lit("field_count"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_int | bad_optional, F.lit("bad_number"))
        .when(_field(9) == F.lit(""), F.lit("missing_hotel"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each non-header line with its typed columns and the first rule it breaks
    (``_reason`` null for a valid line)."""
    tokens = tokenize(lines).where(~F.col("_is_header"))
    return tokens.withColumns(_typed_columns()).withColumn("_reason", _reason())


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed offer rows of the valid lines."""
    return classified.where(F.col("_reason").isNull()).select(
        "file_name", F.col("line_no").cast("int"), *_typed_columns().keys()
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Invalid lines, their original text and the first reason they fail."""
    return classified.where(F.col("_reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int"), "line", F.col("_reason").alias("reason")
    )


def named_text_columns(lines: DataFrame) -> DataFrame:
    """Every line, header lines included, split into ten text columns by position.

    Missing fields and empty fields are null; fields past the tenth are dropped.
    """
    tokens = tokenize(lines)
    cols = []
    for i, name in enumerate(CSV_TEXT_COLUMNS, start=1):
        f = _field(i)
        cols.append(F.when(f != F.lit(""), f).alias(name))
    return tokens.select("file_name", F.col("line_no").cast("int"), *cols)


def file_lines(files: DataFrame) -> DataFrame:
    """Lines of whole files read as (file_name, content): one row per line with
    its 1-based number.  A final line feed ends the last line, not a new one."""
    content = F.col("content")
    body = F.when(content.endswith("\n"), content.substr(F.lit(1), F.length(content) - 1)).otherwise(content)
    lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("_pos", "line"))
    return lines.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


__all__ = [
    "REJECT_REASONS",
    "classify_lines",
    "file_lines",
    "named_text_columns",
    "rejected_rows",
    "tokenize",
    "valid_rows",
]
