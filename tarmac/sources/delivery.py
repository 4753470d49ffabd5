"""Delivery files: pipe-delimited flight lines as the bulk loader receives them.

Each delivery is a text file whose line 1 is a header naming the 31 staging
columns. The parser here works on lines already split into rows
(file_name, line_no, received_at, txt) and is made only of built-in
expressions: a regular expression splits a line on '|' outside double quotes,
a higher-order ``transform`` decodes each field, and typed casts validate the
date and the four numbers. Nothing leaves the JVM and each line is judged on
its own, so parsing is a narrow, map-only stage that scales with the files.

Rules, per line:

* one trailing carriage return is removed;
* line 1 is the header and empty lines carry no flight;
* a quoted field loses its quotes and '""' inside becomes '"'; an unquoted
  empty field or ``\\N`` is null; a quoted empty field is '';
* a line is malformed with other than 31 fields (``field_count``), a non-null
  FLIGHTDATE that is not a real ``yyyy-MM-dd`` or ``yyyyMMdd`` date
  (``bad_date``), or a non-null number that is not a signed decimal
  (``bad_number``); numbers round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.schemas import STAGING_COLUMNS, STAGING_FIELDS, STAGING_NUMBERS

# One field: a double-quoted run (quotes doubled inside) that ends at a '|' or
# the end of the line, or else any run of characters other than '|'. The
# look-behind anchors each match at the start of the line or just after a '|'.
# Patterns end in \z, as $ would also match before a last line break.
FIELD_PATTERN = r'(?<=^|\|)("[^"]*+(?:""[^"]*+)*+"(?=\||\z)|[^|]*)'
QUOTED_FIELD_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'
NULL_MARKER = "\\N"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"

HEADER_TEXT = "|".join(STAGING_COLUMNS)
FIELD_COUNT = len(STAGING_COLUMNS)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"
REASON_BAD_NUMBER = "bad_number"

LINE_KEY = ["file_name", "line_no"]


def strip_carriage_return(txt: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(txt.endswith("\r"), txt.substr(F.lit(1), F.length(txt) - 1)).otherwise(txt)


def split_fields(line: Column) -> Column:
    """Raw field texts of a line, split on '|' outside double quotes."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


def decode_field(raw: Column) -> Column:
    """Field text to its value: null markers, quotes and doubled quotes resolved."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when((raw == "") | (raw == F.lit(NULL_MARKER)), F.lit(None).cast("string"))
        .when(raw.rlike(QUOTED_FIELD_PATTERN), inner)
        .otherwise(raw)
    )


def parse_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd or yyyyMMdd, else null."""
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(text, "yyyyMMdd"))
    )


def parse_number(text: Column) -> Column:
    """A signed decimal rounded half away from zero to a whole number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN),
                  F.round(text.try_cast("decimal(38,18)"), 0).try_cast("bigint"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``line`` (carriage return removed), ``kind``, ``reason`` and ``values``.

    ``kind`` is 'header' for line 1, 'empty' for an empty line and 'data'
    otherwise; ``reason`` is null for a well-formed data line. ``values`` holds
    the decoded field texts.
    """
    line = strip_carriage_return(F.col("txt"))
    staged = lines.select(*lines.columns, line.alias("line"))
    fields = F.transform(split_fields(F.col("line")), decode_field)
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(F.col("line") == "", F.lit("empty"))
            .otherwise(F.lit("data")))
    # The decoded array is produced by a one-row generator: later expressions
    # then read it as a column instead of the optimizer inlining the split into
    # each of the 31 field references, where it would run once per reference.
    staged = staged.select(
        *staged.columns,
        F.inline(F.array(F.struct(kind.alias("kind"), fields.alias("values")))),
    )
    date_text = F.get(F.col("values"), 1)
    number_texts = [F.get(F.col("values"), STAGING_COLUMNS.index(c)) for c in STAGING_NUMBERS]
    bad_number = F.lit(False)
    for t in number_texts:
        bad_number = bad_number | (t.isNotNull() & parse_number(t).isNull())
    reason = (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(F.size("values") != FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
        .when(date_text.isNotNull() & parse_date(date_text).isNull(), F.lit(REASON_BAD_DATE))
        .when(bad_number, F.lit(REASON_BAD_NUMBER))
    )
    return staged.select("*", reason.alias("reason"))


def typed_columns() -> list:
    """The 31 staging columns typed from ``values`` of a well-formed line."""
    out = []
    for i, (name, kind) in enumerate(STAGING_FIELDS):
        v = F.get(F.col("values"), i)
        if name == "FLIGHTDATE":
            out.append(parse_date(v).alias(name))
        elif kind == "bigint":
            out.append(parse_number(v).alias(name))
        else:
            out.append(v.alias(name))
    return out


def well_formed_lines(judged: DataFrame, keep_position: bool = True, extra: tuple = ()) -> DataFrame:
    """Typed staging rows of the well-formed data lines.

    With ``keep_position`` the rows start with file_name and line_no; ``extra``
    names further line columns (such as received_at) to keep after them.
    """
    good = judged.filter((F.col("kind") == "data") & F.col("reason").isNull())
    position = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return good.select(*position, *[F.col(c) for c in extra], *typed_columns())


def malformed_lines(judged: DataFrame) -> DataFrame:
    """Malformed data lines: file_name, line_no, txt as stored, reason."""
    return judged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "txt", "reason")


class MalformedDeliveryError(ValueError):
    """A strict load met at least one malformed line and wrote nothing."""


def load_strict(lines: DataFrame) -> DataFrame:
    """The 31-column staging rows of all data lines, or an error if any line is malformed.

    The check runs before anything is returned, so a caller that writes the
    result never writes a partial load.
    """
    judged = judge_lines(lines)
    bad = malformed_lines(judged)
    sample = bad.orderBy(*LINE_KEY).limit(3).collect()
    if sample:
        shown = "; ".join(f"{r.file_name}:{r.line_no} {r.reason}" for r in sample)
        raise MalformedDeliveryError(f"{bad.count()} malformed delivery lines, e.g. {shown}")
    return well_formed_lines(judged, keep_position=False)


def delivery_header_checks(lines: DataFrame) -> DataFrame:
    """Per delivery file: received_at, header_ok, data_lines, empty_lines, crlf_lines."""
    line = strip_carriage_return(F.col("txt"))
    return lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, line == F.lit(HEADER_TEXT))), F.lit(False)).alias("header_ok"),
        F.count_if(F.col("line_no") != 1).cast("bigint").alias("data_lines"),
        F.count_if(line == "").cast("bigint").alias("empty_lines"),
        F.count_if(F.col("txt").endswith("\r")).cast("bigint").alias("crlf_lines"),
    )


def preview_lines(lines: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` lines of every file exactly as stored."""
    return lines.filter(F.col("line_no") <= n).select("file_name", "line_no", "txt")


def read_delivery_text(spark: SparkSession, path: str) -> DataFrame:
    """Delivery files (gzip or plain text) as (file_name, line_no, received_at, txt) rows.

    ``received_at`` is the file's modification time. Files are read line by
    line, large plain ones in several blocks: a line's number is its place in
    its block plus the lines of the file's blocks before.
    """
    rows = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("txt"))
    blocks = rows.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block")) - F.col("n")
    shifts = blocks.select("file_name", "block", (before - F.col("first") + 1).alias("shift"))
    # One row per block of a file, so about a hundred bytes for each block read.
    return rows.join(F.broadcast(shifts), ["file_name", "block"]).select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "received_at", "txt")


def load_flight_raw(spark: SparkSession, path: str) -> DataFrame:
    """Typed 31-column staging rows from delivery files at ``path``; fails on any malformed line."""
    return load_strict(read_delivery_text(spark, path))


def scan_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivery files as one text column TXT, header included, for a first look."""
    return spark.read.text(path).toDF("TXT")


# Equivalent SQL (DuckDB) over ``flight_lines``, which the tests compare the jobs with.
# The SQL splits lines independently: with a '|' appended, every field is a
# quoted run or a '|'-free run followed by a '|'.

def _sql_date(v: str) -> str:
    return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({v}, '[0-9]{{8}}') THEN CAST(try_strptime({v}, '%Y%m%d') AS DATE) END")


def _sql_number(v: str) -> str:
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST(round(TRY_CAST({v} AS DECIMAL(38,18)), 0) AS BIGINT) END")


def _sql_typed_columns() -> str:
    cols = []
    for i, (name, kind) in enumerate(STAGING_FIELDS):
        v = f"vals[{i + 1}]"
        if name == "FLIGHTDATE":
            cols.append(f"{_sql_date(v)} AS {name}")
        elif kind == "bigint":
            cols.append(f"{_sql_number(v)} AS {name}")
        else:
            cols.append(f"{v} AS {name}")
    return ",\n       ".join(cols)


_SQL_BAD_NUMBER = " OR ".join(
    f"(vals[{STAGING_COLUMNS.index(c) + 1}] IS NOT NULL AND {_sql_number(f'vals[{STAGING_COLUMNS.index(c) + 1}]')} IS NULL)"
    for c in STAGING_NUMBERS)

JUDGED_LINES_CTE = rf"""
split_lines AS (
    SELECT file_name, line_no, received_at, txt, line,
           CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'empty' ELSE 'data' END AS kind,
           list_transform(regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1),
               lambda x: CASE WHEN x = '' OR x = '\N' THEN NULL
                         WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                         ELSE x END) AS vals
    FROM (SELECT *, CASE WHEN suffix(txt, chr(13)) THEN substr(txt, 1, length(txt) - 1) ELSE txt END AS line
          FROM flight_lines)),
judged AS (
    SELECT *, CASE WHEN kind <> 'data' THEN NULL
                   WHEN len(vals) <> {FIELD_COUNT} THEN 'field_count'
                   WHEN vals[2] IS NOT NULL AND ({_sql_date('vals[2]')}) IS NULL THEN 'bad_date'
                   WHEN {_SQL_BAD_NUMBER} THEN 'bad_number' END AS reason
    FROM split_lines),
good_lines AS (
    SELECT file_name, line_no, received_at,
       {_sql_typed_columns()}
    FROM judged WHERE kind = 'data' AND reason IS NULL)
"""

WELL_FORMED_LINES_SQL = f"WITH {JUDGED_LINES_CTE}\nSELECT * EXCLUDE (received_at) FROM good_lines"

REJECTED_FLIGHT_LINES_SQL = f"""WITH {JUDGED_LINES_CTE}
SELECT file_name, line_no, txt, reason FROM judged WHERE reason IS NOT NULL"""

CHECK_DELIVERY_HEADERS_SQL = f"""
WITH l AS (SELECT *, CASE WHEN suffix(txt, chr(13)) THEN substr(txt, 1, length(txt) - 1) ELSE txt END AS line
           FROM flight_lines)
SELECT file_name, max(received_at) AS received_at,
       coalesce(bool_or(CASE WHEN line_no = 1 THEN line = '{HEADER_TEXT}' END), false) AS header_ok,
       count(*) FILTER (WHERE line_no <> 1) AS data_lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE suffix(txt, chr(13))) AS crlf_lines
FROM l GROUP BY file_name
"""

PREVIEW_DELIVERY_LINES_SQL = "SELECT file_name, line_no, txt FROM flight_lines WHERE line_no <= 2"
