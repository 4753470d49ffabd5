"""Data-quality jobs: key audits, spelling variants, duplicates and rule comparisons.

The star schema declares primary keys, foreign keys, required columns and
text widths. Spark's file tables enforce none of them, so each becomes an
audit job that reports violations instead. Every report aggregates before it
compares (partial aggregation runs map-side), so a value carried by a large
share of rows never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import cleanse as C
from tarmac.operators import model
from tarmac.operators.joins import broadcast_if_small, without_repeats
from tarmac.schemas import (
    CLOCK_COLUMNS,
    DATE_KEY_WIDTH,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STAGING_COLUMNS,
    TEXT_WIDTH,
    VIEW_CLOCK_COLUMNS,
)
from tarmac.sources.tables import read_flight_records

FLAG_COLUMNS = ["CANCELLED", "DIVERTED"]

# Fact columns that reference a dimension key: (fact column, dimension, dimension key).
FOREIGN_KEYS = [
    ("FLIGHTDATE", "DATE_DIM", "FLIGHTDATE"),
    ("AIRLINECODE", "AIRLINE_DIM", "AIRLINECODE"),
    ("ORIGINAIRPORTCODE", "AIRPORT_DIM", "AIRPORTCODE"),
    ("DESTAIRPORTCODE", "AIRPORT_DIM", "AIRPORTCODE"),
]


def _stack(df: DataFrame, columns, name_col: str, value_col: str, extra=()) -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows with one generator, no union of scans."""
    return df.select(*extra, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in columns
    ])))


def _schema_tables(spark: SparkSession, folder: str) -> dict:
    raw = read_flight_records(spark, folder)
    airports, airlines, dates, fact = model.star_schema(spark, raw)
    return {"AIRPORT_DIM": airports, "AIRLINE_DIM": airlines, "DATE_DIM": dates, "FLIGHT_FACT": fact}


# Key audits ------------------------------------------------------------------------------

def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, every value returned; nulls form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("QTY")).select("QTY", key)


def order_key_counts(counts: DataFrame, key: str) -> DataFrame:
    """Most repeated first; ties by key ascending (binary order), null last."""
    return counts.orderBy(F.col("QTY").desc(), F.col(key).asc_nulls_last())


def audit_primary_keys_of(tables: dict) -> DataFrame:
    """Repeated values of each table's declared primary key: table_name, key_value, qty."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        parts.append(
            tables[name].groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("qty"))
            .filter(F.col("qty") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "qty")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_foreign_keys_of(tables: dict) -> DataFrame:
    """Fact key values without an exactly equal dimension key: column_name, key_value, qty.

    The fact is reduced to (column, value, rows) before it meets the dimension
    keys, so the anti-join only sees one row per distinct value.
    """
    fact = tables["FLIGHT_FACT"]
    used = (
        _stack(fact, [c for c, _, _ in FOREIGN_KEYS], "column_name", "key_value")
        .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("qty"))
    )
    keys = None
    for column, dim, dim_key in FOREIGN_KEYS:
        k = tables[dim].select(F.lit(column).alias("column_name"), F.col(dim_key).cast("string").alias("key_value"))
        keys = k if keys is None else keys.unionByName(k)
    return used.join(keys.distinct(), ["column_name", "key_value"], "left_anti")


def _text_columns(df: DataFrame, table_name: str):
    skip = set(VIEW_CLOCK_COLUMNS) if table_name == "FLIGHT_FACT" else set()
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def rule_conditions(df: DataFrame, table_name: str) -> list:
    """(column, rule, violating condition) for every declared rule of one table."""
    checks = [(c, "not_null", F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table_name, [])]
    for c in _text_columns(df, table_name):
        width = DATE_KEY_WIDTH if c == "FLIGHTDATE" else TEXT_WIDTH
        checks.append((c, "max_length", F.length(F.col(c)) > width))
    return checks


def column_rule_checks(df: DataFrame, table_name: str) -> DataFrame:
    """Violations of the declared rules of one table, zero counts included.

    ``not_null`` for the required columns, ``max_length`` (characters) for every
    text column: 10 for FLIGHTDATE and 250 for the rest; the fact's clock
    columns are time-typed in the declared schema and are not checked.
    All checks are computed in a single aggregate over one scan.
    """
    checks = rule_conditions(df, table_name)
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"q{i}") for i, (_, _, cond) in enumerate(checks)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(rule).alias("rule_name"), F.col(f"q{i}").cast("bigint").alias("qty"))
        for i, (c, rule, _) in enumerate(checks)
    ])))


def audit_column_rules_of(tables: dict) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = column_rule_checks(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary-key values of the star schema built from ``folder``."""
    return audit_primary_keys_of(_schema_tables(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values missing from their dimension, star schema built from ``folder``."""
    return audit_foreign_keys_of(_schema_tables(spark, folder))


def audit_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Null and width violations per star-schema table built from ``folder``."""
    return audit_column_rules_of(_schema_tables(spark, folder))


def airport_code_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows per airport code, most repeated first."""
    dim = model.airport_dim(read_flight_records(spark, folder))
    return order_key_counts(count_by_key(dim, "AIRPORTCODE"), "AIRPORTCODE")


# Spelling variants and duplicates ----------------------------------------------------------

def airport_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes delivered with more than one (name, city, state) spelling, raw and cleaned."""
    tuples = model.airport_tuples(read_flight_records(spark, folder))
    raw_counts = (
        tuples.filter(F.col("AIRPORTCODE").isNotNull())
        .groupBy("AIRPORTCODE", "RAWNAME", "CITYNAME", "STATE", "STATENAME")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cleaned = F.struct(C.clean_airport_name("RAWNAME"), "CITYNAME", "STATE", "STATENAME")
    return (
        raw_counts.groupBy(F.col("AIRPORTCODE").alias("airport_code"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct(cleaned).alias("cleaned_variants"),
            F.sum("n").alias("occurrences"),
        )
        .filter(F.col("variants") > 1)
        .select("airport_code", F.col("variants").cast("bigint"), F.col("cleaned_variants").cast("bigint"),
                F.col("occurrences").cast("bigint"))
    )


def airline_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Airline codes delivered with more than one raw name, and the cleaned pairs they give."""
    raw = read_flight_records(spark, folder)
    names = (
        raw.filter(F.col("AIRLINECODE").isNotNull() & F.col("AIRLINENAME").isNotNull())
        .groupBy("AIRLINECODE", "AIRLINENAME").agg(F.count(F.lit(1)).alias("n"))
    )
    cleaned = F.struct(C.clean_airline_name("AIRLINENAME"), C.airline_comments("AIRLINENAME", "AIRLINECODE"))
    return (
        names.groupBy(F.col("AIRLINECODE").alias("airline_code"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct(cleaned).alias("cleaned_variants"),
            F.sum("n").alias("rows"),
        )
        .filter(F.col("variants") > 1)
        .select("airline_code", F.col("variants").cast("bigint"), F.col("cleaned_variants").cast("bigint"),
                F.col("rows").cast("bigint"))
    )


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on more than one staged row, with the number of distinct versions.

    A count of ids alone finds the repeated ones; only their rows are compared in full.
    """
    named = read_flight_records(spark, folder).filter(F.col("TRANSACTIONID").isNotNull())
    repeated = named.groupBy("TRANSACTIONID").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    return (
        named.join(broadcast_if_small(repeated.select("TRANSACTIONID")), "TRANSACTIONID", "left_semi")
        .groupBy("TRANSACTIONID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
             F.count_distinct(F.struct(*STAGING_COLUMNS)).cast("bigint").alias("versions"))
    )


def dedupe_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staged flights with exact repeated rows removed (nulls equal), values unchanged."""
    return without_repeats(read_flight_records(spark, folder).select(*STAGING_COLUMNS))


# Documented cleaning variants and their disagreements --------------------------------------

def clean_tailnum_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Tail numbers cleaned by the documented rule, next to the staged value."""
    raw = read_flight_records(spark, folder)
    return raw.select("TRANSACTIONID", F.col("TAILNUM").alias("TAILNUM_RAW"),
                      C.clean_tailnum_documented("TAILNUM").alias("TAILNUM"))


def normalize_flags_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled and diverted flags by the documented rule: '1', '0' or 'UNKNOWN'."""
    raw = read_flight_records(spark, folder)
    return raw.select("TRANSACTIONID", *[C.normalize_flag_documented(c).alias(c) for c in FLAG_COLUMNS])


def dep_delay_flag_text(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delay flag as the text 'TRUE' or 'FALSE'."""
    raw = read_flight_records(spark, folder)
    return raw.select("TRANSACTIONID", "DEPDELAY", C.dep_delay_flag_text("DEPDELAY").alias("DEPDELAYGT15"))


def tailnum_rule_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw tail numbers that the script's and the documented cleaning treat differently."""
    raw = read_flight_records(spark, folder)
    counts = (raw.filter(F.col("TAILNUM").isNotNull())
              .groupBy(F.col("TAILNUM").alias("tailnum_raw")).agg(F.count(F.lit(1)).alias("rows")))
    out = counts.select(
        "tailnum_raw",
        C.clean_tailnum("tailnum_raw").alias("script_value"),
        C.clean_tailnum_documented("tailnum_raw").alias("documented_value"),
        F.col("rows").cast("bigint"),
    )
    return out.filter(~F.col("script_value").eqNullSafe(F.col("documented_value")))


def _flag_spellings(raw: DataFrame) -> DataFrame:
    return (_stack(raw, FLAG_COLUMNS, "column_name", "raw_value")
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def flag_rule_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flag spellings on which the numeric script rule and the documented text rule disagree."""
    counts = _flag_spellings(read_flight_records(spark, folder))
    out = counts.select(
        "column_name", "raw_value",
        C.normalize_flag("raw_value").alias("script_value"),
        C.normalize_flag_documented("raw_value").alias("documented_value"),
        "rows",
    )
    agree = (
        ((F.col("script_value") == 1) & (F.col("documented_value") == "1"))
        | ((F.col("script_value") == 0) & (F.col("documented_value") == "0"))
        | (F.col("script_value").isNull() & (F.col("documented_value") == "UNKNOWN"))
    )
    return out.filter(~F.coalesce(agree, F.lit(False)))


def raw_flag_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of the two flags with its row count and normalised value."""
    counts = _flag_spellings(read_flight_records(spark, folder))
    return counts.select("column_name", "raw_value", "rows", C.normalize_flag("raw_value").alias("normalized"))


def clock_value_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Irregular raw clock values per clock column, what cleaning makes of them, and their rows."""
    stacked = _stack(read_flight_records(spark, folder), CLOCK_COLUMNS, "column_name", "raw_value")
    irregular = stacked.filter(F.col("raw_value").isNotNull() & ~C.is_regular_clock("raw_value"))
    counts = irregular.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.select("column_name", "raw_value", C.parse_clock("raw_value").alias("cleaned"), "rows")


# Equivalent SQL (DuckDB), which the tests compare the jobs with.

_TAILNUM_SCRIPT_SQL = "CASE WHEN NOT starts_with({c}, 'UNKNOW') THEN trim({c}, '@ -') END"
_TAILNUM_DOC_SQL = "nullif(regexp_replace({c}, '[@ -]', '', 'g'), 'UNKNOW')"
_FLAG_DOC_SQL = ("CASE WHEN {c} IN ('T', 'True', '1') THEN '1' WHEN {c} IN ('F', 'False', '0') THEN '0' "
                 "ELSE 'UNKNOWN' END")
_FLAG_SCRIPT_SQL = ("CAST(CASE WHEN upper({c}) IN ('1', 'T', 'TRUE') THEN 1 "
                    "WHEN upper({c}) IN ('0', 'F', 'FALSE') THEN 0 END AS INTEGER)")
_CLOCK_SQL = ("CASE WHEN regexp_full_match(lpad({c}, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]') "
              "THEN substr(lpad({c}, 4, '0'), 1, 2) || ':' || substr(lpad({c}, 4, '0'), 3, 2) || ':00' "
              "WHEN {c} = '2400' THEN '00:00:00' END")

AUDIT_PRIMARY_KEYS_SQL = f"""
WITH {model.STAR_SCHEMA_CTES}
SELECT 'AIRPORT_DIM' AS table_name, AIRPORTCODE AS key_value, count(*) AS qty FROM airport_dim GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'AIRLINE_DIM', AIRLINECODE, count(*) FROM airline_dim GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'DATE_DIM', FLIGHTDATE, count(*) FROM date_dim GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'FLIGHT_FACT', TRANSACTIONID, count(*) FROM flight_fact GROUP BY 2 HAVING count(*) > 1
"""

AUDIT_FOREIGN_KEYS_SQL = f"""
WITH {model.STAR_SCHEMA_CTES},
used AS (
    SELECT 'FLIGHTDATE' AS column_name, FLIGHTDATE AS key_value FROM flight_fact
    UNION ALL SELECT 'AIRLINECODE', AIRLINECODE FROM flight_fact
    UNION ALL SELECT 'ORIGINAIRPORTCODE', ORIGINAIRPORTCODE FROM flight_fact
    UNION ALL SELECT 'DESTAIRPORTCODE', DESTAIRPORTCODE FROM flight_fact),
keys AS (
    SELECT 'FLIGHTDATE' AS column_name, FLIGHTDATE AS key_value FROM date_dim
    UNION ALL SELECT 'AIRLINECODE', AIRLINECODE FROM airline_dim
    UNION ALL SELECT 'ORIGINAIRPORTCODE', AIRPORTCODE FROM airport_dim
    UNION ALL SELECT 'DESTAIRPORTCODE', AIRPORTCODE FROM airport_dim)
SELECT u.column_name, u.key_value, count(*) AS qty
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.column_name = u.column_name AND k.key_value = u.key_value)
GROUP BY 1, 2
"""


def _rules_sql() -> str:
    tables = {
        "AIRPORT_DIM": ("airport_dim", ["AIRPORTCODE", "AIRPORTNAME", "CITYNAME", "STATE", "STATENAME"]),
        "AIRLINE_DIM": ("airline_dim", ["AIRLINECODE", "AIRLINENAME", "AIRLINECOMMENTS"]),
        "DATE_DIM": ("date_dim", ["FLIGHTDATE", "MONTH_NAME", "DAY_OF_WEEK"]),
        "FLIGHT_FACT": ("flight_fact", ["TRANSACTIONID", "FLIGHTDATE", "AIRLINECODE", "TAILNUM", "FLIGHTNUM",
                                        "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "DISTANCE", "DISTANCEGROUP"]),
    }
    parts = []
    for name, (rel, texts) in tables.items():
        for c in REQUIRED_COLUMNS[name]:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'not_null' AS rule_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS qty FROM {rel}")
        for c in texts:
            w = DATE_KEY_WIDTH if c == "FLIGHTDATE" else TEXT_WIDTH
            parts.append(f"SELECT '{name}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {w}) FROM {rel}")
    return f"WITH {model.STAR_SCHEMA_CTES}\n" + "\nUNION ALL ".join(parts)


AUDIT_COLUMN_RULES_SQL = _rules_sql()

AIRPORT_CODE_DUPLICATES_SQL = f"""
WITH {model.STAR_SCHEMA_CTES}
SELECT count(*) AS QTY, AIRPORTCODE FROM airport_dim GROUP BY AIRPORTCODE
"""

AIRPORT_NAME_VARIANTS_SQL = """
WITH t AS (
    SELECT ORIGINAIRPORTCODE AS code, ORIGAIRPORTNAME AS nm, ORIGINCITYNAME AS city, ORIGINSTATE AS st,
           ORIGINSTATENAME AS stn FROM flight_records
    UNION ALL SELECT DESTAIRPORTCODE, DESTAIRPORTNAME, DESTCITYNAME, DESTSTATE, DESTSTATENAME FROM flight_records)
SELECT code AS airport_code,
       count(DISTINCT (nm, city, st, stn)) AS variants,
       count(DISTINCT (trim(split_part(nm, ':', 2)), city, st, stn)) AS cleaned_variants,
       count(*) AS occurrences
FROM t WHERE code IS NOT NULL GROUP BY code HAVING count(DISTINCT (nm, city, st, stn)) > 1
"""

AIRLINE_NAME_VARIANTS_SQL = """
SELECT AIRLINECODE AS airline_code, count(DISTINCT AIRLINENAME) AS variants,
       count(DISTINCT (trim(split_part(AIRLINENAME, ':', 1)),
                       trim(replace(split_part(AIRLINENAME, ':', 2), AIRLINECODE, '')))) AS cleaned_variants,
       count(*) AS rows
FROM flight_records WHERE AIRLINECODE IS NOT NULL AND AIRLINENAME IS NOT NULL
GROUP BY AIRLINECODE HAVING count(DISTINCT AIRLINENAME) > 1
"""

DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT TRANSACTIONID, count(*) AS rows, count(DISTINCT ({", ".join(STAGING_COLUMNS)})) AS versions
FROM flight_records WHERE TRANSACTIONID IS NOT NULL GROUP BY TRANSACTIONID HAVING count(*) > 1
"""

DEDUPE_FLIGHT_RECORDS_SQL = f"SELECT DISTINCT {', '.join(STAGING_COLUMNS)} FROM flight_records"

CLEAN_TAILNUM_DOCUMENTED_SQL = f"""
SELECT TRANSACTIONID, TAILNUM AS TAILNUM_RAW, {_TAILNUM_DOC_SQL.format(c='TAILNUM')} AS TAILNUM FROM flight_records
"""

NORMALIZE_FLAGS_DOCUMENTED_SQL = f"""
SELECT TRANSACTIONID, {_FLAG_DOC_SQL.format(c='CANCELLED')} AS CANCELLED,
       {_FLAG_DOC_SQL.format(c='DIVERTED')} AS DIVERTED FROM flight_records
"""

DEP_DELAY_FLAG_TEXT_SQL = """
SELECT TRANSACTIONID, DEPDELAY, CASE WHEN DEPDELAY > 15 THEN 'TRUE' ELSE 'FALSE' END AS DEPDELAYGT15
FROM flight_records
"""

TAILNUM_RULE_DISAGREEMENT_SQL = f"""
SELECT tailnum_raw, script_value, documented_value, rows FROM (
    SELECT TAILNUM AS tailnum_raw, {_TAILNUM_SCRIPT_SQL.format(c='TAILNUM')} AS script_value,
           {_TAILNUM_DOC_SQL.format(c='TAILNUM')} AS documented_value, count(*) AS rows
    FROM flight_records WHERE TAILNUM IS NOT NULL GROUP BY TAILNUM)
WHERE script_value IS DISTINCT FROM documented_value
"""

_FLAG_STACK_SQL = """
SELECT 'CANCELLED' AS column_name, CANCELLED AS raw_value FROM flight_records
UNION ALL SELECT 'DIVERTED', DIVERTED FROM flight_records
"""

FLAG_RULE_DISAGREEMENT_SQL = f"""
SELECT column_name, raw_value, script_value, documented_value, rows FROM (
    SELECT column_name, raw_value, {_FLAG_SCRIPT_SQL.format(c='raw_value')} AS script_value,
           {_FLAG_DOC_SQL.format(c='raw_value')} AS documented_value, count(*) AS rows
    FROM ({_FLAG_STACK_SQL}) GROUP BY column_name, raw_value)
WHERE NOT coalesce((script_value = 1 AND documented_value = '1') OR (script_value = 0 AND documented_value = '0')
                   OR (script_value IS NULL AND documented_value = 'UNKNOWN'), false)
"""

RAW_FLAG_SPELLINGS_SQL = f"""
SELECT column_name, raw_value, count(*) AS rows, {_FLAG_SCRIPT_SQL.format(c='raw_value')} AS normalized
FROM ({_FLAG_STACK_SQL}) GROUP BY column_name, raw_value
"""

CLOCK_VALUE_ANOMALIES_SQL = f"""
WITH s AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw_value FROM flight_records" for c in CLOCK_COLUMNS)})
SELECT column_name, raw_value, {_CLOCK_SQL.format(c='raw_value')} AS cleaned, count(*) AS rows
FROM s
WHERE raw_value IS NOT NULL AND NOT (regexp_full_match(raw_value, '[0-9]{{1,4}}')
      AND regexp_full_match(lpad(raw_value, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]'))
GROUP BY column_name, raw_value
"""
