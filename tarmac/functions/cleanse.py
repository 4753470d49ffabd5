"""Column expressions that repair delivered flight values.

Every function takes and returns a ``Column`` built only from Spark's built-in
functions, so the cleansing runs inside whole-stage code generation and never
leaves the JVM. The fact table applies the loading script's rules; the
``*_documented`` variants implement the alternative rules described in the
project's data-quality notes and exist so the two can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag spellings accepted by the loading script, compared after upper-casing.
SCRIPT_TRUE_FLAGS = ["1", "T", "TRUE"]
SCRIPT_FALSE_FLAGS = ["0", "F", "FALSE"]

# Flag spellings accepted by the documented rule, compared exactly.
DOCUMENTED_TRUE_FLAGS = ["T", "True", "1"]
DOCUMENTED_FALSE_FLAGS = ["F", "False", "0"]

# Characters stripped from tail numbers: at sign, space and hyphen.
TAILNUM_PAD_CHARS = "@ -"

# A valid padded HHMM clock: hour 00-23, minute 00-59.
CLOCK_HHMM_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"

# An optionally signed run of digits; $ would also match before a last line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Delay threshold, in minutes, above which a departure counts as late.
LATE_MINUTES = 15

# Block time, in minutes, at or above which a flight always lands on a later day.
MINUTES_PER_DAY = 1440


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_airport_name(c) -> Column:
    """Text between the first and second colon, trimmed; no colon gives ''."""
    return F.trim(F.split_part(_col(c), F.lit(":"), F.lit(2)))


def clean_airline_name(c) -> Column:
    """Text before the first colon, trimmed."""
    return F.trim(F.split_part(_col(c), F.lit(":"), F.lit(1)))


def airline_comments(raw_name, code) -> Column:
    """Text after the first colon with every occurrence of the airline code deleted, trimmed.

    Deleting the code can also cut it out of a longer word: 'ZA (was ZAP)' with
    code 'ZA' gives '(was P)'. A null code gives null.
    """
    second = F.split_part(_col(raw_name), F.lit(":"), F.lit(2))
    return F.trim(F.replace(second, _col(code)))


def clean_tailnum(c) -> Column:
    """Null when the raw value starts with 'UNKNOW', else padding stripped from both ends."""
    c = _col(c)
    return F.when(~c.startswith("UNKNOW"), F.btrim(c, F.lit(TAILNUM_PAD_CHARS)))


def clean_tailnum_documented(c) -> Column:
    """Padding characters deleted anywhere, then exactly 'UNKNOW' becomes null."""
    stripped = F.regexp_replace(_col(c), F.lit("[@ -]"), F.lit(""))
    return F.nullif(stripped, F.lit("UNKNOW"))


def parse_clock(c) -> Column:
    """HHMM text to 'HH:mm:00'.

    The value is left-padded with '0' to four characters (and truncated to
    four); a valid hour and minute give the clock, '2400' gives midnight and
    anything else gives null.
    """
    c = _col(c)
    p = F.lpad(c, 4, "0")
    return (
        F.when(p.rlike(CLOCK_HHMM_PATTERN),
               F.concat(p.substr(1, 2), F.lit(":"), p.substr(3, 2), F.lit(":00")))
        .when(c == "2400", F.lit("00:00:00"))
    )


def is_regular_clock(c) -> Column:
    """True for one to four digits that, padded to four, form a valid HHMM clock."""
    c = _col(c)
    return c.rlike(r"^[0-9]{1,4}\z") & F.lpad(c, 4, "0").rlike(CLOCK_HHMM_PATTERN)


def seconds_to_clock(seconds) -> Column:
    """A whole number of seconds after midnight as 'HH:mm:ss', wrapping at 24 hours."""
    s = F.pmod(_col(seconds), F.lit(86400))
    hh = F.lpad((s / 3600).cast("bigint").cast("string"), 2, "0")
    mm = F.lpad(((s % 3600) / 60).cast("bigint").cast("string"), 2, "0")
    ss = F.lpad((s % 60).cast("string"), 2, "0")
    return F.concat(hh, F.lit(":"), mm, F.lit(":"), ss)


def whole_number(c) -> Column:
    """Optionally signed integer text as bigint; anything else (or overflow) gives null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def taxiin_clock(c) -> Column:
    """Taxi-in digits stored in a time column: n read as n seconds after midnight."""
    c = _col(c)
    n = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
    return F.when(n.isNotNull(), seconds_to_clock(n))


def is_script_true(c) -> Column:
    """Ignoring case, the spelling is 1, T or TRUE (untrimmed).

    Case is folded with ``lower``: for these spellings it decides exactly as
    upper-casing would, and Spark evaluates it far faster in a list test.
    """
    return F.lower(_col(c)).isin(*[v.lower() for v in SCRIPT_TRUE_FLAGS])


def is_script_false(c) -> Column:
    """Ignoring case, the spelling is 0, F or FALSE (untrimmed)."""
    return F.lower(_col(c)).isin(*[v.lower() for v in SCRIPT_FALSE_FLAGS])


def normalize_flag(c) -> Column:
    """Script rule: ignoring case, 1/T/TRUE give 1 and 0/F/FALSE give 0; else null."""
    return (
        F.when(is_script_true(c), F.lit(1))
        .when(is_script_false(c), F.lit(0))
        .cast("int")
    )


def normalize_flag_documented(c) -> Column:
    """Documented rule: exact spellings to the text '1' or '0', anything else 'UNKNOWN'."""
    c = _col(c)
    return (
        F.when(c.isin(*DOCUMENTED_TRUE_FLAGS), F.lit("1"))
        .when(c.isin(*DOCUMENTED_FALSE_FLAGS), F.lit("0"))
        .otherwise(F.lit("UNKNOWN"))
    )


def format_date_key(c) -> Column:
    """A date as the 10-character 'yyyy-MM-dd' join key."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def distance_miles(c) -> Column:
    """The trimmed text before the first space of DISTANCE as a whole number, else null."""
    return whole_number(F.trim(F.split_part(_col(c), F.lit(" "), F.lit(1))))


def distance_group(miles) -> Column:
    """Hundred-mile band label: up to 100 is '0-100 miles', then '101-200 miles' and so on."""
    m = _col(miles)
    hi = F.ceil(m / F.lit(100)).cast("bigint") * 100
    return (
        F.when(m <= 100, F.lit("0-100 miles"))
        .when(m.isNotNull(),
              F.concat((hi - 99).cast("string"), F.lit("-"), hi.cast("string"), F.lit(" miles")))
    )


def dep_delay_flag(c) -> Column:
    """1 when the delay is strictly over 15 minutes, else 0 (null included)."""
    return F.when(_col(c) > LATE_MINUTES, F.lit(1)).otherwise(F.lit(0)).cast("int")


def dep_delay_flag_text(c) -> Column:
    """Documented variant of the delay flag: the text 'TRUE' or 'FALSE'."""
    return F.when(_col(c) > LATE_MINUTES, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def next_day_arrival(elapsed, dep_clock, arr_clock) -> Column:
    """First match wins: unknown block time 0; a day or more 1; arrival after departure 0; else 1."""
    e, d, a = _col(elapsed), _col(dep_clock), _col(arr_clock)
    return (
        F.when(e.isNull(), F.lit(0))
        .when(e >= MINUTES_PER_DAY, F.lit(1))
        .when(a.isNotNull() & d.isNotNull() & (a > d), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )


def single_value(c) -> Column:
    """Aggregate: the value when a group holds one distinct non-null value and no null,
    null when all are null, else '*'."""
    c = _col(c)
    return (
        F.when(F.count(c) == 0, F.lit(None).cast("string"))
        .when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c))
        .otherwise(F.lit("*"))
    )
