"""Scalar column functions shared by the jobs.

All of them build native ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_or_name", "try_cast", "duration_minutes", "seconds_between", "truncate_time", "iso_weekday",
    "is_weekend", "is_rush_hour", "safe_div", "clip_nonnegative", "clip_strict",
    "tip_band", "TIP_BANDS", "round_dp", "usage_cost", "decode_key", "mask_ipv4",
    "mask_tail", "to_number", "format_4dp", "format_sig6", "epoch_seconds", "parse_time",
    "iso_utc", "run_stamp", "format_thousands", "key_has_suffix", "strip_prefix", "split_record", "json_field",
    "decode_base64_text",
]


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, kind: str) -> Column:
    """Cast that gives NULL instead of failing on unreadable input."""
    return col_or_name(c).try_cast(kind)


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_in(text) -> Column:
    """Text to double; NULL unless all of it is a plain decimal number. (A cast
    alone also reads type suffixes, such as 12d.)"""
    x = col_or_name(text)
    return F.when(x.rlike(NUMBER), x.try_cast("double"))


def seconds_between(start, end) -> Column:
    """Whole elapsed seconds from ``start`` to ``end`` (bigint)."""
    return F.timestamp_diff("SECOND", col_or_name(start), col_or_name(end))


def duration_minutes(start, end) -> Column:
    """Whole elapsed seconds divided by 60, as double."""
    return seconds_between(start, end).cast("double") / F.lit(60.0)


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 for a timestamp without zone."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), col_or_name(ts))


def truncate_time(ts, unit: str) -> Column:
    """``date_trunc`` that keeps the timestamp free of a zone."""
    return F.date_trunc(unit, col_or_name(ts)).cast("timestamp_ntz")


def iso_weekday(ts) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(col_or_name(ts)) + 1).cast("int")


def is_weekend(dow) -> Column:
    return F.when(col_or_name(dow) >= 6, 1).otherwise(0).cast("int")


def is_rush_hour(hour) -> Column:
    h = col_or_name(hour)
    return F.when(h.between(7, 9) | h.between(16, 18), 1).otherwise(0).cast("int")


def safe_div(a, b) -> Column:
    """``a / b``, NULL when ``b`` is zero or NULL."""
    return F.try_divide(col_or_name(a), col_or_name(b))


def clip_nonnegative(c) -> Column:
    """Floor at 0, keeping NULL and NaN visible as NULL rather than 0."""
    x = col_or_name(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")) \
        .when(x < 0, F.lit(0.0)).otherwise(x)


def clip_strict(c, what: str = "prediction") -> Column:
    """Floor at 0; a missing or NaN value fails the job."""
    x = col_or_name(c)
    return F.when(x.isNull() | F.isnan(x), F.raise_error(F.lit(f"missing or NaN {what}")).cast("double")) \
        .when(x < 0, F.lit(0.0)).otherwise(x)


# Tip bands of the error analysis: label and upper bound (exclusive), first match wins.
TIP_BANDS = [
    ("a. $0 (no tip)", None),
    ("b. under $2", 2.0),
    ("c. $2-5", 5.0),
    ("d. $5-10", 10.0),
    ("e. $10+", None),
]


def tip_band(actual) -> Column:
    """Band of the actual tip; a negative value is 'under $2', NULL the last band."""
    a = col_or_name(actual)
    return (F.when(a == 0, TIP_BANDS[0][0])
            .when(a < 2, TIP_BANDS[1][0])
            .when(a < 5, TIP_BANDS[2][0])
            .when(a < 10, TIP_BANDS[3][0])
            .otherwise(TIP_BANDS[4][0]))


def round_dp(c, dp: int) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col_or_name(c).cast("double"), dp)


def usage_cost(seconds, hourly_rate: float = 0.134, dp: int = 4) -> Column:
    """Billed seconds priced at an hourly rate."""
    return F.round(col_or_name(seconds).cast("double") / 3600.0 * hourly_rate, dp)


def decode_key(key) -> Column:
    """URL-decode an object key: '+' is a space, %XX bytes are UTF-8."""
    return F.try_url_decode(col_or_name(key))


def mask_ipv4(ip) -> Column:
    """Replace the last two parts of an address with exactly three dots by 'x'."""
    x = col_or_name(ip)
    dots = F.length(x) - F.length(F.regexp_replace(x, r"\.", ""))
    return F.when(dots == 3, F.regexp_replace(x, r"^([^.]*\.[^.]*)\.[^.]*\.[^.]*$", "$1.x.x")).otherwise(x)


def mask_tail(s, keep: int = 2) -> Column:
    """Keep the first ``keep`` characters and star the rest."""
    x = col_or_name(s)
    return F.rpad(F.substring(x, 1, keep), F.length(x), "*")


def to_number(c) -> Column:
    """JSON feature value to float: NULL or '' is missing; numeric text or a
    boolean (1/0) is accepted; anything else is NULL (see ``is_bad_number``)."""
    x = F.trim(col_or_name(c))
    return (F.when(x.isNull() | (x == ""), F.lit(None).cast("double"))
            .when(F.lower(x) == "true", F.lit(1.0))
            .when(F.lower(x) == "false", F.lit(0.0))
            .otherwise(number_in(x)))


def format_4dp(c) -> Column:
    return F.format_string("%.4f", col_or_name(c))


def format_sig6(c) -> Column:
    return F.format_string("%.6g", col_or_name(c))


def parse_time(text, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a timestamp without zone; unreadable text is NULL."""
    return F.try_to_timestamp(col_or_name(text), F.lit(fmt)).cast("timestamp_ntz")


def iso_utc(ts) -> Column:
    """A timestamp as ISO-8601 UTC text, e.g. 2024-03-01T04:36:16Z."""
    return F.date_format(col_or_name(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def run_stamp(ts) -> Column:
    """A timestamp as a run-name stamp, e.g. 2024-03-01-04-36-16."""
    return F.date_format(col_or_name(ts), "yyyy-MM-dd-HH-mm-ss")


def format_thousands(c, dp: int = 0) -> Column:
    """Number with thousands separators."""
    return F.format_number(col_or_name(c), dp)


def key_has_suffix(key, suffix: str = ".parquet") -> Column:
    """Whether a URL-decoded object key ends with ``suffix``."""
    return decode_key(key).endswith(suffix)


def strip_prefix(c, prefix: str) -> Column:
    """Text without a leading ``prefix`` (unchanged when absent)."""
    x = col_or_name(c)
    return F.when(x.startswith(prefix), F.substring(x, len(prefix) + 1, 2_147_483_647)).otherwise(x)


def split_record(line, label_first: bool = True) -> Column:
    """A CSV record as (label, features text): the first field and the rest."""
    fields = F.split(col_or_name(line), ",")
    label = F.try_element_at(fields, F.lit(1)) if label_first else F.lit(None).cast("string")
    rest = F.array_join(F.slice(fields, 2 if label_first else 1, F.size(fields)), ",")
    return F.struct(label.alias("label"), rest.alias("features"))


def json_field(doc, path: str, default=None) -> Column:
    """A nested JSON field as text, ``default`` when absent."""
    value = F.get_json_object(col_or_name(doc), path)
    return F.coalesce(value, F.lit(default)) if default is not None else value


def decode_base64_text(c) -> Column:
    """Base64 text decoded to UTF-8 text; NULL when it is not base64."""
    return F.try_to_binary(col_or_name(c), F.lit("base64")).cast("string")
