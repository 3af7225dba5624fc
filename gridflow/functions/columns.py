"""Scalar column transforms.

All of them are built from Spark's own expressions so they stay inside
whole-stage code generation; none is a Python UDF.  Timestamps are read and
written in UTC: callers run with ``spark.sql.session.timeZone=UTC``
(see :func:`gridflow.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour labels as the grid API writes them, e.g. 2025-01-03T07.
HOUR_LABEL_FORMAT = "yyyy-MM-dd'T'HH"
_HOUR_LABEL_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Integers: JSON numbers, and JSON strings with optional blanks, optional sign, digits.
_JSON_INT_RE = r'^(?:-?[0-9]+|"\s*[+-]?[0-9]+\s*")$'
# Other JSON number literals: decimals and exponent forms.
_JSON_DEC_RE = r"^-?[0-9]+\.[0-9]+$"
_JSON_EXP_RE = r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour_label(c) -> Column:
    """Hour label ``yyyy-MM-ddTHH`` to its UTC hour; NULL unless it is exactly
    that shape and names a real calendar hour (no blanks, minutes or zone)."""
    c = _col(c)
    return F.when(
        c.rlike(_HOUR_LABEL_RE),
        F.try_to_timestamp(c, F.lit(HOUR_LABEL_FORMAT)),
    )


def hour_in_range(c, first_hour, last_hour) -> Column:
    """True when hour label ``c`` names an hour in ``[first_hour, last_hour]``.

    The string bounds come first: valid labels are fixed-width digits, so
    they sort as their hours do, and a string range is pushed down to the
    Parquet scan, which skips row groups outside it.  The parse then drops
    malformed labels that fall inside the bounds.
    """
    c = _col(c)
    lo = first_hour.strftime("%Y-%m-%dT%H")
    hi = last_hour.strftime("%Y-%m-%dT%H")
    return c.between(F.lit(lo), F.lit(hi)) & parse_hour_label(c).between(
        F.lit(first_hour), F.lit(last_hour)
    )


def hour_label(c) -> Column:
    """Timestamp to its hour label, dropping minutes and seconds."""
    return F.date_format(_col(c), HOUR_LABEL_FORMAT)


def utc_date(c) -> Column:
    """UTC calendar day of a timestamp (session time zone must be UTC)."""
    return F.to_date(_col(c))


def value_to_int(c) -> Column:
    """JSON value literal (as text) to the integer the hourly table stores.

    JSON numbers truncate toward zero, ``true``/``false`` give 1/0, and a JSON
    string counts only when it holds optional blanks, an optional sign and
    decimal digits.  Anything else (decimals or exponents inside strings,
    empty strings, ``null``, objects) gives NULL, which marks the record bad.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(_JSON_INT_RE), F.btrim(t, F.lit('"')).try_cast("bigint"))
        .when(
            t.rlike(_JSON_DEC_RE),
            F.regexp_extract(t, r"^(-?[0-9]+)", 1).try_cast("bigint"),
        )
        .when(t.rlike(_JSON_EXP_RE), t.try_cast("decimal(38,18)").try_cast("bigint"))
        .when(t == F.lit("true"), F.lit(1).cast("bigint"))
        .when(t == F.lit("false"), F.lit(0).cast("bigint"))
    )


def int_range_ok(c) -> Column:
    """True when a BIGINT lies within 32-bit signed range (NULL stays NULL)."""
    c = _col(c)
    return c.between(F.lit(INT_MIN), F.lit(INT_MAX))


def landing_path(root: str, landed_at, folder=None) -> Column:
    """``root/YYYY/MM/DD/HH/mmss.json`` from the UTC landing time; the
    zero-padded parts make paths sort by landing time.  With ``folder`` (a
    column, e.g. the region code) the path is ``root/<folder>/YYYY/...``,
    so responses of several regions landed at once do not collide."""
    parts = [F.lit(root.rstrip("/") + "/")]
    if folder is not None:
        parts += [_col(folder), F.lit("/")]
    return F.concat(
        *parts,
        F.date_format(_col(landed_at), "yyyy/MM/dd/HH/mmss"),
        F.lit(".json"),
    )


def cursor_doc(c) -> Column:
    """Cursor timestamp to the JSON document the ingest job stores, e.g.
    ``{"last_ingested_utc":"2025-03-31T22:00:00+00:00"}``; fractions of a
    second appear only when they are not zero."""
    c = _col(c)
    text = F.when(
        F.date_format(c, "SSSSSS") == F.lit("000000"),
        F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssxxx"),
    ).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"))
    return F.to_json(F.struct(text.alias("last_ingested_utc")))


def cursor_from_doc(c) -> Column:
    """Read the cursor timestamp back from its JSON document."""
    doc = F.from_json(_col(c), "last_ingested_utc string")
    return F.to_timestamp(doc["last_ingested_utc"])
