"""String parsing and validation for paths, delimited lines, URLs and IMEIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"

_QUOTED_FIELD = r'(?<![^|])"[^"]*"(?![^|])'
_TERMINATED_FIELD = r'("[^"]*"|[^|]*)\|'


def is_input_file(path_col: str) -> Column:
    """Check whether a relative path would be loaded by the default pattern ``*/*.add``.

    Spark ignores files whose names start with ``.`` or ``_``.
    """
    return F.col(path_col).rlike(r"\A[^/]+/[^/._][^/]*\.add\z")


def is_record(line_col: str) -> Column:
    """Check whether a line contains any character other than ASCII whitespace."""
    return F.col(line_col).rlike(r"\S")


def split_fields(line_col: str, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields of a line into an array that may be shorter or longer.

    Double-quoted fields are unquoted and may contain the separator. Empty fields become null.
    """
    line = F.col(line_col)
    quote_aware_fields = F.transform(
        F.regexp_extract_all(
            F.concat(line, F.lit(SEPARATOR)), F.lit(_TERMINATED_FIELD)
        ),
        lambda field: F.regexp_replace(field, r'\A"([^"]*)"\z', "$1"),
    )
    fields = F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, r"\|", num_fields + 1)
    )
    return F.transform(fields, lambda field: F.when(F.octet_length(field) > 0, field))


def join_fields(fields_col: str) -> Column:
    """Join an array of fields into a delimited line. Inverse of ``split_fields``.

    Fields must not contain double quotes or line breaks.
    """

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(F.lit('"'), field, F.lit('"'))
        return F.when(field.contains(SEPARATOR), quoted).otherwise(field)

    return F.array_join(
        F.transform(fields_col, quote_if_needed), SEPARATOR, null_replacement=""
    )


def count_fields(line_col: str) -> Column:
    """Count the fields in a line, ignoring separators inside quoted fields."""
    line = F.col(line_col)
    stripped = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(stripped)
        - F.octet_length(F.replace(stripped, F.lit(SEPARATOR)))
        + 1
    )


def extract_url_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL (scheme optional), or null if there is no host."""
    host = F.regexp_extract(url_col, r"\A(?:[A-Za-z]+://)?([^/:?#]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def is_valid_imei(imei_col: str) -> Column:
    """Check that an IMEI has exactly 15 digits and is not all zeros."""
    return F.col(imei_col).rlike(r"\A(?!0{15})[0-9]{15}\z")
