"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL scheme such as http:// or HTTPS://, anchored at the start.
SCHEME_PREFIX = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


def trim_blanks(url: Column) -> Column:
    """The url without leading and trailing spaces and tabs."""
    return F.regexp_replace(url, r"^[ \t]+|[ \t]+\z", "")


def url_host(url: Column) -> Column:
    """Lower-cased host: text after an optional scheme up to '/', '?', '#' or ':'."""
    rest = F.regexp_replace(trim_blanks(url), SCHEME_PREFIX, "")
    return F.lower(F.regexp_extract(rest, r"^([^/?#:]*)", 1))
