"""Page and referer classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import strip

# A profile page starts with /id and a digit; the match is a prefix match,
# so '/id7/photos' is a visit of profile 'id7/photos'.
PROFILE_PREFIX = r"^/id[0-9]"
# A like URL starts with /id, digits, then ?like=1 (prefix match again:
# '/id5?like=10' and '/id5?like=1&src=feed' are like URLs).
LIKE_PREFIX = r"^/id[0-9]+\?like=1"
SIGNUP_PAGE = "/signup"


def is_profile_visit(page: Column) -> Column:
    return page.rlike(PROFILE_PREFIX)


def is_like(page: Column) -> Column:
    return page.rlike(LIKE_PREFIX)


def profile_id(page: Column) -> Column:
    """Page minus its first character, cut before the first '?', stripped."""
    return strip(F.substring_index(F.substring(page, 2, 1 << 30), "?", 1))


def referer_host(referer: Column) -> Column:
    """Lower-cased host of a URL referer; '-' stays '-'; anything else is '(none)'.

    The host is the text after the first '://' up to the first '/', '?', '#'
    or ':' after it.
    """
    host = F.regexp_extract(referer, r"(?s)^.*?://([^/?#:]*)", 1)
    return (
        F.when(referer == "-", F.lit("-"))
        .when(F.locate("://", referer) > 0, F.lower(host))
        .otherwise(F.lit("(none)"))
    )
