"""URL expressions: seed-line cleaning, hosts and the legacy host buckets.

URL identity is the exact string everywhere: nothing here rewrites a URL
except ``clean_line``, which only trims edge characters from seed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters up to U+0020 (space, TAB, CR, other controls).
EDGE_CHARS = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Any character up to U+0020 anywhere in the string.
ANY_CONTROL_OR_SPACE = r"[\x00-\x20]"
# http or https scheme, any case, followed by '//'.
WEB_SCHEME = r"^(?i:https?)://"
# Host of a web URL: after the scheme and any user info ending in '@'
# (before the first '/', '?' or '#'), up to '/', '?', '#' or ':'; a bracketed
# IPv6 literal is kept whole.
HOST = r"^(?i:https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
# A URI scheme: a letter, then letters, digits, '+', '-' or '.', then ':'.
SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line) -> Column:
    """Trim characters up to U+0020 from both ends; inner text is untouched."""
    return F.regexp_replace(_col(line), EDGE_CHARS, "")


def url_host(url) -> Column:
    """Lower-cased host of an http(s) URL; null for any other string.

    The host may be '' (``http:///x``); callers that need a usable host test
    for that.  Scheme case, port, user info, path, query and fragment do not
    change the result.
    """
    u = _col(url)
    return F.when(u.rlike(WEB_SCHEME), F.lower(F.regexp_extract(u, HOST, 1)))


def legacy_host(url) -> Column:
    """The host as the legacy partitioners computed it.

    Every occurrence of the exact text 'http://' is removed, then the text
    before the first '/' is kept, so every https URL maps to 'https:'.
    """
    return F.substring_index(F.replace(_col(url), F.lit("http://"), F.lit("")), "/", 1)


def java_string_hash(s) -> Column:
    """The 31-multiplier string hash over UTF-16 code units, as a BIGINT.

    h starts at 0 and becomes (31*h + unit) mod 2^32 for each unit in order.
    The units are read as four-hex-digit groups of the UTF-16BE encoding.
    """
    hx = F.hex(F.encode(_col(s), "UTF-16BE"))
    n_units = F.length(hx) / 4
    units = F.transform(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        lambda i: F.conv(F.substr(hx, i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
    )
    folded = F.aggregate(units, F.lit(0).cast("long"),
                         lambda h, c: (h * 31 + c) % F.lit(4294967296))
    return F.when(hx == "", F.lit(0).cast("long")).otherwise(folded)


def legacy_bucket(url, buckets: int = 3) -> Column:
    """Bucket of a URL under the legacy host partitioners: hash of
    ``legacy_host`` with the sign bit cleared, modulo ``buckets``."""
    h = java_string_hash(legacy_host(url))
    return (h.bitwiseAND(F.lit(0x7FFFFFFF)) % buckets).cast("int")


def is_web_url(url) -> Column:
    """True for an http(s) URL with a non-empty host and no character up to
    U+0020 anywhere in it."""
    u = _col(url)
    h = url_host(u)
    return F.coalesce(h.isNotNull() & (h != "") & ~u.rlike(ANY_CONTROL_OR_SPACE), F.lit(False))


def link_scheme(link) -> Column:
    """Scheme of a link string as written ('' when it has none)."""
    return F.regexp_extract(_col(link), SCHEME, 1)
