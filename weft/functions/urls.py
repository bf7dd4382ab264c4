"""URL canonicalization and link resolution as Spark SQL expressions.

Canonical form: trimmed; scheme http or https; host of ASCII letters, digits, dots
and hyphens, lower-cased; default port dropped; ``%2E`` decoded to ``.``; empty path
becomes ``/``; fragment dropped; tracking query parameters dropped. Anything that
does not parse this way has no canonical form (null). Canonicalizing a canonical
URL returns it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weft.functions.text import once, strip_space

URL_SHAPE = r"(?s)^(?i:https?)://[A-Za-z0-9.-]+(?::[0-9]+)?(?:[/?#].*)?$"
# Query parameters that only track visits: names starting with this prefix or equal to these names.
TRACKING_PREFIX = "utm_"
TRACKING_NAMES = ["fbclid", "sessionid"]
# Scheme and host before the port that the scheme implies.
DEFAULT_PORT = r"^(http://[^:]*(?=:80$)|https://[^:]*(?=:443$)):[0-9]+$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rstrip(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+$", "")


def _is_tracking(param: Column) -> Column:
    name = F.lower(_rstrip(F.substring_index(param, "=", 1)))
    return name.startswith(TRACKING_PREFIX) | name.isin(*TRACKING_NAMES)


def canonical_url(url: str | Column) -> Column:
    """Canonical form of ``url``, or null when it is not an http(s) URL of the accepted shape."""
    def form(u: Column) -> Column:
        scheme = F.lower(F.regexp_extract(u, r"^([A-Za-z]+)://", 1))
        host = F.lower(F.regexp_extract(u, r"^[A-Za-z]+://([A-Za-z0-9.-]+)", 1))
        port = F.regexp_extract(u, r"^[A-Za-z]+://[A-Za-z0-9.-]+:([0-9]+)", 1)
        site = F.concat(scheme, F.lit("://"), host, F.when(port == "", "").otherwise(F.concat(F.lit(":"), port)))
        rest = F.regexp_replace(F.regexp_extract(u, r"(?s)^[A-Za-z]+://[A-Za-z0-9.-]+(?::[0-9]+)?(.*)$", 1), "%2[Ee]", ".")
        return F.concat(F.regexp_replace(site, DEFAULT_PORT, "$1"), once(F.regexp_extract(rest, r"(?s)^([^#]*)", 1), place))

    def place(no_fragment: Column) -> Column:
        query = F.regexp_extract(no_fragment, r"(?s)^[^?]*\?(.*)$", 1)
        # Blanks that a dropped fragment or parameter leaves at the end go too, as at the end of a whole URL.
        kept = _rstrip(F.array_join(F.filter(F.split(query, "&", -1), lambda p: ~_is_tracking(p)), "&"))
        return once(F.regexp_extract(no_fragment, r"(?s)^([^?]*)", 1), lambda path: once(kept, lambda k: F.concat(
            F.when(path == "", "/").when(k == "", _rstrip(path)).otherwise(path), F.when(k == "", "").otherwise(F.concat(F.lit("?"), k)))))

    return once(strip_space(_c(url)), lambda u: F.when(u.rlike(URL_SHAPE), form(u)))


def url_host(canonical: str | Column) -> Column:
    """Host of a canonical URL (null when the URL is null)."""
    c = _c(canonical)
    return F.when(c.isNotNull(), F.regexp_extract(c, r"^[a-z]+://([^/:?#]+)", 1))


def url_path(canonical: str | Column) -> Column:
    """Path of a canonical URL, always starting with ``/``."""
    return F.regexp_extract(_c(canonical), r"^[a-z]+://[^/?#]+([^?#]*)", 1)


def resolve_link(href: str | Column, base: str | Column) -> Column:
    """Absolute form of ``href`` found on the page at canonical URL ``base``.

    Absolute URLs stay as they are, ``/x`` joins the base's scheme and host, and other
    relative references join the directory of the base's path. ``javascript:``,
    ``mailto:``, fragment-only and empty references give null.
    """
    b = _c(base)
    origin = F.regexp_extract(b, r"^([a-z]+://[^/?#]+)", 1)
    directory = F.regexp_extract(url_path(b), r"^(.*/)", 1)
    return once(strip_space(_c(href)), lambda h: (
        F.when(h.isNull() | (h == "") | h.rlike(r"^(?:#|(?i:javascript|mailto):)"), F.lit(None).cast("string"))
        .when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), h)
        .when(h.startswith("/"), F.concat(origin, h))
        .otherwise(F.concat(origin, directory, h))))
