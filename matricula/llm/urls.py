"""Parts of URLs, and the links by which a page names another address for itself. All native."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# No domain name has more labels, so a longer host has no further domains above it.
_MAX_HOST_LABELS = 127
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Query parameters that only say where a visitor came from.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)=|^$"

_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)\s[^<>]*>"""
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)\s[^<>]*>"""
)
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def extract_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``. Empty for null and without ``://``."""
    return _extract_url_part(url, 2)


def domain_suffixes(host_name: Column) -> Column:
    """A host and every domain above it: ``c``, ``b.c`` and ``a.b.c``."""

    def last_labels(_: Column, place: Column) -> Column:
        return F.call_function("substring_index", host_name, F.lit("."), -place - 1)

    return F.transform(F.split(host_name, r"\.", _MAX_HOST_LABELS), last_labels)


def normalize_url(url: Column) -> Column:
    """One name for the spellings of a URL that servers conventionally redirect to each other.

    It leaves out the scheme, a leading ``www.``, a default port, a final slash or ``index.html``,
    tracking parameters and the fragment. A string without a host is only equal to itself.
    """
    site = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)$", "")
    page = F.regexp_replace(path(url), r"/(index\.html?)?$", "")
    query = F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    wanted = F.array_join(
        F.filter(query, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)),
        "&",
    )
    plain = F.concat_ws(
        "?", F.concat(F.lit("//"), site, page), F.nullif(wanted, F.lit(""))
    )
    return F.when(extract_host(url) != "", plain).otherwise(url)


def extract_redirect_targets(url: Column, html: Column) -> Column:
    """The absolute URLs that a page names as canonical or refreshes to, outside inert markup."""
    markup = F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    kinds = (
        (_CANONICAL_TAG_PATTERN, _CANONICAL_TARGET_PATTERN),
        (_REFRESH_TAG_PATTERN, _REFRESH_TARGET_PATTERN),
    )
    found = F.array(
        *(F.regexp_extract(F.regexp_extract(markup, t, 0), u, 1) for t, u in kinds)
    )
    targets = F.transform(
        F.array_remove(found, ""), lambda target: resolve_url(url, target)
    )
    usable = F.filter(targets, lambda target: extract_host(target) != "")
    return F.when(html.rlike("(?i)canonical|refresh"), usable).otherwise(F.array())


def resolve_url(base: Column, reference: Column) -> Column:
    """The absolute URL that a link means on the page at `base`."""
    reference = F.replace(reference, F.lit("&amp;"), F.lit("&"))
    origin = F.regexp_extract(base, r"^[^/?#]*://[^/?#]*", 0)
    folder = F.concat(F.regexp_replace(path(base), r"/[^/]*$", ""), F.lit("/"))
    local = F.when(reference.startswith("/"), reference).otherwise(
        F.concat(folder, reference)
    )
    route, rest = (
        F.regexp_extract(local, r"(?s)^/([^?#]*)(.*)", part) for part in (1, 2)
    )
    return (
        F.when(reference.rlike(_SCHEME_PATTERN), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.regexp_extract(base, _SCHEME_PATTERN, 0), reference),
        )
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), F.concat(origin, path(base), reference))
        .otherwise(F.concat(origin, _remove_dot_segments(route), rest))
    )


def _remove_dot_segments(route: Column) -> Column:
    def follow(so_far: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(so_far, r"/[^/]*$", ""))
            .when(segment == ".", so_far)
            .otherwise(F.concat(so_far, F.lit("/"), segment))
        )

    return F.aggregate(F.split(route, "/"), F.lit(""), follow)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
