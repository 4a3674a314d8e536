"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that only track where a visitor came from.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (from the first ``://`` to ``/``, ``?`` or ``#``), or an empty string if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or an empty string if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    The scheme and host are lowercased, an empty path becomes ``/`` and query parameters are sorted. The scheme's
    default port, tracking parameters and the fragment are removed.
    """
    origin = F.lower(
        F.regexp_extract(url, r"^\s*([A-Za-z][A-Za-z0-9+.-]*+://[^/?#]+)", 1)
    )
    origin = F.regexp_replace(origin, r"^(?:(http://.*):80|(https://.*):443)$", "$1$2")
    path = F.regexp_replace(extract_path(url), r"^\z", "/")
    params = F.split(F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(filtered_params), "&"), r"(?s)^(?=.)", "?"
    )
    return F.concat(F.nullif(origin, F.lit("")), path, query)
