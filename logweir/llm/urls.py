"""URL normalization: map equivalent URLs to one canonical form (RFC 3986, section 6)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.llm.columns import let

_URL_COMPONENTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?]*@)?([^/?]+)([^?]*)\??(.*)"
_DEFAULT_PORT = r"^(http://.*):0*80\z|^(https://.*):0*443\z"

# Percent-encoded letters, digits and the characters -._~
_UNRESERVED = r"^(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)\z"

# Query parameters used only to track traffic sources.
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z_]+|gclid|fbclid|msclkid)(?:=|\z)"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it does not match ``scheme://host``.

    Scheme and host are lower-cased, unreserved characters decoded, dot segments resolved, and query parameters
    sorted by name. Angle brackets, user info, default ports, tracking parameters and the fragment are dropped.
    """

    def normalize_components(decoded_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(decoded_url, _URL_COMPONENTS, group)
            for group in (1, 2, 3, 4)
        )
        origin = F.rtrim(
            F.regexp_replace(F.lower(F.concat(scheme, host)), _DEFAULT_PORT, "$1$2"),
            F.lit(".:"),
        )
        return let(
            origin,
            lambda prefix: F.when(
                prefix != "",
                F.concat(prefix, _path(path), let(query, _normalize_query)),
            ),
        )

    without_fragment = F.btrim(F.substring_index(url, "#", 1), F.lit(" \t\r\n<>"))
    return let(let(without_fragment, _normalize_percent_encoding), normalize_components)


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        hex_digits = F.upper(F.substring(chunk, 2, 2))
        decoded = F.when(
            hex_digits.rlike(_UNRESERVED), F.unhex(hex_digits).cast("string")
        )
        normalized = F.concat(
            decoded.otherwise(F.concat(F.lit("%"), hex_digits)),
            F.substr(chunk, F.lit(4)),
        )
        return F.when(chunk.rlike("^%[0-9A-Fa-f]{2}"), normalized).otherwise(chunk)

    return F.when(
        url.contains("%"),
        F.array_join(F.transform(F.split(url, "(?=%)"), normalize_escape), ""),
    ).otherwise(url)


def _path(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    def remove_dot_segments(raw_path: Column) -> Column:
        segments = F.split(F.regexp_replace(raw_path, r"/\.\.?\z", "$0/"), "/")
        resolved_path = F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        )
        return (
            F.when(raw_path == "", "/")
            .when(raw_path.contains("/."), resolved_path)
            .otherwise(raw_path)
        )

    return let(path, remove_dot_segments)


def _normalize_query(query: Column) -> Column:
    """Drop empty and tracking parameters and sort by name. Same-name parameters keep their order, which may matter."""
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    keyed_params = F.transform(
        params,
        lambda param, index: F.struct(
            F.substring_index(param, "=", 1), index, param.alias("text")
        ),
    )
    sorted_query = F.regexp_replace(
        F.array_join(F.sort_array(keyed_params)["text"], "&"), "(?s)^(?=.)", "?"
    )
    return F.when(query == "", "").otherwise(sorted_query)
