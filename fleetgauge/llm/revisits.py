"""Resolve a crawl's "304 Not Modified" revisits into full responses, following HTTP cache semantics (RFC 9111)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    floor,
    get,
    left,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    unhex,
    unix_micros,
    unix_seconds,
    upper,
    when,
    xxhash64,
)

from fleetgauge.llm.frames import materialize, scratch

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update: they are hop-by-hop, or describe the stored payload's framing and encoding.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL = r"(?s)^(?:([^:/?#]+)://(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid)(?:=|$)"
# Percent-escapes of unreserved characters (letters, digits and `-._~`), which are safe to decode (RFC 3986).
_UNRESERVED_ESCAPE = "^(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"
_MICROS_PER_HOUR = 3_600_000_000
_CAPTURE_KEY = ["canonical_url", "captured_at"]


def _normalize_escapes(text: Column) -> Column:
    """Decode percent-escapes of unreserved characters and uppercase all other escapes."""

    def normalize_chunk(chunk: Column, index: Column) -> Column:
        hex_code = upper(left(chunk, lit(2)))
        escape = when(
            hex_code.rlike(_UNRESERVED_ESCAPE), unhex(hex_code).cast("string")
        ).otherwise(lpad(hex_code, 3, "%"))
        return when(index == 0, chunk).otherwise(concat(escape, substr(chunk, lit(3))))

    return array_join(
        transform(split(text, "%(?=[0-9A-Fa-f]{2})"), normalize_chunk), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments in an absolute or empty path, never traversing above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/([^/]*)")
    )
    return aggregate(segments, lit(""), apply_segment)


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL: lowercase the scheme and host, use `/` for an empty path and sort the query parameters.

    Credentials, default ports, tracking parameters and the fragment are removed, dot segments are resolved, and
    percent-escapes are normalized. Returns null for a URL without a host.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL, group_index) for group_index in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)),
        "^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    has_escapes = url.contains("%")
    path = when(
        has_escapes | url.contains("/."), _remove_dot_segments(_normalize_escapes(path))
    ).otherwise(path)
    query = when(has_escapes, _normalize_escapes(query)).otherwise(query)
    parameters = F.filter(
        split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER)
    )
    sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(origin, lit("/"), substr(path, lit(2)))
    return when(host != "", concat_ws("?", base_url, sorted_query))


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _normalize_http_date(value: Column) -> Column:
    """Convert a standard HTTP date to a string of epoch seconds, leaving unparseable values unchanged."""
    parsed = try_to_timestamp(
        substring_index(value, ", ", -1), lit("d MMM yyyy HH:mm:ss z")
    )
    return coalesce(unix_seconds(parsed).cast("string"), value)


def validators_match(stored: Column, update: Column) -> Column:
    """Return whether a 304's validators match the stored response, or null if they share no validator type.

    ETag takes precedence over Last-Modified. A strong ETag in the 304 only matches a strong one, while a weak ETag
    matches either kind.
    """
    old_etag, new_etag = (
        get(_get_header_values(headers, "etag"), 0) for headers in (stored, update)
    )
    old_date, new_date = (
        _normalize_http_date(get(_get_header_values(headers, "last-modified"), 0))
        for headers in (stored, update)
    )
    return coalesce(
        (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag)),
        new_date == old_date,
    )


def merge_headers(stored: Column, update: Column) -> Column:
    """Merge headers by name: drop the stored headers that the update replaces, then append the update's headers.

    The update cannot set `PROTECTED_HEADERS` or any header listed in its own `Connection` header.
    """
    hop_by_hop_names = split(
        lower(array_join(_get_header_values(update, "connection"), ",")), r"\s*,\s*"
    )
    protected_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    allowed_updates = F.filter(
        update, lambda header: ~array_contains(protected_names, lower(header["name"]))
    )
    replaced_names = transform(allowed_updates, lambda header: lower(header["name"]))
    return concat(
        F.filter(
            stored,
            lambda header: ~array_contains(replaced_names, lower(header["name"])),
        ),
        allowed_updates,
    )


def _find_latest_prior_response(records: DataFrame) -> DataFrame:
    """Return the key of the latest earlier full response for each revisit's URL and timestamp (an as-of join).

    To limit skew, no window partition holds all captures of a URL. Captures are aggregated to one row per timestamp
    and ordered within each hour. A second window, over one row per hour, forward-fills the latest response.
    """
    response_key = struct(
        col("captured_at").alias("original_at"),
        col("record_id").alias("original_id"),
        "version",
    )
    per_timestamp = (
        records.filter("is_full OR is_revisit")
        .dropna(subset=_CAPTURE_KEY)
        .groupBy(_CAPTURE_KEY)
        .agg(
            F.max(when(col("is_full"), response_key)).alias("full"),
            F.max("is_revisit").alias("is_revisit"),
        )
        .withColumn("hour", floor(unix_micros("captured_at") / _MICROS_PER_HOUR))
    )
    hour_key = ["canonical_url", "hour"]
    earlier_in_hour = (
        Window.partitionBy(hour_key)
        .orderBy("captured_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_hours = (
        Window.partitionBy("canonical_url")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_before_hour = per_timestamp.groupBy(hour_key).agg(
        F.max(F.max("full")).over(earlier_hours).alias("carried")
    )
    revisits = per_timestamp.withColumn(
        "recent", F.max("full").over(earlier_in_hour)
    ).filter("is_revisit")
    joined = revisits.join(latest_before_hour, hour_key).withColumn(
        "original", coalesce("recent", "carried")
    )
    return joined.select(*_CAPTURE_KEY, "original.*")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the `records` from `parse_warc`, matched to its original response.

    The original (`original_id`, `original_at`) is the latest strictly earlier response for the same canonical URL
    that has status 200 and is neither truncated nor corrupt. Ties are broken by the greatest record id. The
    `outcome` is one of:

    - `resolved`: the validators match. `headers` holds the merged headers, and `payload` comes from the original.
    - `validator_mismatch`: the server confirmed a version other than the latest one in the archive.
    - `unvalidated`: the two share no validator type, so they cannot be confirmed as the same version.
    - `no_original`: no original exists, or the revisit has no usable URL or date.

    `headers` and `payload` are null unless the revisit is resolved. Duplicate revisits each get a row, while
    duplicate responses count once. Payloads of any size, including empty ones, are returned unchanged. Other
    columns of `records` are ignored, and empty input gives empty output.
    """
    warc_type = col("warc_type")
    status = col("status")
    is_not_modified = col("profile").endswith(NOT_MODIFIED_PROFILE) | (status == 304)
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & ~col("truncated").eqNullSafe(True)
        & col("error").isNull()
    )
    flagged = records.select(
        "record_id",
        "url",
        canonical_url(col("url")).alias("canonical_url"),
        "captured_at",
        "headers",
        "payload",
        xxhash64("record_id", "headers", "payload").alias("version"),
        is_full.alias("is_full"),
        (warc_type.isin("revisit", "response") & is_not_modified).alias("is_revisit"),
    )
    join_key = ["canonical_url", "original_at", "version"]
    with scratch(records.sparkSession) as stage:
        captures = stage(flagged.filter("is_full OR is_revisit"))
        latest_prior = stage(_find_latest_prior_response(captures))
        revisits = captures.filter("is_revisit").select(
            "record_id", "url", *_CAPTURE_KEY, col("headers").alias("update")
        )
        keyed_revisits = materialize(revisits.join(latest_prior, _CAPTURE_KEY, "left"))
        responses = captures.filter("is_full").withColumnRenamed(
            "captured_at", "original_at"
        )
        referenced = responses.select(*join_key, "headers", "payload").join(
            latest_prior.select(join_key).distinct(), join_key
        )
        originals = materialize(referenced.dropDuplicates(join_key))

    stored, update = col("headers"), col("update")
    outcome_by_match = create_map(
        lit(True), lit("resolved"), lit(False), lit("validator_mismatch")
    )
    validation_outcome = coalesce(
        outcome_by_match[validators_match(stored, update)], lit("unvalidated")
    )
    outcome = when(col("original_at").isNull(), "no_original").otherwise(
        validation_outcome
    )
    classified = keyed_revisits.join(originals, join_key, "left").withColumn(
        "outcome", outcome
    )
    is_resolved = col("outcome") == "resolved"
    return classified.select(
        "record_id",
        "url",
        *_CAPTURE_KEY,
        "outcome",
        "original_id",
        "original_at",
        when(is_resolved, merge_headers(stored, update)).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )
