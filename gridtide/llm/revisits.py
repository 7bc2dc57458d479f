"""Resolve a crawl's "not modified" revisit records, which have headers but no body, to full responses."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.labels import first_label
from gridtide.operators.skew import join_salted, partition_by_range
from gridtide.sinks.scratch import materialize

# Headers that a 304 response may update (RFC 9110, 15.4.5). Headers that describe the stored body never change.
RENEWABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Tracking query parameters, which don't affect page content.
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL. Values that are not absolute URLs are only trimmed.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts the query parameters. Removes
    credentials, default ports, tracking parameters and the fragment.
    """
    trimmed = F.btrim(url, F.lit(" <>"))
    url_pattern = r"^([A-Za-z][\w+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
    scheme, host, path, query = (
        F.regexp_extract(trimmed, url_pattern, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), "^(http:.*):80$|^(https:.*):443$", "$1$2"
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    clean_query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    base = F.concat(origin, F.regexp_replace(path, "^$", "/"))
    return F.when(scheme == "", F.nullif(trimmed, F.lit(""))).when(
        url.isNotNull(), F.concat_ws("?", base, clean_query)
    )


def _get_header(headers_col: str, name: str) -> Column:
    return F.get(
        F.filter(headers_col, lambda header: F.lower(header["name"]) == name), 0
    )["value"]


def _validators_match() -> Column:
    """Return whether a revisit validates the stored response (RFC 9111, 4.3.4), or null if they share no validator.

    ETags take precedence over dates. A weak ETag also matches its strong form, but a strong ETag only matches itself.
    """
    etag = _get_header("headers", "etag")
    stored_etag = _get_header("source_headers", "etag")
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    date_matches = _get_header("headers", "last-modified") == _get_header(
        "source_headers", "last-modified"
    )
    return F.coalesce(
        etag_matches, date_matches, F.col("refers_to") == F.col("source_record_id")
    )


def _merged_headers(renewable_headers: Collection[str]) -> Column:
    """Return the stored headers, replacing each renewable header present in the revisit with all of its new values."""
    allowed_names = [name.lower() for name in renewable_headers]
    updates = F.filter(
        F.coalesce("headers", F.array()),
        lambda header: F.lower(header["name"]).isin(allowed_names),
    )
    revisit_names = F.coalesce(
        F.transform("headers", lambda header: F.lower(header["name"])), F.array()
    )

    def is_retained(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~F.coalesce(
            name.isin(allowed_names) & F.array_contains(revisit_names, name),
            F.lit(False),
        )

    return F.concat(
        F.filter(F.coalesce("source_headers", F.array()), is_retained), updates
    )


def _with_latest_response(timeline_df: DataFrame) -> DataFrame:
    """Return each revisit with the ``source_key`` of the latest earlier response for its URL (an as-of join).

    Records are evenly range-partitioned by URL and time, so a frequently fetched URL spans many tasks. A response is
    only carried forward for a URL that crosses a range boundary, so there is at most one carry-over per range.
    """
    order_cols = ("warc_date", "is_response", "record_id", "key")
    partitioned_df = partition_by_range(materialize(timeline_df), "url", *order_cols)
    response = F.when(F.col("is_response"), F.struct(*order_cols))
    preceding_ranges = (
        Window.partitionBy("url")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_by_range_df = partitioned_df.groupBy("url", "range").agg(
        F.max(response).alias("latest")
    )
    carry_df = latest_by_range_df.select(
        "url", "range", F.max("latest").over(preceding_ranges)["key"].alias("carry")
    )
    running_window = (
        Window.partitionBy("url", "range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(
            F.broadcast(carry_df.dropna(subset="carry")), ["url", "range"], "left"
        )
        .withColumn(
            "source_key",
            F.coalesce(
                F.last(response["key"], ignorenulls=True).over(running_window), "carry"
            ),
        )
        .filter(~F.col("is_response"))
        .drop("is_response", "range", "carry")
    )


def resolve_revisits(
    records: DataFrame, renewable_headers: Collection[str] = RENEWABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``parse_warc`` output schema.

    Each revisit is matched to the latest strictly earlier, complete 200 response for its canonical ``url``. Ties go
    to the greatest record id. The output has ``record_id``, ``url``, ``warc_date``, the matched response's
    ``source_record_id`` and ``source_date``, and an ``outcome``:

    - ``resolved``: the validators match. Only these rows have the merged ``headers`` and the full ``payload``.
    - ``validator_mismatch``: the revisit validates a different version. There is no fallback to older responses.
    - ``no_validator``: there is no ETag, modification date or record reference to compare.
    - ``no_earlier_response``: includes revisits missing a URL or date. Responses missing either are never matched.

    Duplicate revisits each produce a row, while responses are deduplicated. Payloads are excluded from the as-of join
    and shuffled only once.
    """
    not_modified = F.col("profile").endswith("/server-not-modified") | (
        F.col("status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & not_modified
    is_complete = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.isnull("truncated")
    )
    is_response = F.coalesce(
        is_complete & F.isnotnull("payload") & F.isnotnull("warc_date"), F.lit(False)
    )
    key_json = F.to_json(
        F.struct(
            "record_id", "target_uri", "warc_date", F.xxhash64("headers", "payload")
        )
    )
    record_key = F.unhex(F.md5(key_json))
    timeline_df = records.filter(is_revisit | is_response).select(
        canonical_url(F.col("target_uri")).alias("url"),
        "warc_date",
        "record_id",
        "refers_to",
        record_key.alias("key"),
        is_response.alias("is_response"),
        F.when(is_revisit, F.col("headers")).alias("headers"),
    )
    revisits_df = materialize(
        _with_latest_response(
            timeline_df.filter(~F.col("is_response") | F.isnotnull("url"))
        )
    )
    responses_df = records.filter(is_response).select(
        record_key.alias("source_key"),
        F.col("record_id").alias("source_record_id"),
        F.col("warc_date").alias("source_date"),
        F.col("headers").alias("source_headers"),
        "payload",
    )
    # To avoid null-key skew, unmatched revisits use their own key as the join key. It never matches a response.
    revisits_df = revisits_df.withColumn("source_key", F.coalesce("source_key", "key"))
    joined_df = join_salted(
        revisits_df,
        responses_df,
        "source_key",
        spread_by="key",
        how="left",
        one_per_key=True,
    )
    outcome_conditions = {
        "no_earlier_response": F.isnull("source_date"),
        "no_validator": F.isnull("agree"),
        "resolved": F.col("agree"),
    }
    return joined_df.withColumn("agree", _validators_match()).select(
        "record_id",
        "url",
        "warc_date",
        first_label(outcome_conditions, "validator_mismatch").alias("outcome"),
        "source_record_id",
        "source_date",
        F.when(F.col("agree"), _merged_headers(renewable_headers)).alias("headers"),
        F.when(F.col("agree"), F.col("payload")).alias("payload"),
    )
