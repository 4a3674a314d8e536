"""Resolve a crawl's "304 Not Modified" revisit records to their original responses.

A revisit record has no payload. An as-of join matches it to the latest earlier full response for the same
canonical URL, as an HTTP cache would (RFC 9111, section 4.3.4). The as-of join sorts only metadata and splits
hot URLs into slices. Payloads are shuffled only for the final join, which salts frequently revisited responses;
a Bloom filter drops responses with no revisits before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.joins import bloom_filter_by_keys
from wattwarden.llm.tasks import digest
from wattwarden.llm.urls import canonicalize_url
from wattwarden.llm.warc import header_values
from wattwarden.operators.ordered import oldest_first, with_window_measures, previous
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

# Headers that a 304 response may update. Excludes connection-specific headers and those describing the payload bytes.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

RESOLVED = "resolved"


def resolve_revisits(
    records: DataFrame,
    *,
    updatable: Collection[str] = UPDATABLE_HEADERS,
    require_validator: bool = True,
) -> DataFrame:
    """Return one row per revisit in ``records``, which must have the schema of `warc.parse_records`.

    The output has ``record_id, target_uri, warc_date, outcome``, the ``original_id`` and ``original_date`` of
    the matched response and, only if resolved, its ``status``, the merged ``headers`` and its ``payload``.
    Headers come from the response, with the ``updatable`` ones overridden by the revisit. The outcome is one of:

    * ``other_profile``: the revisit does not use the server-not-modified profile.
    * ``no_url_or_date``: the URL or date is null or malformed.
    * ``no_earlier_response``: there is no strictly earlier complete response with status 200.
    * ``validator_mismatch``: both records have an ETag (weak comparison), a Last-Modified or a payload digest with
      the same algorithm, and the values differ; or the revisit refers to a different original record.
    * ``unverified``: no validator can be compared, and ``require_validator`` is set.
    * ``resolved``.

    Timestamp ties between responses are broken by the greatest id. Duplicate responses are deduplicated, while
    duplicate revisits are preserved. Empty input produces empty output, and extra columns are ignored.
    """
    record_key = digest(
        F.to_json(F.struct("record_id", "target_uri", F.unix_micros("warc_date")))
    ).alias("identity")
    is_revisit = F.col("warc_type") == "revisit"
    is_full = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.col("is_complete")
    )
    not_modified = F.coalesce(
        F.col("profile").contains("/server-not-modified"),
        F.col("status") == 304,
        F.lit(False),
    )
    metadata_df = materialize(
        records.select(
            *(
                "record_id",
                "target_uri",
                "warc_date",
                "refers_to",
                "payload_digest",
                "headers",
                record_key,
            ),
            canonicalize_url(F.col("target_uri")).alias("url"),
            is_revisit.alias("is_revisit"),
            is_full.alias("is_full"),
            not_modified.alias("not_modified"),
        )
    ).where("is_revisit OR is_full")

    has_url_and_date = F.isnotnull("url") & F.isnotnull("warc_date")
    response = F.struct(
        "identity", "record_id", "warc_date", "payload_digest", "headers"
    )
    order_by = [
        oldest_first("warc_date"),
        F.col("is_full").cast("int"),
        F.col("record_id"),
        F.xxhash64("identity"),
    ]
    latest_response = previous(F.when(F.col("is_full") & has_url_and_date, response))
    revisits_df = with_window_measures(
        metadata_df, ["url"], order_by, {"original": latest_response}
    ).where("is_revisit")

    validator_matches = F.array_compact(_compare_validators())
    outcome = (
        F.when(~F.col("not_modified"), "other_profile")
        .when(~has_url_and_date, "no_url_or_date")
        .when(F.isnull("original"), "no_earlier_response")
        .when(F.array_contains(validator_matches, False), "validator_mismatch")
        .when((F.size(validator_matches) == 0) & F.lit(require_validator), "unverified")
        .otherwise(RESOLVED)
    )
    is_resolved = F.col("outcome") == RESOLVED
    outcomes_df = materialize(
        revisits_df.withColumn("outcome", outcome).select(
            *("record_id", "target_uri", "warc_date", "outcome", "original.identity"),
            F.col("original.record_id").alias("original_id"),
            F.col("original.warc_date").alias("original_date"),
            F.when(is_resolved, 200).alias("status"),
            F.when(is_resolved, _merge_headers(updatable)).alias("headers"),
        )
    )
    keys_df = outcomes_df.where(is_resolved).select("identity").toDF("key")
    originals_df = bloom_filter_by_keys(
        records.where(is_full).select(record_key, "payload").toDF("key", "payload"),
        keys_df,
    )
    payloads_df = originals_df.groupBy(F.col("key").alias("identity")).agg(
        F.max("payload").alias("payload")
    )
    resolved_df = salted_lookup_join(
        outcomes_df.where(is_resolved), payloads_df, "identity", spread_by="record_id"
    )
    return resolved_df.unionByName(
        outcomes_df.where(~is_resolved), allowMissingColumns=True
    ).drop("identity")


def _first_header_value(headers_col: str, name: str) -> Column:
    return F.get(header_values(headers_col, name), 0)


def _compare_validators() -> Column:
    """Return whether each validator matches between the revisit and the original, or null if either lacks it."""
    etags = [
        F.regexp_replace(_first_header_value(col, "etag"), "^W/", "")
        for col in ("headers", "original.headers")
    ]
    digests = [F.lower(col) for col in ("payload_digest", "original.payload_digest")]
    same_algorithm = F.substring_index(digests[0], ":", 1) == F.substring_index(
        digests[1], ":", 1
    )
    return F.array(
        etags[0] == etags[1],
        _first_header_value("headers", "last-modified")
        == _first_header_value("original.headers", "last-modified"),
        F.when(same_algorithm, digests[0] == digests[1]),
        F.col("refers_to") == F.col("original.record_id"),
    )


def _merge_headers(updatable: Collection[str]) -> Column:
    allowed_names = sorted(name.lower() for name in updatable)
    updates = F.filter(
        F.coalesce("headers", F.array()),
        lambda header: F.lower(header["name"]).isin(allowed_names),
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    original = F.coalesce("original.headers", F.array())
    return F.concat(
        F.filter(
            original,
            lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
        ),
        updates,
    )
