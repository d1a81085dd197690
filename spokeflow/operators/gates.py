"""Data quality gates. A poll passes or fails as a whole, and every failure includes a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from spokeflow.operators.claims import outrun
from spokeflow.schemas import POLL_LOG
from spokeflow.sources import feeds
from spokeflow.storage.scratch import stage

# Upper bound on available bicycles plus free docks at any real station.
MAX_PLAUSIBLE_DOCKS = 500

CODE_TAKEN = "code taken"


def validate_status(parsed: DataFrame) -> DataFrame:
    """Validate each poll's status document. The first invalid entry determines the failure reason.

    Polls are deduplicated after validation, so only the results are shuffled, not the documents.
    """
    results = parsed.select(
        "poll_id",
        _entry_count("status").alias("entries"),
        _status_error().alias("reason"),
    )
    return _to_validation_result(results.distinct())


def validate_information(parsed: DataFrame, code_owners: DataFrame) -> DataFrame:
    """Validate each poll's station information, which must not claim another station's short code.

    A code is taken if ``code_owners``, the same document or any earlier passing poll assigns it to another station.
    """
    prechecked = stage(precheck_information(parsed, code_owners))
    claims = prechecked.filter(isnull("reason")).select("poll_id", inline("new_claims"))
    rejected = outrun(claims.toDF("request", "thing", "holder")).toDF("poll_id")
    results = prechecked.join(
        rejected.withColumn("outrun", lit(CODE_TAKEN)), "poll_id", "left"
    )
    return _to_validation_result(
        results.withColumn("reason", coalesce("reason", "outrun"))
    )


def precheck_information(parsed: DataFrame, code_owners: DataFrame) -> DataFrame:
    """Validate each poll independently, returning its failure ``reason`` and its ``new_claims`` on unassigned codes."""
    results = parsed.select(
        "poll_id",
        _entry_count("information").alias("entries"),
        _information_error().alias("fault"),
        _claims().alias("claims"),
    )
    owners = code_owners.select("short_name", col("station_id").alias("owner_id"))
    has_conflict = bool_or(col("station_id") != col("owner_id"))
    new_claim = when(
        isnotnull("short_name") & isnull("owner_id"), struct("short_name", "station_id")
    )
    return (
        results.select("poll_id", "entries", "fault", inline_outer("claims"))
        .join(owners, "short_name", "left")
        .groupBy("poll_id", "entries", "fault")
        .agg(
            coalesce("fault", when(has_conflict, CODE_TAKEN)).alias("reason"),
            collect_set(new_claim).alias("new_claims"),
        )
    )


def find_information_errors(parsed: DataFrame, code_owners: DataFrame) -> DataFrame:
    """Return the polls that fail :func:`validate_information`, with the failure reason as ``fault``."""
    failed = validate_information(parsed, code_owners).filter(~col("passed"))
    return failed.select("poll_id", col("reason").alias("fault"))


def validate_polls(
    parsed: DataFrame, information_errors: DataFrame, stations: DataFrame
) -> DataFrame:
    """Determine whether each distinct poll's information can be written and whether its status is accepted.

    ``information_errors`` is the output of :func:`find_information_errors`. A status is accepted if both documents pass
    and every station it reports is already stored or listed in this or an earlier valid information document.
    """
    status_results = parsed.select(
        "poll_id",
        "feed_name",
        "polled_at",
        _entry_count("status").alias("offered"),
        _status_error().alias("status_fault"),
    )
    unknown_station_errors = _find_polls_with_unknown_stations(
        parsed, information_errors, stations
    )
    results = status_results.join(information_errors, "poll_id", "left").join(
        unknown_station_errors, "poll_id", "left"
    )
    reason = coalesce(
        concat(lit("information: "), "fault"),
        concat(lit("status: "), coalesce("status_fault", "stranger")),
    )
    result_columns = {
        "information_passed": isnull("fault"),
        "accepted": reason.isNull(),
        "reason": reason,
    }
    return results.withColumns(result_columns).select(*POLL_LOG.columns)


def _to_validation_result(results: DataFrame) -> DataFrame:
    return results.select(
        "poll_id", "entries", col("reason").isNull().alias("passed"), "reason"
    )


def _entry_count(array_column: str) -> Column:
    return coalesce(array_size(array_column), lit(0)).cast("long")


def _list_error(array_column: str) -> Column:
    return when(col(array_column).isNull(), "unreadable").when(
        size(array_column) == 0, "zero rows"
    )


def _status_error() -> Column:
    return _list_error("status").otherwise(
        get(array_compact(transform("status", _report_error)), 0)
    )


def _report_error(entry: Column) -> Column:
    bikes = feeds.get_count_or_zero(entry, "num_bikes_available")
    docks = feeds.get_count_or_zero(entry, "num_docks_available")
    return (
        when(coalesce(entry["station_id"], lit("")) == "", "empty id")
        .when((bikes < 0) | (docks < 0), "negative")
        .when(bikes.cast("long") + docks > MAX_PLAUSIBLE_DOCKS, "implausibly large")
    )


def _claims() -> Column:
    """Return the information entries that have a short code."""
    return F.filter("information", lambda entry: entry["short_name"].isNotNull())


def _serialize_claim(claim: Column) -> Column:
    """Serialize a claim to an unambiguous string, because Spark deduplicates strings by hash but compares structs pairwise."""
    return concat_ws(
        ":", length(claim["short_name"]), claim["short_name"], claim["station_id"]
    )


def _information_error() -> Column:
    """Return the first document-level error, or null. More distinct claims than codes means that stations share a code."""
    claims = transform(_claims(), _serialize_claim)
    codes = array_compact(col("information.short_name"))
    return (
        _list_error("information")
        .when(feeds.lacks_required_field("information"), "missing field")
        .when(size(array_distinct(claims)) > size(array_distinct(codes)), CODE_TAKEN)
    )


def _find_polls_with_unknown_stations(
    parsed: DataFrame, information_errors: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the polls whose status reports a station before it is known. Stored stations are filtered out first."""

    def find_new_stations(polls: DataFrame, array_column: str) -> DataFrame:
        references = polls.select(
            "poll_id",
            explode(array_distinct(f"{array_column}.station_id")).alias("station_id"),
        )
        return references.join(stations, "station_id", "left_anti")

    listed = find_new_stations(
        parsed.join(information_errors, "poll_id", "left_anti"), "information"
    )
    first_listed = listed.groupBy("station_id").agg(
        F.min("poll_id").alias("known_from")
    )
    reported = find_new_stations(parsed, "status").join(
        first_listed, "station_id", "left"
    )
    unknown_stations = reported.filter(
        col("known_from").isNull() | (col("known_from") > col("poll_id"))
    )
    return (
        unknown_stations.select("poll_id")
        .distinct()
        .withColumn("stranger", lit("unknown station"))
    )
