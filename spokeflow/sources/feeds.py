"""Parse the three JSON documents of a GBFS feed poll in the JVM, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    map_values,
    max_by,
    posexplode,
    regexp_extract,
    size,
    timestamp_seconds,
    try_element_at,
    when,
)

from spokeflow.schemas import to_ddl

# Read every field as a string and cast it afterwards. This preserves all digits of numeric IDs and
# handles feeds that encode flags as true or 1 and numbers as 5, 5.0 or "5".
DECIMAL_TYPE = "decimal(38, 6)"
INFORMATION_FIELDS = {
    "station_id": "string",
    "short_name": "string",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "capacity": "int",
}
STATUS_FIELDS = {
    "station_id": "string",
    "num_bikes_available": "int",
    "num_docks_available": "int",
    "is_renting": "string",
    "is_returning": "string",
    "last_reported": DECIMAL_TYPE,
}
DISCOVERY_DATA_SCHEMA = "map<string, string>"
LANGUAGE_BLOCK_SCHEMA = "feeds array<struct<name string, url string>>"

# The standard file name of each document.
FEED_FILE_NAMES = {
    "discovery_json": "gbfs.json",
    "information_json": "station_information.json",
    "status_json": "station_status.json",
}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# A plain cast to double would also accept "NaN", "1d" and hexadecimal numbers.
DECIMAL_PATTERN = r"\A[\s\d.eE+-]*\z"

# Report times beyond this limit would overflow timestamp arithmetic and are treated as missing.
MAX_EPOCH_SECONDS = 9 * 10**12


def read_poll_folder(
    spark: SparkSession, folder: str, feed_name: str = "default"
) -> DataFrame:
    """Read a feed's downloaded documents as a polls table. Each poll is a subfolder named by its epoch seconds."""
    files = spark.read.options(
        recursiveFileLookup="true", pathGlobFilter="*.json"
    ).text(folder, wholetext=True)
    documents = files.select(
        regexp_extract("_metadata.file_path", r"/([0-9]{1,11})/[^/]+\z", 1)
        .try_cast("bigint")
        .alias("poll_id"),
        *[
            when(col("_metadata.file_name") == file, col("value")).alias(name)
            for name, file in FEED_FILE_NAMES.items()
        ],
    )
    polls = (
        documents.dropna(subset=["poll_id"])
        .groupBy("poll_id")
        .agg(*[F.max(name).alias(name) for name in FEED_FILE_NAMES])
    )
    polled_at = timestamp_seconds("poll_id")
    return polls.select(
        "poll_id",
        lit(feed_name).alias("feed_name"),
        polled_at.alias("polled_at"),
        *FEED_FILE_NAMES,
    )


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by ``poll_id``."""
    return polls.dropDuplicates(["poll_id"])


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each poll into ``information`` and ``status`` station arrays, each null if its document is malformed.

    Numbers may be quoted or unquoted, and fractional counts are truncated. A non-numeric value in a
    numeric field invalidates the whole document. Documents that are unused downstream are pruned, so
    they are neither read nor parsed.
    """
    station_arrays = []
    for name, fields in {
        "information": INFORMATION_FIELDS,
        "status": STATUS_FIELDS,
    }.items():
        raw_schema = to_ddl(dict.fromkeys(fields, "string"))
        polls = _parse_json_data(
            polls, f"{name}_json", f"struct<stations array<struct<{raw_schema}>>>"
        )
        polls = polls.withColumn(name, _cast_entries(f"{name}_json.stations", fields))
        station_arrays.append(
            when(
                ~_has_invalid_number(f"{name}_json.stations", name, fields), col(name)
            ).alias(name)
        )
    return polls.select("poll_id", "feed_name", "polled_at", *station_arrays)


def lacks_required_field(information: Column | str) -> Column:
    """Check whether any entry in a station information array has a null ID or name."""
    return exists(
        information, lambda entry: entry["station_id"].isNull() | entry["name"].isNull()
    )


def get_count_or_zero(entry: Column, field: str) -> Column:
    """Return a count field from a status entry, defaulting to 0 if it is null."""
    return coalesce(entry[field], lit(0))


def extract_station_information(parsed_polls: DataFrame) -> DataFrame:
    """Return one row per station entry, dropping any document in which an entry is missing its ID or name."""
    valid_entries = when(~lacks_required_field("information"), col("information"))
    return _explode_entries(parsed_polls, valid_entries).select(
        "poll_id", "position", "polled_at", "entry.*"
    )


def station_status(parsed_polls: DataFrame) -> DataFrame:
    """Return one unvalidated row per status report. A missing report time falls back to the poll time."""
    entry = col("entry")
    last_reported = entry["last_reported"]
    has_valid_time = (last_reported != 0) & last_reported.between(
        -MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS
    )
    return _explode_entries(
        parsed_polls, when(size("status") > 0, col("status"))
    ).select(
        "poll_id",
        "position",
        "entry.station_id",
        when(has_valid_time, timestamp_seconds(last_reported))
        .otherwise(col("polled_at"))
        .alias("ts"),
        *[
            get_count_or_zero(entry, name).alias(name)
            for name in ("num_bikes_available", "num_docks_available")
        ],
        *[
            _parse_flag(entry[name]).alias(name)
            for name in ("is_renting", "is_returning")
        ],
    )


def feed_catalog(polls: DataFrame, language: str = "en") -> DataFrame:
    """Return each poll's feed names and URLs for ``language``, falling back to the document's first language."""
    documents = _parse_json_data(polls, "discovery_json", DISCOVERY_DATA_SCHEMA)
    preferred_block = try_element_at("discovery_json", lit(language))
    first_block = get(map_values("discovery_json"), 0)
    language_block = when(
        size(json_object_keys(preferred_block)) > 0, preferred_block
    ).otherwise(first_block)
    feeds = from_json(language_block, LANGUAGE_BLOCK_SCHEMA)["feeds"]
    exploded = documents.select("poll_id", posexplode(feeds).alias("index", "feed"))
    named_feeds = exploded.select("poll_id", "index", "feed.*").dropna(subset=["name"])
    return named_feeds.groupBy("poll_id", "name").agg(
        max_by("url", "index").alias("url")
    )


def _parse_json_data(polls: DataFrame, json_column: str, data_schema: str) -> DataFrame:
    """Replace a JSON column with its parsed ``data`` field, or with null unless the entire string is valid JSON.

    ``from_json`` ignores anything after the first value. Wrapping the document in an envelope detects
    trailing text, which either causes a syntax error or leaves the ``closed`` sentinel unparsed.
    """
    envelope = concat(lit('{"document":'), col(json_column), lit(',"closed":true}'))
    schema = f"document struct<data {data_schema}>, closed boolean, corrupt string"
    parsed = col(json_column)
    return polls.withColumn(
        json_column, from_json(envelope, schema, STRICT_JSON_OPTIONS)
    ).withColumn(
        json_column,
        when(parsed["closed"] & parsed["corrupt"].isNull(), parsed["document"]["data"]),
    )


def _cast_entries(array_column: str, fields: dict[str, str]) -> Column:
    cast_templates = {
        "string": "{0}",
        "double": f"try_cast(IF({{0}} RLIKE r'{DECIMAL_PATTERN}', {{0}}, NULL) AS double)",
        "int": f"try_cast(try_cast({{0}} AS {DECIMAL_TYPE}) AS int)",
        DECIMAL_TYPE: f"try_cast({{0}} AS {DECIMAL_TYPE})",
    }
    casts = ", ".join(
        f"{cast_templates[dtype].format(f'entry.{name}')} AS {name}"
        for name, dtype in fields.items()
    )
    return expr(f"transform({array_column}, entry -> struct({casts}))")


def _has_invalid_number(
    raw_column: str, typed_column: str, fields: dict[str, str]
) -> Column:
    """Check whether any non-null numeric field failed to cast to a finite number, reusing the existing cast results."""
    checks = [
        f"text.{name} IS NOT NULL AND entry.{name} IS NULL"
        for name, dtype in fields.items()
        if dtype != "string"
    ]
    checks += [
        f"abs(entry.{name}) <=> double('inf')"
        for name, dtype in fields.items()
        if dtype == "double"
    ]
    return expr(
        f"array_contains(zip_with({raw_column}, {typed_column}, (text, entry) -> {' OR '.join(checks)}), true)"
    )


def _parse_flag(flag: Column) -> Column:
    return coalesce(flag.isin("true", "1", "1.0"), lit(False))


def _explode_entries(parsed_polls: DataFrame, entries: Column) -> DataFrame:
    """Explode ``entries`` into rows with a 1-based ``position``.

    Pass an expression: for a bare column, Spark infers a filter that would parse the JSON again.
    """
    exploded = parsed_polls.select(
        "poll_id", "polled_at", posexplode(entries).alias("index", "entry")
    )
    return exploded.withColumn("position", col("index") + 1)
