"""Stored vendor responses: a metadata object and a time series of bars.

A body looks like ``{"Meta Data": {"2. Symbol": .., "6. Time Zone": ..},
"Time Series (1min)": {"YYYY-MM-DD HH:MM:SS": {"1. open": .., "2. high": ..,
"3. low": .., "4. close": .., "5. volume": ..}, ...}}``. Rate-limit notes,
error messages, null and truncated bodies carry no series. Each level is
parsed as a map of raw JSON text, so one bad entry never hides the others,
and entry order in the body does not matter.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import NEW_YORK, known_zone, wall_clock_to_utc
from candlewick.functions.feed import STRICT_JSON, only_json_value, price, whole_volume

ENTRY_FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close"}
VOLUME_FIELD = "5. volume"
# Zone names the vendor uses for New York time.
ZONE_ALIASES = {"US/Eastern": NEW_YORK}


def payload_series(payloads: DataFrame) -> DataFrame:
    """Per payload: symbol, zone, interval, the series as a map, and any note.

    Columns added: has_body (a JSON object), series (map of raw entries, null
    when there is none), interval, symbol, zone, note.
    """
    top = F.from_json(only_json_value(F.col("body")), "map<string,string>", STRICT_JSON)
    with_top = payloads.withColumn("_top", top)
    series_entry = F.map_filter("_top", lambda k, v: k.startswith("Time"))
    meta = F.from_json(F.col("_top")["Meta Data"], "map<string,string>")
    zone_text = meta["6. Time Zone"]
    zone = F.coalesce(F.when(zone_text == "US/Eastern", F.lit(NEW_YORK)).otherwise(zone_text),
                      F.lit(NEW_YORK))
    zone = F.when(known_zone(zone), zone)  # without a zone no entry has a time, so all are rejects
    return (with_top
            .withColumn("_series_key", F.try_element_at(F.map_keys(series_entry), F.lit(1)))
            .withColumn("_series_text", F.try_element_at(F.map_values(series_entry), F.lit(1)))
            .select("*",
                    F.col("_top").isNotNull().alias("has_body"),
                    F.from_json("_series_text", "map<string,string>").alias("series"),
                    F.regexp_extract("_series_key", r"\(([^)]*)\)", 1).alias("interval"),
                    F.coalesce(meta["2. Symbol"], F.col("requested_symbol")).alias("symbol"),
                    zone.alias("zone"),
                    F.coalesce(F.col("_top")["Note"], F.col("_top")["Error Message"]).alias("note"))
            .drop("_top", "_series_key", "_series_text"))


def payload_entries(payloads: DataFrame) -> DataFrame:
    """Every series entry of every payload, typed, with ``valid`` set.

    Columns: payload_id, round_id, fetched_at, interval, symbol, ts, open,
    high, low, close, volume, valid.
    """
    return series_entries(payload_series(payloads))


def _typed_entry(key: Column, fields: Column, zone: Column) -> dict[str, Column]:
    """Time, prices and volume of a series entry; null where one can't be read."""
    return {"ts": wall_clock_to_utc(key, zone),
            **{name: price(fields[k]) for name, k in ENTRY_FIELDS.items()},
            "volume": whole_volume(fields[VOLUME_FIELD])}


def _complete(entry: dict[str, Column]) -> Column:
    return reduce(and_, (value.isNotNull() for value in entry.values()))


def series_entries(series: DataFrame) -> DataFrame:
    """The typed entries of ``payload_series`` output (see ``payload_entries``)."""
    exploded = series.select("payload_id", "round_id", "fetched_at", "interval", "symbol",
                             "zone", F.explode("series").alias("_key", "_value"))
    entry = _typed_entry(F.col("_key"), F.from_json("_value", "map<string,string>"), F.col("zone"))
    typed = exploded.select("payload_id", "round_id", "fetched_at", "interval", "symbol",
                            *[value.alias(name) for name, value in entry.items()])
    return typed.withColumn("valid", _complete({name: F.col(name) for name in entry}))


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """One typed bar per valid series entry; repeats across payloads kept."""
    return (payload_entries(payloads).where("valid")
            .select("payload_id", "interval", "symbol", "ts", "open", "high", "low", "close",
                    "volume", "fetched_at"))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that give no bars ('no_series') or drop entries ('bad_entries').

    A missing series and an empty one are alike. Entries are judged within their
    payload's row, so every payload is read once and none is shuffled. The reject is
    unpacked from an array before rows are filtered by it: a filter on a plain column
    would be moved before the parsing, and parse again for every use of the result.
    """
    entries = F.transform(F.map_entries("series"), lambda e: F.struct(
        e["key"].alias("key"), F.from_json(e["value"], "map<string,string>").alias("fields")))
    bad = F.size(F.filter("_entries", lambda e: ~_complete(_typed_entry(e["key"], e["fields"], F.col("zone")))))
    reject = (F.when(F.coalesce(F.size("series"), F.lit(0)) <= 0,
                     F.struct(F.lit("no_series").alias("kind"), F.lit(0).alias("n_bad")))
              .when(F.col("_bad") > 0, F.struct(F.lit("bad_entries").alias("kind"), F.col("_bad").alias("n_bad"))))
    return (payload_series(payloads).withColumn("_entries", entries).withColumn("_bad", bad)
            .select("payload_id", F.inline_outer(F.array(reject)), "note")
            .where(F.col("kind").isNotNull()))


def ingest_payload_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, interval, ts): from the earliest fetch, ties to smallest payload_id."""
    rest = ["open", "high", "low", "close", "volume", "payload_id", "fetched_at"]
    return (bars.groupBy("symbol", "interval", "ts")
            .agg(F.min_by(F.struct(*rest), F.struct("fetched_at", "payload_id")).alias("_b"))
            .select("symbol", "interval", "ts", "_b.*"))
