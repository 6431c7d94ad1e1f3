"""Raw feed documents: envelope validation, quarantine, and payload parsing.

A landed document is one JSON file ``raw/<source>/<area>/<YYYY-MM>.json`` holding an
envelope ``{"extracted_at", "source", "payload"}``. Every JSON leaf is read as text and
converted with ``try_cast``, so a number sent as text still parses, and a bad leaf
becomes NULL without nulling its neighbours or its array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.functions.dates import FULL_DATE, local_day, strict_date
from gridwx.functions.numeric import lenient_double
from gridwx.functions.text import is_total_series

SOURCES = ("grid_demand", "grid_generation", "weather_daily")

ENVELOPES = "array<struct<extracted_at:string,source:string,payload:string>>"
DEMAND_PAYLOAD = "included array<struct<attributes:struct<values:array<struct<value:string,datetime:string>>>>>"
GENERATION_PAYLOAD = (
    "included array<struct<attributes:struct<title:string,type:string,"
    "values:array<struct<value:string,percentage:string,datetime:string>>>>>"
)
WEATHER_PAYLOAD = (
    "array<struct<ciudad:string,daily:struct<time:array<string>,temperature_2m_max:array<string>,"
    "temperature_2m_min:array<string>,temperature_2m_mean:array<string>,precipitation_sum:array<string>>>>"
)

# The measures of a weather document and their silver columns.
WEATHER_MEASURES = {
    "temperature_2m_max": "temp_max_c", "temperature_2m_min": "temp_min_c",
    "temperature_2m_mean": "temp_mean_c", "precipitation_sum": "precipitation_mm",
}


def parse_envelopes(docs: DataFrame) -> DataFrame:
    """doc_id, source_file, area_code, month, source, extracted_at, payload and a reason
    (NULL when the document is valid). A body is one JSON object and nothing else."""
    # Text after the object spoils the array around it, and a second object lengthens it.
    bodies = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ENVELOPES, {"allowSingleQuotes": "false"})
    parts = F.split(F.col("source_file"), "/")
    file_name = F.element_at(parts, -1)
    parsed = docs.select(
        "doc_id", "source_file",
        F.try_element_at(parts, F.lit(3)).alias("area_code"),
        F.regexp_extract(file_name, r"^(\d{4}-\d{2})\.json$", 1).alias("month"),
        bodies.alias("_envs"),
    ).select(
        "doc_id", "source_file", "area_code", "month",
        F.when(F.size("_envs") == 1, F.get("_envs", F.lit(0))).alias("_env"),
    ).select(
        "doc_id", "source_file", "area_code", "month",
        F.col("_env.source").alias("source"),
        F.when(F.col("_env.extracted_at").rlike(FULL_DATE), F.col("_env.extracted_at").try_cast("timestamp")).alias("extracted_at"),
        F.col("_env.payload").alias("payload"),
        F.col("_env.extracted_at").alias("_stamp_text"),
        F.col("_env").isNull().alias("_unparsed"),
    )
    reason = (
        F.when(F.col("_unparsed") | (F.col("source").isNull() & F.col("_stamp_text").isNull() & F.col("payload").isNull()),
               F.lit("body is not a JSON envelope"))
        .when(F.col("_stamp_text").isNull(), F.lit("extracted_at is NULL"))
        .when(F.col("extracted_at").isNull(), F.lit("extracted_at is not a timestamp"))
        .when(F.col("source").isNull() | ~F.col("source").isin(*SOURCES), F.lit("unknown source"))
        .when(F.col("payload").isNull(), F.lit("payload is NULL"))
    )
    return parsed.withColumn("reason", reason).drop("_stamp_text", "_unparsed")


def valid_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass validation, without the reason column."""
    return parse_envelopes(docs).where(F.col("reason").isNull()).drop("reason")


def values_count(valid: DataFrame) -> F.Column:
    """Elements in the payload's value list: demand values, generation series, weather sites."""
    demand = F.size(F.try_element_at(F.from_json("payload", DEMAND_PAYLOAD)["included"], F.lit(1))["attributes"]["values"])
    generation = F.size(F.from_json("payload", GENERATION_PAYLOAD)["included"])
    weather = F.size(F.from_json("payload", WEATHER_PAYLOAD))

    def nonneg(c):
        return F.coalesce(F.when(c >= 0, c), F.lit(0)).cast("bigint")

    return (
        F.when(F.col("source") == "grid_demand", nonneg(demand))
        .when(F.col("source") == "grid_generation", nonneg(generation))
        .otherwise(nonneg(weather))
    )


def demand_values(valid: DataFrame) -> DataFrame:
    """One row per value of the first demand series that names a day, the value as the text that was sent.

    Columns: area_code, day, value, extracted_at, doc_id, pos.
    """
    docs = valid.where(F.col("source") == "grid_demand")
    series = F.try_element_at(F.from_json("payload", DEMAND_PAYLOAD)["included"], F.lit(1))["attributes"]["values"]
    rows = docs.select("area_code", "extracted_at", "doc_id", F.posexplode(series).alias("pos", "v"))
    return rows.select("area_code", local_day(F.col("v.datetime")).alias("day"), "v.value", "extracted_at", "doc_id", "pos",
                       ).where(F.col("day").isNotNull())


def demand_rows(valid: DataFrame) -> DataFrame:
    """:func:`demand_values` with the value as the number ``demand_mwh``."""
    return demand_values(valid).select(
        "area_code", "day", lenient_double("value").alias("demand_mwh"), "extracted_at", "doc_id", "pos")


def generation_values(valid: DataFrame) -> DataFrame:
    """One row per value of every non-total series, value and percentage as the text that was sent.

    Columns: area_code, day, technology, renewable_type, value, percentage, extracted_at, doc_id, pos.
    """
    docs = valid.where(F.col("source") == "grid_generation")
    series = F.from_json("payload", GENERATION_PAYLOAD)["included"]
    s = docs.select("area_code", "extracted_at", "doc_id", F.posexplode(series).alias("spos", "s"))
    s = s.where(F.col("s.attributes.title").isNotNull() & ~is_total_series(F.col("s.attributes.title")))
    v = s.select(
        "area_code", "extracted_at", "doc_id", "spos",
        F.col("s.attributes.title").alias("technology"),
        F.col("s.attributes.type").alias("renewable_type"),
        F.posexplode(F.col("s.attributes.values")).alias("vpos", "v"),
    )
    return v.select(
        "area_code", local_day(F.col("v.datetime")).alias("day"), "technology", "renewable_type", "v.value", "v.percentage",
        "extracted_at", "doc_id", F.struct("spos", "vpos").alias("pos"),
    ).where(F.col("day").isNotNull())


def generation_rows(valid: DataFrame) -> DataFrame:
    """:func:`generation_values` with the numbers ``generation_mwh`` and ``mix_share``."""
    return generation_values(valid).select(
        "area_code", "day", "technology", "renewable_type", lenient_double("value").alias("generation_mwh"),
        lenient_double("percentage").alias("mix_share"), "extracted_at", "doc_id", "pos")


def weather_values(valid: DataFrame) -> DataFrame:
    """One row per site and position of its daily arrays, the measures as the text that was sent.

    Arrays align by position; a short or missing array gives NULL there, and the longest
    array sets the count (missing arrays are padded, never allowed to drop the rows).
    Columns: site_code, day, the four measures under their names in the feed, extracted_at, doc_id, pos.
    """
    docs = valid.where(F.col("source") == "weather_daily")
    sites = docs.select(
        "extracted_at", "doc_id",
        F.posexplode(F.from_json("payload", WEATHER_PAYLOAD)).alias("spos", "s"),
    )
    arrays = ["time", *WEATHER_MEASURES]
    zipped = F.arrays_zip(*[F.coalesce(F.col(f"s.daily.{a}"), F.array().cast("array<string>")).alias(a) for a in arrays])
    z = sites.select(
        F.col("s.ciudad").alias("site_code"), "extracted_at", "doc_id", "spos",
        F.posexplode(zipped).alias("tpos", "z"),
    )
    return z.select(
        "site_code", strict_date("z.time").alias("day"), *[f"z.{m}" for m in WEATHER_MEASURES], "extracted_at", "doc_id",
        F.struct("spos", "tpos").alias("pos"),
    ).where(F.col("day").isNotNull() & F.col("site_code").isNotNull())


def weather_rows(valid: DataFrame) -> DataFrame:
    """:func:`weather_values` with the numbers temp_max_c, temp_min_c, temp_mean_c and precipitation_mm."""
    numbers = [lenient_double(m).alias(name) for m, name in WEATHER_MEASURES.items()]
    return weather_values(valid).select("site_code", "day", *numbers, "extracted_at", "doc_id", "pos")
