"""Technologies under one name, id and type, whatever their spelling in the feed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridwx.functions.text import md5_id

RENEWABLE, OTHER = "Renovable", "No-Renovable"


@F.pandas_udf(StringType())
def spelling_key(titles: pd.Series) -> pd.Series:
    """Equal for titles that differ only in case, outer white space or Unicode composition."""
    return titles.map(lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).strip().lower()))


def conformed_names(silver_generation: DataFrame) -> DataFrame:
    """One row per title as sent: technology, common_name, technology_id and renewable_type.

    The spelling and the type with the most silver rows win; equal counts go to the first spelling in code-point
    order and to 'No-Renovable'. Only distinct titles, not readings, reach Python.
    """
    kind = F.lower(F.regexp_replace("renewable_type", r"^\s+|\s+$", ""))
    titles = silver_generation.groupBy("technology").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(kind == RENEWABLE.lower()).alias("renewable"),
        F.count_if(kind == OTHER.lower()).alias("other")).withColumn("_key", spelling_key("technology"))
    common = titles.groupBy("_key").agg(
        F.min_by("technology", F.struct(-F.col("n"), "technology")).alias("common_name"),
        F.when(F.sum("renewable") > F.sum("other"), RENEWABLE).when(F.sum("other") > 0, OTHER).alias("renewable_type"))
    return titles.join(common, "_key").select("technology", "common_name", md5_id("common_name").alias("technology_id"), "renewable_type")


def conformed_tables(silver_generation: DataFrame, names: DataFrame) -> dict[str, DataFrame]:
    """A technology dimension with one row per id, and the generation fact with spellings added up.

    Every silver row finds its title in ``names``, so an area's total per day stays as it is.
    """
    rows = silver_generation.join(names.select("technology", "technology_id"), "technology")
    return {
        "dim_conformed_technology": names.select("technology_id", F.col("common_name").alias("technology"), "renewable_type").distinct(),
        "fact_conformed_generation": rows.groupBy("area_code", "day", "technology_id").agg(
            F.sum("generation_mwh").alias("generation_mwh"), F.sum("mix_share").alias("mix_share")),
    }
