"""The daily job: raw documents to silver incrementally, changed gold rebuilt, quality gate, export.

State lives below one folder:

- ``documents/``: the landed raw documents, valid and rejected ones apart; each run
  appends only documents not landed before,
- ``silver/<table>``: month-partitioned silver tables, maintained incrementally,
- ``gold/<table>``: the star schema. A run rebuilds the months whose silver changed, then switches
  all tables at once; :mod:`gridwx.plans.stored` queries the current ones,
- ``quality/``: the report of the sixteen rules,
- ``export/<table>``: the published gold Parquet, written only when no error rule fails.

A rerun with no new documents leaves silver and gold as they are, so the report comes out
the same.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.operators.quality import QualityGateError
from gridwx.operators.upsert import PARTITION, MonthTable, with_month
from gridwx.plans import gold, quality
from gridwx.plans.incremental import DEMAND, GENERATION, SPECS, WEATHER, incremental_load, table_for
from gridwx.sources import landing, versions
from gridwx.sources.export import export_tables
from gridwx.sources.writes import run_concurrently

TITLES = "technology_months"


def gold_tables(demand: DataFrame, generation: DataFrame, weather: DataFrame, sites: DataFrame,
                areas: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables by name, from silver."""
    return {
        "dim_date": gold.dim_date(demand),
        "dim_technology": gold.dim_technology(generation),
        "fact_generation": gold.fact_generation(generation),
        "fact_demand_weather": gold.fact_demand_weather(demand, weather, generation, sites, areas),
    }


def read_gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One current gold table below ``folder``; facts also have their partition column ``month``."""
    state = versions.current(spark, folder)
    if state is None or name not in state["tables"]:
        raise FileNotFoundError(f"no table {name} at {folder}")
    return versions.read_entry(spark, os.path.join(folder, name), state["tables"][name])


def _without_month(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Current gold tables; the calendar's own ``month`` is no partition column and stays."""
    tables = {name: read_gold(spark, folder, name) for name in names}
    return {name: df.drop(PARTITION) if name.startswith("fact_") else df for name, df in tables.items()}


def write_gold(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace gold tables below ``folder``, facts partitioned by month, and return them read back.

    Readers are switched to all of them at once; other tables there stay.
    """
    spark = next(iter(tables.values())).sparkSession

    def write(name: str, df: DataFrame) -> dict:
        path = os.path.join(folder, name)
        return versions.write_months(with_month(df), path) if name.startswith("fact_") else versions.write_version(df, path)

    entries = run_concurrently({name: (lambda name=name, df=df: write(name, df)) for name, df in tables.items()})
    # Which silver these were built from is not known, so the next refresh by change starts anew.
    others = (versions.current(spark, folder) or {"tables": {}})["tables"]
    versions.publish(spark, folder, {"tables": others | entries})
    return _without_month(spark, folder, tables)


def refresh_gold(spark: SparkSession, silver_folder: str, sites: DataFrame, areas: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Bring the gold tables below ``folder`` up to date with silver, and return them.

    A fact's month follows from the same month of silver alone, so it is rebuilt when the version of
    one of its silver months differs from the one it was built from, or when sites or areas changed. The
    files of all other months stay. A month's titles are kept beside the facts, so that the technology
    dimension follows without reading all of silver.
    """
    silver = {spec.name: table_for(spark, spec, silver_folder) for spec in SPECS}
    months = {name: table.entry()["months"] for name, table in silver.items()}
    built_from = {m: [months[name].get(m) for name in months] for m in set().union(*months.values())}
    places = [str(df.agg(F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")), F.count(F.lit(1))).first()) for df in (sites, areas)]
    before = versions.current(spark, folder) or {}
    if before.get("places") != places:
        before = {}
    old = before.get("built_from", {})
    stale = [None if m == versions.NO_MONTH else m for m in built_from.keys() | old.keys() if built_from.get(m) != old.get(m)]
    if stale or not before:
        entries = _build_months(silver, sites, areas, folder, before.get("tables", {}), stale)
        versions.publish(spark, folder, {"tables": entries, "built_from": built_from, "places": places})
    return _without_month(spark, folder, ("dim_date", "dim_technology", "fact_generation", "fact_demand_weather"))


def _build_months(silver: dict[str, MonthTable], sites: DataFrame, areas: DataFrame, folder: str, entries: dict,
                  stale: list[str | None]) -> dict:
    """Write the stale months of both facts and both dimensions; returns the entries of all tables."""
    spark = sites.sparkSession
    chosen = F.coalesce(F.col(PARTITION), F.lit("")).isin([m or "" for m in stale])
    demand, generation, weather = (silver[s.name].rows().where(chosen) for s in (DEMAND, GENERATION, WEATHER))
    built = {
        "fact_generation": with_month(gold.fact_generation(generation)),
        "fact_demand_weather": with_month(gold.fact_demand_weather(demand, weather, generation, sites, areas)),
        TITLES: generation.select("technology", "renewable_type", PARTITION).distinct(),
    }
    fresh = run_concurrently({name: (lambda name=name, df=df: versions.write_months(
        df, os.path.join(folder, name), entries.get(name), stale if name in entries else None)) for name, df in built.items()})
    # The calendar reaches from the first demand month's first day to the last one's last.
    spans = sorted(m for m in silver[DEMAND.name].entry()["months"] if m != versions.NO_MONTH)
    days = silver[DEMAND.name].rows().where(F.col(PARTITION).isin(spans[:1] + spans[-1:]))
    titles = versions.read_entry(spark, os.path.join(folder, TITLES), fresh[TITLES])
    dims = {"dim_date": gold.dim_date(days), "dim_technology": gold.dim_technology(titles)}
    return fresh | run_concurrently({name: (lambda name=name, df=df: versions.write_version(df, os.path.join(folder, name)))
                                     for name, df in dims.items()})


def load_documents(spark: SparkSession, valid: DataFrame, sites: DataFrame, areas: DataFrame, state: str) -> dict[str, DataFrame]:
    """Load new documents into silver below ``state`` and bring gold up to date; returns the gold tables."""
    silver_folder = os.path.join(state, "silver")
    run_concurrently({spec.name: (lambda spec=spec: incremental_load(spark, valid, spec, silver_folder)) for spec in SPECS})
    return refresh_gold(spark, silver_folder, sites, areas, os.path.join(state, "gold"))


def changed_facts(before: DataFrame, after: DataFrame, keys: tuple[str, ...] = ("area_code", "day"), tolerance: float = 1e-6) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``is_new``) or has with other values.

    Two NULLs are equal, and so are numbers less than ``tolerance`` apart.
    """
    values = [c for c in after.columns if c not in keys]
    old = before.select(*keys, F.struct(*values).alias("_old"))
    same = [F.coalesce(F.abs(F.col(c) - F.col(f"_old.{c}")) < tolerance, F.col(c).isNull() & F.col(f"_old.{c}").isNull()) for c in values]
    unchanged = F.col("_old").isNotNull()
    for s in same:
        unchanged = unchanged & s
    return after.join(old, list(keys), "left").where(~unchanged).select(*keys, F.col("_old").isNull().alias("is_new"), *values)


def publish_if_clean(spark: SparkSession, report: DataFrame, tables: dict[str, DataFrame], folder: str) -> bool:
    """Export the gold tables to ``folder`` unless an error rule failed; returns whether they were."""
    try:
        quality.gate(report)
    except QualityGateError:
        return False
    export_tables(spark, tables, folder)
    return True


def daily_refresh(spark: SparkSession, docs: DataFrame, sites: DataFrame, areas: DataFrame,
                  state: str) -> tuple[DataFrame, DataFrame, bool]:
    """Run the daily job over ``docs`` with its state below ``state``.

    Returns the gold daily fact, the quality report, and whether gold was exported.
    """
    landing.land(docs, state, append_new=True)
    valid = landing.read_landed(spark, state).select(
        "doc_id", "source_file", "area_code", "month", "source", "extracted_at", "payload")
    tables = load_documents(spark, valid, sites, areas, state)
    demand, generation, weather = (table_for(spark, s, os.path.join(state, "silver")).read() for s in (DEMAND, GENERATION, WEATHER))
    report = quality.report(
        spark, silver_demand=demand, silver_generation=generation, silver_weather=weather,
        dim_date=tables["dim_date"], dim_technology=tables["dim_technology"],
        fact_demand_weather=tables["fact_demand_weather"], fact_generation=tables["fact_generation"])
    report_path = os.path.join(state, "quality")
    report.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    exported = publish_if_clean(spark, report, tables, os.path.join(state, "export"))
    return tables["fact_demand_weather"], report, exported
