"""The sixteen data-quality rules over silver and gold, and the gate that applies them.

Row-level rules report offending rows, uniqueness rules the repeated key values, and
the accepted-values rule the distinct offending values. Only that rule is a warning;
any other failure stops the writes that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwx.operators.quality import (
    Rule,
    RowRule,
    check_accepted_values,
    check_relationship,
    check_unique,
    enforce,
    not_null_rule,
    quality_report,
    range_rule,
)
from gridwx.plans.analytics import ACCEPTED_TYPES


def rules(silver_demand: DataFrame, silver_generation: DataFrame, silver_weather: DataFrame,
          dim_date: DataFrame, dim_technology: DataFrame, fact_demand_weather: DataFrame,
          fact_generation: DataFrame) -> list[Rule | RowRule]:
    return [
        Rule("silver_demand", "key_unique", check_unique(silver_demand, ["area_code", "day"])),
        not_null_rule("silver_demand", "day_not_null", silver_demand, "day"),
        not_null_rule("silver_demand", "demand_not_null", silver_demand, "demand_mwh"),
        range_rule("silver_demand", "demand_positive", silver_demand, "demand_mwh", lo=0.0, lo_inclusive=False),
        Rule("silver_generation", "key_unique", check_unique(silver_generation, ["area_code", "day", "technology"])),
        Rule("silver_generation", "type_accepted",
             check_accepted_values(silver_generation, "renewable_type", ACCEPTED_TYPES), "warn"),
        Rule("silver_weather", "key_unique", check_unique(silver_weather, ["site_code", "day"])),
        range_rule("silver_weather", "temp_mean_range", silver_weather, "temp_mean_c", lo=-20.0, hi=50.0),
        Rule("dim_date", "day_unique", check_unique(dim_date, ["day"])),
        not_null_rule("dim_date", "day_not_null", dim_date, "day"),
        Rule("dim_technology", "id_unique", check_unique(dim_technology, ["technology_id"])),
        not_null_rule("dim_technology", "id_not_null", dim_technology, "technology_id"),
        Rule("fact_demand_weather", "key_unique", check_unique(fact_demand_weather, ["area_code", "day"])),
        not_null_rule("fact_demand_weather", "day_not_null", fact_demand_weather, "day"),
        Rule("fact_demand_weather", "day_in_dim_date", check_relationship(fact_demand_weather, "day", dim_date, "day")),
        Rule("fact_generation", "technology_in_dim",
             check_relationship(fact_generation, "technology_id", dim_technology, "technology_id")),
    ]


def report(spark: SparkSession, **tables: DataFrame) -> DataFrame:
    """table_name, check_name, failures, severity, status for the sixteen rules."""
    return quality_report(spark, rules(**tables))


def gate(report_df: DataFrame) -> list:
    """Collect the (sixteen-row) report and raise if an error rule failed."""
    rows = report_df.collect()
    enforce(rows)
    return rows
