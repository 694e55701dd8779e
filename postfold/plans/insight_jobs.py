"""Jobs for approximate reports, name matching and size prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postfold.operators import insights
from postfold.plans.feed_jobs import staged_rows
from postfold.sources.tables import read_table


def _companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_companies")


def approx_distinct_companies_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct registration numbers per postcode area."""
    return insights.approx_distinct_companies_by_area(_companies(spark, base_dir))


def approx_net_assets_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched median and 90th percentile of net assets per outward code."""
    return insights.approx_net_assets_quantiles(_companies(spark, base_dir))


def approx_heavy_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postcodes holding at least one percent of the companies."""
    return insights.approx_heavy_postcodes(_companies(spark, base_dir))


def company_name_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company names written in several ways, across listings and the table."""
    return insights.company_name_matching(staged_rows(spark, base_dir, "company"), _companies(spark, base_dir))


def predict_company_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted size band of every stored company without one."""
    return insights.predict_company_size(_companies(spark, base_dir))
