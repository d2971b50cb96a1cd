"""Jobs that report on teams, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchdesk.config import DESTINATION
from matchdesk.operators import reports
from matchdesk.operators.similarity import find_nearest_agents
from matchdesk.operators.stats import dimension_stats
from matchdesk.schemas import AGENTS, ASSIGNMENTS
from matchdesk.sources.tables import read_facts, read_history, read_table


def monthly_agent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversion and revenue per agent, with the trailing three-month rate."""
    return reports.monthly_trend(read_history(spark, data_dir))


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up results by manager within department, by department and company-wide."""
    return reports.team_totals(read_history(spark, data_dir))


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and revenue for every combination of the four dimensions, with all subtotals."""
    return reports.profile_cube(*read_facts(spark, data_dir))


def package_upsell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize package sales per agent and compare revenue with the average for the same destinations."""
    return reports.package_sales(read_history(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of confirmed revenue, which averages hide."""
    return reports.revenue_quantiles(*read_facts(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per agent, per department and company-wide."""
    return reports.customer_reach(
        read_table(spark, data_dir, AGENTS), read_table(spark, data_dir, ASSIGNMENTS)
    )


def similar_agents(
    spark: SparkSession, data_dir: str, k: int = 3, tolerance: float = 0.01
) -> DataFrame:
    """Find each agent's ``k`` nearest neighbors by destination experience, as possible substitutes."""
    agents, assignments, bookings = read_history(spark, data_dir)
    conversions = dimension_stats(assignments, bookings, DESTINATION).filter(
        "destination IS NOT NULL AND confirmed > 0"
    )
    return find_nearest_agents(
        conversions.join(agents.select("agent_id"), "agent_id"), k, tolerance
    )
