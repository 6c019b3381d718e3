"""Full-text jobs over report descriptions and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import intake, stored_index, text as ops
from civicflow.session import scratch_path
from civicflow.sources import read_table

# Search used by the text-search job: reports about burst pipes.
SEARCH_QUERY = "burst pipes"


def report_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English term index over every report's description and address."""
    return ops.text_index(read_table(spark, tables_dir, "reports"))


def report_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose description or address contains every term of the search."""
    reports = read_table(spark, tables_dir, "reports")
    hits = ops.search(ops.text_index(reports), SEARCH_QUERY)
    return hits.join(reports.select("id", "category", "description", "address"), "id").select(
        "id", "fields", "category", "description", "address"
    )


def index_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the term index of all reports, add the reports that submissions bring, and search both through it."""
    index = stored_index.open_index(spark, scratch_path(spark, "text_index"))
    stored_index.update_index(index, read_table(spark, tables_dir, "reports"))
    stored_index.update_index(index, intake.to_reports(intake.intake(read_table(spark, tables_dir, "submissions"))))
    return stored_index.search(index, SEARCH_QUERY)
