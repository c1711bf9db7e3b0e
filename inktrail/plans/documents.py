"""Document usage queries."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.operators import documents, similarity, sketches
from inktrail.schemas import DOCUMENTS, EVENTS
from inktrail.sources.exports import read_export


def document_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of activity metrics per stored document."""
    return documents.document_activity_profile(
        read_export(spark, data_dir, DOCUMENTS), read_export(spark, data_dir, EVENTS)
    )


def weekly_top_edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most edited documents for each week."""
    return documents.weekly_top_edited_documents(
        read_export(spark, data_dir, EVENTS), read_export(spark, data_dir, DOCUMENTS)
    )


def document_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new documents reaching each funnel stage: edited, then shared, then commented on."""
    return documents.document_funnel(read_export(spark, data_dir, EVENTS))


def document_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cumulative growth after every edit."""
    return documents.document_size_history(read_export(spark, data_dir, EVENTS))


def edit_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents edited by multiple users within a minute of each other."""
    return documents.edit_collisions(read_export(spark, data_dir, EVENTS))


def approx_heavy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edit counts for documents that receive at least 0.1% of all edits."""
    return sketches.approx_heavy_documents(read_export(spark, data_dir, EVENTS))


def similar_audience_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document pairs with nearly identical user sets, to recommend related documents."""
    return similarity.similar_audience_documents(read_export(spark, data_dir, EVENTS))
