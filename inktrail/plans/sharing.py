"""Queries on share events, their recipients and the sharing graph."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.operators import chains, communities, graph, sharing
from inktrail.schemas import DOCUMENTS, EVENTS, USERS
from inktrail.sources.exports import read_export


def share_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each share's recipient acted on the document, and the response time."""
    return sharing.share_response_time(read_export(spark, data_dir, EVENTS))


def inactive_share_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find share recipients with no activity of their own."""
    return sharing.inactive_share_recipients(
        read_export(spark, data_dir, EVENTS), read_export(spark, data_dir, USERS)
    )


def sharing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the sharing graph."""
    return graph.sharing_components(read_export(spark, data_dir, EVENTS))


def sharing_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by centrality in the sharing graph, based on incoming shares."""
    return graph.sharing_influence(read_export(spark, data_dir, EVENTS))


def share_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth of each document's share and reshare chain, starting from its owner."""
    return chains.share_chain_depth(
        read_export(spark, data_dir, EVENTS), read_export(spark, data_dir, DOCUMENTS)
    )


def sharing_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who share mostly with each other, to identify teams."""
    return communities.sharing_communities(read_export(spark, data_dir, EVENTS))
