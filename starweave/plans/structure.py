"""Jobs that analyse the rating matrix's structure, which limits how reliable a model can be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.dense_core import find_k_core
from starweave.operators.graph import connected_components
from starweave.operators.profile import matrix_growth, matrix_profile
from starweave.sources.scratch import frees_intermediates
from starweave.sources.tables import read_ratings


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sparsity and skew using the distribution of rating counts per user and business."""
    return matrix_profile(read_ratings(spark, data_dir))


@frees_intermediates
def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly growth of the rating matrix, for sizing dictionaries and models."""
    return matrix_growth(read_ratings(spark, data_dir))


@frees_intermediates
def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; scores across components are meaningless."""
    return connected_components(read_ratings(spark, data_dir))


@frees_intermediates
def rating_dense_core(
    spark: SparkSession, data_dir: str, min_partners: int = 3
) -> DataFrame:
    """Find the rating graph's k-core: by default, ids with enough data to fit rank-3 vectors."""
    return find_k_core(read_ratings(spark, data_dir), min_partners)
