"""Queries on the reporting hierarchy, identity clusters, similar names and workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolemirror.plans import clusters, hierarchy, near_names, workload
from rolemirror.sources.dataset import Dataset


def missing_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supervisors who are referenced in the directory but have no staff record."""
    return hierarchy.missing_supervisors(Dataset(spark, data_dir)["staff_directory"])


def supervisor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each reporting chain in the directory, flagging broken chains and cycles."""
    return hierarchy.supervisor_chains(Dataset(spark, data_dir)["staff_directory"])


def nearest_open_supervisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest open supervisor who can take over each closed account's cost centres."""
    data = Dataset(spark, data_dir)
    profiles = data["target_profiles"]
    assignments = data["target_assignments"]
    return hierarchy.nearest_open_supervisor(profiles, assignments, data.config)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directory rows and accounts into connected components by shared ids and emails."""
    data = Dataset(spark, data_dir)
    return clusters.identity_clusters(data["staff_directory"], data["target_accounts"])


def similar_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of target users with similar names, who may be duplicates or different people."""
    return near_names.similar_account_names(Dataset(spark, data_dir)["target_accounts"])


def approx_people_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's distinct count of role holders, per week and across the archive."""
    data = Dataset(spark, data_dir)
    return workload.people_per_entity(data["source_archive"], data.config)


def approx_workload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the cost centre count per account, by target role."""
    return workload.workload_quantiles(Dataset(spark, data_dir)["target_assignments"])


def approx_heavy_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.2% of all target assignments."""
    return workload.heavy_usernames(Dataset(spark, data_dir)["target_assignments"])
