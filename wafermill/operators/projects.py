"""Project resolution: a load names its project exactly, or fails before its file is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.session import join_small


def project_lookup(loads: DataFrame, projects: DataFrame, project_rows: int | None = None) -> DataFrame:
    """Every load with the id of the project whose name equals its project name exactly, or null.

    Names are unique in the registry, so a load matches at most one project.
    """
    registry = projects.select("project_name", "project_id")
    return join_small(loads, registry, "project_name", "left", rows=project_rows)


def project_exists(loads: DataFrame, projects: DataFrame, project_rows: int | None = None) -> DataFrame:
    """Loads per submitted project name, and whether that name is a registered project."""
    names = projects.select("project_name").withColumn("exists", F.lit(True))
    counts = loads.groupBy("project_name").agg(F.count(F.lit(1)).alias("loads"))
    return join_small(counts, names, "project_name", "left", rows=project_rows).select(
        "project_name", "loads", F.coalesce("exists", F.lit(False)).alias("exists")
    )
