"""Builds small landing folders from Python rows for tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from wafermill import schemas

PROJECT_ID = "00000000-0000-0000-0000-000000000001"
OTHER_ID = "00000000-0000-0000-0000-000000000002"


def make_landing(spark, base: str, files: list[tuple[str, str, list[str]]], projects=None) -> str:
    """files: (project_name, kind, lines) in landing order; returns the landing folder."""
    root = os.path.join(base, f"landing-{uuid.uuid4().hex[:8]}")
    projects = projects or [("dev", PROJECT_ID), ("other", OTHER_ID)]
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    loads, lines = [], {k: [] for k in schemas.KINDS}
    for i, (project, kind, text) in enumerate(files):
        load_id = 100 + i
        loads.append((load_id, project, kind, f"landing/{project}/{kind}/{i}.csv", t0 + dt.timedelta(hours=i), None))
        lines[kind] += [(load_id, n + 1, line) for n, line in enumerate(text)]
    spark.createDataFrame(projects, schemas.PROJECTS).write.parquet(f"{root}/projects.parquet")
    spark.createDataFrame(loads, schemas.LOADS).write.parquet(f"{root}/loads.parquet")
    for kind, rows in lines.items():
        spark.createDataFrame(rows, schemas.LINES).write.parquet(f"{root}/{schemas.LINE_TABLE[kind]}.parquet")
    return root
