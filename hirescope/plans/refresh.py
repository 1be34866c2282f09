"""The refresh: rebuild staged relations and marts from the raw history, then check.

Marts are rebuilt in full from the raw history on every run: a newer version
of a posting can move it to another month or replace its skills, so stored
counts cannot simply be incremented. Checks run after the marts are stored
and never block publication; their report is returned to the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators import quality
from hirescope.plans.ingest import ingest_responses
from hirescope.plans.relations import Relations
from hirescope.sources import sinks


def publish_marts(relations: Relations, out_root: str) -> DataFrame:
    """Store the three marts (overwrite) and report the rows read back."""
    stored = sinks.publish_marts(relations.marts(), out_root)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart_name"), "row_count")
        for name, df in stored.items()
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def refresh_all(relations: Relations, out_root: str) -> DataFrame:
    """Views, marts, then the four active checks, stored and read back."""
    sinks.publish_views(relations.views())
    sinks.publish_marts(relations.marts(), out_root)
    checks = quality.data_checks(relations.postings, relations.skills)
    path = os.path.join(out_root, "data_checks")
    checks.write.mode("overwrite").parquet(path)
    relations.release()
    return relations.postings.sparkSession.read.parquet(path)


def weekly_load_and_refresh(
    base_postings: DataFrame,
    base_skills: DataFrame,
    responses: DataFrame,
    history_root: str,
    out_root: str,
) -> tuple[DataFrame, DataFrame]:
    """Load landed responses, rebuild everything over the enlarged history, check.

    ``base_*`` is the history so far; new loads go to ``history_root`` as
    ``_load_id`` partitions (a replayed load replaces its partition). Returns
    the check report and the rejected files.
    """
    result = ingest_responses(responses, history_root)
    loaded_postings, loaded_skills = sinks.read_history(responses.sparkSession, history_root)
    base_loads = loaded_postings.select("_load_id").distinct()
    postings = base_postings.join(base_loads, "_load_id", "left_anti").unionByName(loaded_postings)
    skills = base_skills.join(base_loads, "_load_id", "left_anti").unionByName(loaded_skills)
    checks = refresh_all(Relations(postings, skills, persist=True), out_root)
    return checks, result.rejected
