"""Runnable jobs: each takes a session and the folder holding the tables.

``tables_dir`` holds ``raw_postings``, ``raw_skills``, ``landed_responses``,
``feed_lines`` and ``search_profiles`` (as ``<name>.parquet`` files or
folders). Each job returns a DataFrame; jobs that store tables write them
under a new folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.casts import month_start
from hirescope.operators import (
    approx,
    feed,
    graph,
    history,
    learning,
    marts,
    quality,
    reports,
    search,
    skills,
    staging,
)
from hirescope.plans import changes, compaction, ingest, refresh
from hirescope.plans.relations import Relations
from hirescope.schemas import FEED_FIELDS, RAW_POSTING_COLUMNS, STAGED_POSTING_COLUMNS
from hirescope.session import checkpointed, prepare_session, run_folder
from hirescope.sources import sinks, tables

log = logging.getLogger(__name__)

# Cut-off of postings_as_of: the end of the load of 2024-12-30 (UTC).
AS_OF_CUTOFF = "2024-12-30 23:59:59.999999"


def _rel(spark: SparkSession, tables_dir: str) -> Relations:
    return Relations.from_folder(spark, tables_dir)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_raw_postings(spark, tables_dir)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.spread(tables.read_landed_responses(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.spread(tables.read_feed_lines(spark, tables_dir))


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_search_profiles(spark, tables_dir)


# --- staging -----------------------------------------------------------------


def stage_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).postings


def stage_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).skills


def latest_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.latest_per_id(_raw(spark, tables_dir)).select(*RAW_POSTING_COLUMNS)


def postings_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged postings as they stood after the load of 2024-12-30."""
    raw = _raw(spark, tables_dir)
    cut = F.lit(AS_OF_CUTOFF).cast("timestamp")
    return staging.stage_postings(raw.filter(F.col("extraction_timestamp") <= cut))


# --- intermediate relations and marts ----------------------------------------


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).company_profiles


def daily_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).daily_postings


def join_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).joined_skills.select(
        "_row_id", "job_id", "job_title", "experience_level", "job_language", "skill"
    )


def posting_skill_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).posting_skill_sets


def unnest_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.unnest_skills(_rel(spark, tables_dir).posting_skill_sets)


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).skill_demand


def monthly_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).monthly_postings


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).monthly_trends


def industry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rel(spark, tables_dir).industry_summary


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.top_companies(_rel(spark, tables_dir).company_profiles, 10)


def hiring_company_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.hiring_company_count(_rel(spark, tables_dir).postings)


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions in all four reports, whose staged postings are stored once."""
    r = _rel(spark, tables_dir)
    r.postings = checkpointed(r.postings)
    industries = marts.industry_summary(r.company_profiles, with_names=False)
    return reports.order_report(r.daily_postings, r.monthly_trends, industries, r.skill_demand)


# --- reports ------------------------------------------------------------------


def weekly_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_postings(_rel(spark, tables_dir).postings)


def monthly_hiring_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_hiring_companies(_rel(spark, tables_dir).postings)


def location_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_postings(_rel(spark, tables_dir).postings)


def industry_monthly_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.industry_monthly_postings(_rel(spark, tables_dir).postings)


def posting_attribute_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.posting_attribute_mix(_rel(spark, tables_dir).postings)


def company_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_monthly_activity(_rel(spark, tables_dir).postings)


def company_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_monthly_trends(_rel(spark, tables_dir).postings)


def new_companies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_companies_by_month(_rel(spark, tables_dir).postings)


def company_profile_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_profile_splits(_rel(spark, tables_dir).company_profiles)


def industry_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.industry_ranking(_rel(spark, tables_dir).company_profiles)


def repost_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repost_candidates(_rel(spark, tables_dir).postings)


# --- saved searches -------------------------------------------------------------


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_postings(_rel(spark, tables_dir).postings, _searches(spark, tables_dir))


def search_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matches(spark, tables_dir).drop("page_limit", "page_offset")


def page_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    last = search.last_position(_searches(spark, tables_dir))
    return search.page_postings(_matches(spark, tables_dir), last)


def recent_posting_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.recent_posting_count(_rel(spark, tables_dir).postings, _searches(spark, tables_dir))


def recent_hiring_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.recent_hiring_companies(_rel(spark, tables_dir).postings, _searches(spark, tables_dir))


def search_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _rel(spark, tables_dir)
    matches = search.search_postings(r.postings, _searches(spark, tables_dir))
    return search.search_skill_demand(matches, r.joined_skills)


# --- checks -------------------------------------------------------------------


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_rel(spark, tables_dir).postings, "job_id")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _rel(spark, tables_dir)
    return quality.check_not_null(r.postings, r.skills)


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _rel(spark, tables_dir)
    return quality.check_relationship(r.raw_skills, "_parent_row_id", r.raw_postings, "_row_id")


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_freshness(_raw(spark, tables_dir))


def invalid_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_field_values(_raw(spark, tables_dir))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_counts(_rel(spark, tables_dir).postings)


def superseded_skill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _rel(spark, tables_dir)
    return history.superseded_skill_rows(r.skills, r.postings, r.raw_postings)


# --- raw history ----------------------------------------------------------------


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _rel(spark, tables_dir)
    return history.load_summary(r.raw_postings, r.raw_skills)


def posting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.posting_versions(_raw(spark, tables_dir))


def retracted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.retracted_postings(_raw(spark, tables_dir))


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.late_postings(_raw(spark, tables_dir))


def version_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.version_field_changes(_raw(spark, tables_dir))


def company_time_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.company_time_to_fill(_raw(spark, tables_dir))


def company_repost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.company_repost_rate(_raw(spark, tables_dir))


def duplicate_raw_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _rel(spark, tables_dir)
    return history.duplicate_raw_versions(r.raw_postings, r.raw_skills)


# --- skills ---------------------------------------------------------------------


def skill_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_demand_by_month(_rel(spark, tables_dir).asked_skills)


def skill_demand_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_demand_by(_rel(spark, tables_dir).asked_skills, "experience_level")


def skill_demand_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_demand_by(_rel(spark, tables_dir).asked_skills, "job_language")


def skill_demand_by_work_arrangement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_demand_by(_rel(spark, tables_dir).asked_skills, "work_arrangement")


def skill_demand_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_demand_by(_rel(spark, tables_dir).asked_skills, "job_location")


def industry_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_demand_by(_rel(spark, tables_dir).asked_skills, "company_industry")


def skill_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_month = skills.skill_demand_by_month(_rel(spark, tables_dir).asked_skills)
    return skills.skill_monthly_trends(by_month)


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_cooccurrence(_rel(spark, tables_dir).joined_skills)


def skill_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_pair_lift(_rel(spark, tables_dir).joined_skills)


def skill_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills.skill_variant_groups(_rel(spark, tables_dir).joined_skills)


def skill_cooccurrence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = skills.skill_cooccurrence(_rel(spark, tables_dir).joined_skills)
    edges = pairs.select(F.col("skill_a").alias("a"), F.col("skill_b").alias("b"), F.col("postings").alias("weight"))
    return graph.weighted_rank(edges).select(F.col("node").alias("skill"), "rank")


def tech_stacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more skills that one percent of postings ask for together."""
    return skills.tech_stacks(_rel(spark, tables_dir).joined_skills)


# --- approximate and sampled ------------------------------------------------------


def approx_daily_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_companies(_rel(spark, tables_dir).postings)


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_follower_quantiles(_rel(spark, tables_dir).company_profiles)


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.frequent_skills(_rel(spark, tables_dir).posting_skill_sets, 0.01)


def sample_postings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.hash_sample(_rel(spark, tables_dir).postings, 0.1, seed=20250101)


# --- graph and learning -----------------------------------------------------------


def company_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.company_identity_components(_rel(spark, tables_dir).postings)


def predict_experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _rel(spark, tables_dir)
    predictions, accuracy = learning.predict_experience_level(r.postings, r.joined_skills)
    log.warning("predict_experience_level: held-out accuracy %.4f", accuracy)
    return predictions


def title_similarity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.title_similarity_clusters(_rel(spark, tables_dir).postings)


# --- feed shaping -------------------------------------------------------------------


def scan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.scan_feed(_responses(spark, tables_dir))


def assign_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    el = feed.response_elements(_responses(spark, tables_dir))
    return feed.assign_row_id(el, "file_name", "record_pos").select(
        "file_name", F.col("record_pos").cast("int").alias("record_pos"), "_row_id"
    )


def feed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_report(_responses(spark, tables_dir))


def new_landed_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.new_landed_ids(_raw(spark, tables_dir), _responses(spark, tables_dir))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.clean_lines(_lines(spark, tables_dir))


def extract_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed.line_fields(_lines(spark, tables_dir))
    return lines.select("file_name", "line_no", feed.first_city(F.col("locations_raw")).alias("location_city"))


def first_employment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed.line_fields(_lines(spark, tables_dir))
    return lines.select(
        "file_name",
        "line_no",
        feed.first_string_element(F.col("employment_type")).alias("employment_type"),
    )


def split_skill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed.line_fields(_lines(spark, tables_dir))
    return feed.split_skill_rows(lines, ["file_name", "line_no"]).select(
        "file_name", "line_no", F.col("position").cast("int").alias("position"), "skill"
    )


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines, written to their own table and read back."""
    out = run_folder(spark, "quarantine")
    bad = feed.quarantine_lines(_lines(spark, tables_dir))
    return sinks.publish_table(bad, out, "quarantined_feed_lines")


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill posting lines reduced to the 18 kept fields, as text."""
    lines = feed.line_fields(_lines(spark, tables_dir))
    return lines.select("file_name", "line_no", *FEED_FIELDS)


def stamp_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posting objects stamped with their load id, extraction instant and search."""
    shaped = feed.shape_responses(_responses(spark, tables_dir))
    stamped = feed.stamp_load(
        shaped,
        feed.load_id(F.col("extracted_at")),
        F.col("extracted_at"),
        F.col("search_title"),
        F.col("search_location"),
    )
    return stamped.select(
        "file_name",
        F.col("record_pos").cast("int").alias("record_pos"),
        "_row_id",
        "_load_id",
        "extraction_timestamp",
        "job_search_title",
        "job_search_location",
    )


def split_child_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill lists of landed posting objects as child rows of their parent version."""
    _, child = feed.split_child_table(feed.shape_responses(_responses(spark, tables_dir)))
    return child


# --- the history over time --------------------------------------------------------------


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting's periods of unchanged content, to see what it said at any time."""
    return history.posting_history(_raw(spark, tables_dir))


def open_postings_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock of open postings week by week."""
    return history.open_postings_by_week(_raw(spark, tables_dir))


def weekly_mart_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industries, months and skills whose figures the latest week's loads moved."""
    r = _rel(spark, tables_dir)
    return changes.weekly_mart_changes(r.raw_postings, r.raw_skills)


def company_location_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local and national hirers: cities per company and the share of the busiest."""
    return reports.company_location_spread(_rel(spark, tables_dir).postings)


def company_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current entry per real company, whatever names and profiles it has used."""
    postings = checkpointed(_rel(spark, tables_dir).postings)
    return reports.company_directory(postings, graph.company_identity_components(postings))


# --- storage and pipelines -------------------------------------------------------------


def scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw postings history, read under its explicit schema."""
    return _raw(spark, tables_dir)


def append_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed loads to a new raw history; rows per load as stored."""
    root = run_folder(spark, "history")
    ingest.ingest_responses(_responses(spark, tables_dir), root)
    postings, skill_rows = sinks.read_history(spark, root)
    return ingest.load_counts(postings, skill_rows)


def compact_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite both raw tables without copies; the rows that each load now has."""
    r = _rel(spark, tables_dir)
    root = run_folder(spark, "compacted")
    return compaction.rows_by_load(*compaction.compact_history(r.raw_postings, r.raw_skills, root))


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose staged and intermediate relations to SQL; each view's row count, by SQL."""
    views = _rel(spark, tables_dir).views()
    sinks.publish_views(views)
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}" for name in views
        )
    )


def ingest_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed responses into a new raw history and return the loaded rows."""
    root = run_folder(spark, "history")
    result = ingest.ingest_responses(_responses(spark, tables_dir), root)
    rejected = result.rejected.count()
    log.warning("ingest_feed_batch: %d rejected response files", rejected)
    return result.postings


def replay_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed load twice; per-load counts must equal one ingest."""
    root = run_folder(spark, "history")
    responses = _responses(spark, tables_dir)
    ingest.ingest_responses(responses, root)
    ingest.ingest_responses(responses, root)
    postings, skill_rows = sinks.read_history(spark, root)
    return ingest.load_counts(postings, skill_rows)


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw history plus newly shaped loads that lack some columns."""
    raw = _raw(spark, tables_dir)
    # Stored, as finding the absent columns reads the parsed rows as well.
    shaped = checkpointed(feed.response_postings(feed.shape_responses(_responses(spark, tables_dir))))
    narrower = ingest.drop_absent_fields(shaped, [c for c in RAW_POSTING_COLUMNS if not c.startswith("_")])
    return ingest.evolve_schema(raw, narrower)


def merge_latest_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the landed loads into the current postings by raw id."""
    raw = _raw(spark, tables_dir)
    current = staging.latest_per_id(raw)
    landed = feed.response_postings(feed.shape_responses(_responses(spark, tables_dir)))
    return staging.type_postings(ingest.merge_latest(current, landed))


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "marts")
    return refresh.publish_marts(_rel(spark, tables_dir), out)


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "refresh")
    return refresh.refresh_all(Relations.from_folder(spark, tables_dir, persist=True), out)


def weekly_load_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    run = run_folder(spark, "weekly")
    r = Relations.from_folder(spark, tables_dir)
    checks, rejected = refresh.weekly_load_and_refresh(
        r.raw_postings,
        r.raw_skills,
        _responses(spark, tables_dir),
        os.path.join(run, "history"),
        os.path.join(run, "marts"),
    )
    log.warning("weekly run: %d rejected response files", rejected.count())
    return checks


def export_postings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(run_folder(spark, "export"), "postings_by_month")
    staged = _rel(spark, tables_dir).postings.withColumn("month_start", month_start("date_posted"))
    return sinks.export_partitioned(staged, out, "month_start").select(
        *STAGED_POSTING_COLUMNS, "month_start"
    )
