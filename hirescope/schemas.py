"""Schemas of the feed, the raw history and the staged relations.

Feed fields are always landed as text: the feed is loosely typed (a number
may arrive as a JSON number or a string, a list as a list or as JSON text),
so typing happens once, at staging, with null-on-failure casts.
"""

from pyspark.sql import types as T

# The 18 keys of a posting object that the loader keeps; all others are dropped.
FEED_FIELDS = [
    "id",
    "title",
    "date_posted",
    "organization",
    "linkedin_org_employees",
    "linkedin_org_url",
    "linkedin_org_industry",
    "linkedin_org_followers",
    "locations_raw",
    "employment_type",
    "seniority",
    "source",
    "directapply",
    "url",
    "ai_experience_level",
    "ai_key_skills",
    "ai_job_language",
    "ai_work_arrangement",
]

FEED_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])

# Column order of the raw postings history.
RAW_POSTING_COLUMNS = [
    "_row_id",
    "_load_id",
    "id",
    "title",
    "date_posted",
    "organization",
    "linkedin_org_employees",
    "linkedin_org_url",
    "linkedin_org_industry",
    "linkedin_org_followers",
    "employment_type",
    "seniority",
    "directapply",
    "url",
    "location_city",
    "ai_experience_level",
    "ai_job_language",
    "ai_work_arrangement",
    "source",
    "extraction_timestamp",
    "job_search_title",
    "job_search_location",
]

RAW_POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c == "extraction_timestamp" else T.StringType())
        for c in RAW_POSTING_COLUMNS
    ]
)

RAW_SKILLS_SCHEMA = T.StructType(
    [
        T.StructField("_parent_row_id", T.StringType()),
        T.StructField("_position", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("_load_id", T.StringType()),
    ]
)

LANDED_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("search_title", T.StringType()),
        T.StructField("search_location", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SEARCH_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("title_filter", T.StringType()),
        T.StructField("location_filter", T.StringType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("page_offset", T.IntegerType()),
    ]
)

# Staged postings: (staged name, raw column, staged type). The order is the
# column order of the staged relation.
STAGED_POSTING_FIELDS = [
    ("job_id", "id", "bigint"),
    ("job_title", "title", "string"),
    ("date_posted", "date_posted", "timestamp"),
    ("company_name", "organization", "string"),
    ("company_size", "linkedin_org_employees", "bigint"),
    ("company_industry", "linkedin_org_industry", "string"),
    ("company_url", "linkedin_org_url", "string"),
    ("company_followers", "linkedin_org_followers", "bigint"),
    ("employment_type", "employment_type", "string"),
    ("seniority_level", "seniority", "string"),
    ("direct_apply", "directapply", "boolean"),
    ("job_url", "url", "string"),
    ("job_location", "location_city", "string"),
    ("experience_level", "ai_experience_level", "string"),
    ("job_language", "ai_job_language", "string"),
    ("work_arrangement", "ai_work_arrangement", "string"),
    ("_row_id", "_row_id", "string"),
]

STAGED_POSTING_COLUMNS = [name for name, _, _ in STAGED_POSTING_FIELDS]
