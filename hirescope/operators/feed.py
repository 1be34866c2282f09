"""Shaping feed text into raw history rows.

Two landing formats are handled:

* response files: one JSON array of posting objects per request, seen as
  ``(file_name, body, ...)`` rows;
* JSON Lines backfill exports: one posting object per line, seen as
  ``(file_name, line_no, line)`` rows.

Every step is a narrow, per-row transformation (no shuffle): delete escaped
lone surrogates from the JSON text, check its shape, parse the 18 kept keys
as text, reduce the list-valued fields, and split the skill list into child
rows keyed by the parent's surrogate key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_fields import (
    feed_fields,
    feed_skills,
    first_city,
    first_string_element,
    hold_decimals,
    is_json_array,
    is_json_object,
    object_elements,
    object_message,
    read_field,
)
from hirescope.functions.text import delete_lone_surrogates, stable_key
from hirescope.schemas import FEED_FIELDS, RAW_POSTING_COLUMNS


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluating it once per row.

    A plain filter is pushed below the projections under it, and Catalyst
    inlines their expressions into the condition: a shape test of cleaned JSON
    text would then clean and parse a whole response body again for every
    place the text is referenced (over twenty times for the file report).
    Here the test is computed in a projection, where common subexpressions are
    shared, and rows are kept by a generator that yields the row when the test
    holds and nothing otherwise; the optimizer does not move a generator's
    condition below the projection it reads.
    """
    cols = df.columns
    tested = df.select("*", F.coalesce(condition, F.lit(False)).alias("_keep"))
    return tested.select(F.inline(F.when(F.col("_keep"), F.array(F.struct(*cols)))))


def load_id(ts: Column) -> Column:
    """Load id of an extraction instant: ``<unix seconds>.<six-digit micros>``."""
    us = F.unix_micros(ts)
    return F.format_string("%d.%06d", F.floor(us / 1_000_000), F.pmod(us, F.lit(1_000_000)))


def read_bodies(responses: DataFrame) -> DataFrame:
    """One row per element of each response body, and one for a body without elements.

    Adds ``record_pos`` (0-based), ``record`` (the JSON text of an element that is
    an object, cleaned and with decimals held, else NULL) and ``reason``: why the
    body was rejected, NULL if it is a JSON array. Each body is read once for both.
    """
    clean = responses.withColumn("_clean", delete_lone_surrogates(F.col("body")))
    graded = clean.withColumn("_objects", object_elements(F.col("_clean")))
    records = F.zip_with(
        F.from_json(hold_decimals(F.col("_clean")), "array<string>"),
        "_objects",
        lambda text, is_object: F.struct(F.when(is_object, text).alias("record")),
    )
    listed = F.col("_objects").isNotNull()
    message = F.concat(F.lit("service error: "), object_message(F.col("_clean")))
    reason = F.when(~listed, F.coalesce(message, F.lit("body is not a JSON array")))
    return (
        graded.withColumn("_records", F.when(listed, records))
        .withColumn("reason", reason)
        .select(*[c for c in responses.columns if c != "body"], "reason", F.posexplode_outer("_records").alias("record_pos", "_r"))
        .select("*", F.col("_r.record").alias("record"))
        .drop("_r")
    )


def response_elements(responses: DataFrame) -> DataFrame:
    """The elements of ``read_bodies``; bodies that are no JSON array give no rows."""
    return read_bodies(responses).filter(F.col("record_pos").isNotNull()).drop("reason")


def scan_feed(responses: DataFrame) -> DataFrame:
    """Landed responses to one row per array element with the 18 kept fields as text.

    An element that is no object has no fields, so all of them are NULL.
    """
    el = response_elements(responses).withColumn("_f", feed_fields(F.col("record")))
    fields = [read_field(F.col(f"_f.{c}")).alias(c) for c in FEED_FIELDS]
    return el.select("file_name", F.col("record_pos").cast("int").alias("record_pos"), *fields)


def assign_row_id(elements: DataFrame, *key_cols: str) -> DataFrame:
    """Add a deterministic ``_row_id`` from the record's position in the landing.

    The key depends only on where the record was landed (for example file and
    position), never on the business id or on partitioning.
    """
    return elements.withColumn("_row_id", stable_key(*[F.col(c) for c in key_cols]))


def feed_file_report(responses: DataFrame) -> DataFrame:
    """Each landed file as loaded, empty or rejected, with its record count."""
    clean = delete_lone_surrogates(F.col("body"))
    is_array = is_json_array(clean)
    n = F.when(is_array, F.json_array_length(clean))
    return responses.select(
        "file_name",
        "extracted_at",
        F.when(is_array & (n > 0), "loaded").when(is_array, "empty").otherwise("rejected").alias("status"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("records"),
        object_message(clean).alias("message"),
    )


def project_fields(records: DataFrame, text_col: str) -> DataFrame:
    """Add the 18 kept feed fields as text columns parsed from ``text_col``.

    Every other key of the object is dropped; a kept key that is absent or
    JSON null reads as NULL, so objects with fewer keys still fit. The skill
    list also comes as an array, in ``skill_list``.
    """
    return (
        records.withColumn("_f", feed_fields(F.col(text_col)))
        .select("*", *[read_field(F.col(f"_f.{c}")).alias(c) for c in FEED_FIELDS])
        .withColumn("skill_list", feed_skills(F.col(text_col)))
        .drop("_f")
    )


def stamp_load(
    records: DataFrame,
    load: Column,
    extracted_at: Column,
    search_title: Column,
    search_location: Column,
) -> DataFrame:
    """Add the load's columns: ``_load_id``, extraction instant and search parameters."""
    return records.withColumns(
        {
            "_load_id": load,
            "extraction_timestamp": extracted_at,
            "job_search_title": search_title,
            "job_search_location": search_location,
        }
    )


def raw_posting_rows(
    shaped: DataFrame,
    load: Column,
    extracted_at: Column,
    search_title: Column,
    search_location: Column,
) -> DataFrame:
    """Raw postings columns from records carrying the feed fields and ``_row_id``.

    ``location_city`` is the first location's city and ``employment_type`` the
    first listed type; ``locations_raw`` and ``ai_key_skills`` leave the row.
    """
    exprs = {
        "location_city": first_city(F.col("locations_raw")),
        "employment_type": first_string_element(F.col("employment_type")),
    }
    stamped = stamp_load(shaped, load, extracted_at, search_title, search_location)
    return stamped.select(*[exprs.get(c, F.col(c)).alias(c) for c in RAW_POSTING_COLUMNS])


def split_skill_rows(shaped: DataFrame, key_cols: list[str], keep_parents: bool = False) -> DataFrame:
    """One child row per element of ``skill_list``: keys, ``position``, ``skill``.

    Repeats and NULL elements are kept; an empty, absent or NULL list gives no rows,
    or with ``keep_parents`` one row without a position.
    """
    split = F.posexplode_outer if keep_parents else F.posexplode
    return shaped.select(*key_cols, split("skill_list").alias("position", "skill"))


def raw_skill_rows(shaped: DataFrame, load: Column) -> DataFrame:
    """Raw skill rows linked to their parent version by ``_parent_row_id``."""
    return split_skill_rows(shaped.withColumn("_load", load), ["_row_id", "_load"]).select(
        F.col("_row_id").alias("_parent_row_id"),
        F.col("position").cast("int").alias("_position"),
        F.col("skill").alias("value"),
        F.col("_load").alias("_load_id"),
    )


def shape_bodies(responses: DataFrame) -> DataFrame:
    """``read_bodies`` with the kept fields and a row id, so postings and rejected files come from one pass."""
    return assign_row_id(project_fields(read_bodies(responses), "record"), "file_name", "record_pos")


def shape_responses(responses: DataFrame) -> DataFrame:
    """Posting objects of array bodies with fields and a row id per element."""
    return shaped_objects(shape_bodies(responses))


def shaped_objects(shaped: DataFrame) -> DataFrame:
    """The posting objects among shaped bodies."""
    return shaped.filter(F.col("record").isNotNull())


def rejected_files(responses: DataFrame) -> DataFrame:
    """Files whose body is not a JSON array, with the reason."""
    return rejected_bodies(read_bodies(responses))


def rejected_bodies(read: DataFrame) -> DataFrame:
    """``rejected_files`` of bodies that have been read, or shaped, already."""
    return read.filter(F.col("reason").isNotNull()).select("file_name", "extracted_at", "reason")


def response_postings(shaped: DataFrame) -> DataFrame:
    return raw_posting_rows(
        shaped,
        load_id(F.col("extracted_at")),
        F.col("extracted_at"),
        F.col("search_title"),
        F.col("search_location"),
    )


def response_skills(shaped: DataFrame) -> DataFrame:
    return raw_skill_rows(shaped, load_id(F.col("extracted_at")))


def split_child_table(shaped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split shaped landed objects into parent posting rows and child skill rows.

    The skill list leaves the parent; each element becomes a child row keyed
    by the parent's ``_row_id`` and its position.
    """
    return response_postings(shaped), response_skills(shaped)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Each JSON line with escaped lone surrogates deleted; other lines stay as they are."""
    clean = delete_lone_surrogates(F.col("line"))
    return lines.withColumn("line", F.when(is_json_object(clean), clean).otherwise(F.col("line")))


def line_status(line: Column) -> Column:
    """'posting', 'empty' (blank) or 'malformed' for a JSON Lines line.

    The JSON test comes first: Spark shares the parsed text among the parts of
    a first condition, but parses it again for each part of a later one.
    """
    return (
        F.when(is_json_object(delete_lone_surrogates(line)), "posting")
        .when(F.coalesce(line, F.lit("")).rlike(r"^\s*$"), "empty")
        .otherwise("malformed")
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become postings: blank, or not one complete JSON object.

    Lines that have their status in ``reason`` already are not graded again.
    """
    graded = lines if "reason" in lines.columns else lines.withColumn("reason", line_status(F.col("line")))
    return where_once(graded.select("file_name", "line_no", "reason", "line"), F.col("reason") != "posting")


def posting_lines(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object, with their cleaned text, decimals held, as ``_text``."""
    clean = lines.withColumn("_text", delete_lone_surrogates(F.col("line")))
    return where_once(clean, is_json_object(F.col("_text"))).withColumn("_text", hold_decimals(F.col("_text")))


def graded_lines(lines: DataFrame) -> DataFrame:
    """All lines with their status as ``reason``; only postings have a ``_text``, as in ``posting_lines``."""
    graded = lines.withColumns(
        {"_text": delete_lone_surrogates(F.col("line")), "reason": line_status(F.col("line"))}
    )
    return graded.withColumn("_text", F.when(F.col("reason") == "posting", hold_decimals(F.col("_text"))))


def shape_lines(lines: DataFrame, every_line: bool = False) -> DataFrame:
    """Posting lines with their fields and a row id per distinct line of a file.

    Identical lines of one file share a row id (a repeated export line is the
    same version); different lines or files never do. With ``every_line`` the
    other lines stay, without fields, and ``reason`` tells them apart, so
    postings and quarantined lines come from one pass.
    """
    clean = graded_lines(lines) if every_line else posting_lines(lines)
    return assign_row_id(project_fields(clean, "_text"), "file_name", "line")


def line_fields(lines: DataFrame) -> DataFrame:
    """Posting lines with their 18 fields (no row id), for per-field reports."""
    clean = posting_lines(lines)
    return project_fields(clean, "_text")
