"""The staged and intermediate relations of one refresh, built once.

``Relations`` wires the operators together the way the nightly refresh does:
raw tables -> staged postings and skills -> intermediate relations -> marts.
Each attribute is a lazy DataFrame; staged postings can be persisted because
most relations read them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import marts, staging
from hirescope.session import prepare_session
from hirescope.sources import tables


@dataclass
class Relations:
    raw_postings: DataFrame
    raw_skills: DataFrame
    persist: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, persist: bool = False) -> "Relations":
        prepare_session(spark)
        return cls(
            tables.read_raw_postings(spark, root), tables.read_raw_skills(spark, root), persist
        )

    @cached_property
    def postings(self) -> DataFrame:
        df = staging.stage_postings(self.raw_postings)
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist else df

    @cached_property
    def skills(self) -> DataFrame:
        return staging.stage_skills(self.raw_skills)

    @cached_property
    def company_profiles(self) -> DataFrame:
        return marts.company_profiles(self.postings)

    @cached_property
    def daily_postings(self) -> DataFrame:
        return marts.daily_postings(self.postings)

    @cached_property
    def joined_skills(self) -> DataFrame:
        """Skill rows of latest versions, with posting month and industry along."""
        return marts.join_skills(self.postings, self.skills, ["date_posted", "company_industry"])

    @cached_property
    def asked_skills(self) -> DataFrame:
        """Each skill of a latest version once, with the columns that demand is broken down by."""
        keys = ["date_posted", "company_industry", "work_arrangement", "job_location"]
        # Parquet files state their row counts, so counting reads no column.
        once = staging.distinct_skills(self.skills, self.raw_skills.count())
        # Postings are small on disk but not in memory, so they must not be broadcast.
        return marts.join_skills(self.postings, once.hint("merge"), keys)

    @cached_property
    def posting_skill_sets(self) -> DataFrame:
        return marts.posting_skill_sets(self.joined_skills)

    @cached_property
    def monthly_postings(self) -> DataFrame:
        return marts.monthly_postings(self.daily_postings)

    @cached_property
    def monthly_trends(self) -> DataFrame:
        return marts.monthly_trends(self.monthly_postings)

    @cached_property
    def industry_summary(self) -> DataFrame:
        return marts.industry_summary(self.company_profiles)

    @cached_property
    def skill_demand(self) -> DataFrame:
        return marts.skill_demand(self.posting_skill_sets)

    def views(self) -> dict[str, DataFrame]:
        """Staged and intermediate relations, exposed to SQL without storing them."""
        return {
            "postings": self.postings,
            "skills": self.skills,
            "company_profiles": self.company_profiles,
            "daily_postings": self.daily_postings,
            "posting_skill_sets": self.posting_skill_sets,
        }

    def marts(self) -> dict[str, DataFrame]:
        """The three stored marts."""
        return {
            "industry_summary": self.industry_summary,
            "monthly_trends": self.monthly_trends,
            "skill_demand": self.skill_demand,
        }

    def release(self) -> None:
        if self.persist and "postings" in self.__dict__:
            self.postings.unpersist()
