"""The six listing entities, described as data.

Each entity names its feed, the key its raw table merges on, the key its
processed and dimension tables merge on, and its surrogate key. The generic
loaders in this package read these specs instead of repeating one notebook per
entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from ..sources.feeds import COMPANY_FEED, DESCRIPTION_FEED, JOB_FEED, LOCATION_FEED, SALARY_FEED, SKILL_FEED, FeedSchema

SOURCE_FILE = "source_file"
INGESTION_DATE = "ingestion_date"
PROCESSED_DATE = "processed_date"
LAST_UPDATED = "last_updated_at"


@dataclass(frozen=True)
class Entity:
    name: str
    feed: FeedSchema
    feed_key: tuple[str, ...]
    natural_key: tuple[str, ...]
    surrogate: str
    # Processed rows are replaced per parent (all rows of a delivered parent at once).
    parent_key: tuple[str, ...] | None = None

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def processed_table(self) -> str:
        return f"processed_{self.name}"

    @property
    def dim_table(self) -> str:
        return f"dim_{self.name}"

    @property
    def replace_key(self) -> tuple[str, ...]:
        """The processed-table key whose rows a refresh replaces together."""
        return self.parent_key or self.natural_key


COMPANIES = Entity("companies", COMPANY_FEED, ("comp_no",), ("company_id",), "dim_company_key")
DESCRIPTIONS = Entity("descriptions", DESCRIPTION_FEED, ("job_no",), ("job_id",), "dim_description_key")
JOBS = Entity(
    "jobs",
    JOB_FEED,
    ("job_no", "comp_no", "loc_no", "sal_no"),
    ("job_id", "company_id", "location_id", "salary_id"),
    "dim_job_key",
)
LOCATIONS = Entity("locations", LOCATION_FEED, ("loc_no",), ("location_id",), "dim_location_key")
SALARIES = Entity("salaries", SALARY_FEED, ("sal_no",), ("salary_id",), "dim_salary_key")
SKILLS = Entity("skills", SKILL_FEED, ("job_id",), ("job_id", "skill"), "dim_skill_key", parent_key=("job_id",))

ENTITIES: dict[str, Entity] = {e.name: e for e in (COMPANIES, DESCRIPTIONS, JOBS, LOCATIONS, SALARIES, SKILLS)}
