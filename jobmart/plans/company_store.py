"""A stored type 2 company history that each delivery updates, and postings joined to it as delivered."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import SCD2_CURRENT, SCD2_END, SCD2_START, scd2
from ..session import scratch_folder
from ..sources.feeds import FILE_DATE
from ..sources.tables import read_table, read_text, rewrite_table, write_text
from .backfill import Deliveries, Snapshot, with_lineage
from .cleanse import cleanse_companies
from .entities import ENTITIES
from .history import HISTORY_COLUMNS, TRACKED, company_history


@dataclass(frozen=True)
class CompanyStore:
    """The history under ``path``. Any session can open it and go on where the last one ended."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame | None:
        return read_table(self.spark, self.path)

    def loaded_through(self) -> dt.date | None:
        """The last delivery in the history; kept beside the table, after it is stored."""
        text = read_text(self.spark, f"{self.path}_through.json")
        return dt.date.fromisoformat(json.loads(text)) if text else None

    def _done(self, day: dt.date) -> None:
        write_text(self.spark, f"{self.path}_through.json", json.dumps(day.isoformat()))

    def begin(self, d: Deliveries, upto: dt.date) -> None:
        """Store the history of all deliveries up to a day in one pass. Only for a first load."""
        if self.loaded_through():
            raise ValueError(f"{self.path} holds a history already; update it")
        feed = {"company_feed": d.feed(ENTITIES["companies"], upto)}
        past = company_history(Deliveries(self.spark, feed, d.fixes, d.label), tracked=True)
        rewrite_table(self.spark, past, self.path, [SCD2_CURRENT])
        self._done(upto)

    def update(self, d: Deliveries) -> list[dt.date]:
        """Merge each delivery after the last one in the history, in order; returns their dates.

        A delivery merged twice changes nothing, so a stopped update is simply run again.
        """
        last = self.loaded_through()
        days = [x for x in d.dates(["company_feed"]) if last is None or x > last]
        for day in days:
            if self.loaded_through() is None:
                self.begin(d, day)
                continue
            rows = d.feed(ENTITIES["companies"]).filter(F.col(FILE_DATE) == F.lit(day))
            rows = cleanse_companies(with_lineage(rows, ENTITIES["companies"], d.label)).select(*HISTORY_COLUMNS)
            merged = scd2(self.read().select(*HISTORY_COLUMNS, SCD2_START, SCD2_END, SCD2_CURRENT), rows, ["company_id"], day, TRACKED)
            rewrite_table(self.spark, merged, self.path, [SCD2_CURRENT])
            self._done(day)
        return days


def companies_as_delivered(postings: DataFrame, history: DataFrame) -> DataFrame:
    """Each posting with its company's versions in force at the start of its ``ingestion_date``.

    A posting without one keeps a row with NULL. Versions are looked up once per company and
    day, so an agency's many postings spread over their days.
    """
    days = postings.select("company_id", "ingestion_date").dropna().distinct()
    start = F.col("ingestion_date").cast("timestamp")
    in_force = (F.col(SCD2_START) <= start) & (F.col(SCD2_END).isNull() | (F.col(SCD2_END) > start))
    facts = ["company_name", "industry", "company_size", "founded_year", SCD2_START]
    found = days.join(history.select("company_id", *facts, SCD2_END), "company_id").filter(in_force).drop(SCD2_END)
    return postings.select("job_id", "company_id", "ingestion_date").join(found, ["company_id", "ingestion_date"], "left").select(
        "job_id", "company_id", "ingestion_date", *facts
    )


def posting_company_as_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Postings with their companies as delivered: the stored history begins with all but the last two deliveries and takes those as updates."""
    layers = Snapshot(spark, root)
    path = f"{scratch_folder(spark, 'companies')}/history"
    days = layers.d.dates(["company_feed"])
    CompanyStore(spark, path).begin(layers.d, days[-3:][0])
    # Nothing but the path connects this store with the one before.
    later = CompanyStore(spark, path)
    later.update(layers.d)
    return companies_as_delivered(layers.processed("jobs"), later.read())
