"""End-to-end news pipeline: land fetched articles, ingest them into bronze and build one typed row per article."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.text import comma_pieces
from siltline.functions.times import clock_or_now
from siltline.operators.dedup import latest_per_key
from siltline.operators.formats import get_payload_column
from siltline.operators.layers import LayeredTable
from siltline.operators.quality import add_quarantine_metadata, split_by_contract
from siltline.operators.rescue import IS_CORRUPT
from siltline.plans.news.bronze import NewsBronze
from siltline.plans.news.landing import land_articles
from siltline.session import run_concurrently
from siltline.sources.batch_table import BATCH_ID, BatchTable
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import ArchiveFeed, load
from siltline.sources.landing import FileFeed, UnionFeed, LandingFolder
from siltline.streaming.fold import append_batch_layer

_LANDING_ORDER = ["_source_modified_at", "_source_file"]


class NewsMedallion:
    """The news tables in a namespace. Bronze ingests from the pipeline's landing folder and any ``other_feeds``.

    ``silver`` keeps the whole record that landed last for each article; ``landings`` counts how often it landed.
    """

    def __init__(self, namespace: Namespace, *other_feeds: FileFeed):
        spark = self.spark = namespace.spark
        self.bronze = NewsBronze(namespace)
        self.landing = LandingFolder(
            spark, namespace.landing_path(self.bronze.name), per_line=True
        )
        self.quarantine = BatchTable(spark, namespace.table_path("quarantined_news"))
        deduplicate = partial(
            latest_per_key,
            keys=["article_id"],
            order=["run_no", *_LANDING_ORDER],
            landings=F.sum("landings"),
        )
        self.silver = LayeredTable(
            spark, namespace.table_path("articles"), ["article_id"], deduplicate
        )
        self._feed = UnionFeed((*other_feeds, self.landing))

    def run(
        self,
        run_no: int,
        responses: DataFrame | None = None,
        quota: int | None = None,
        max_files: int | None = None,
        clock: datetime | None = None,
    ) -> None:
        """Land up to ``quota`` articles from any ``responses``, ingest new files and merge the new rows into silver.

        Run numbers must be ascending. A run that finds no new files leaves all tables unchanged.
        """
        clock = clock_or_now(clock)
        if responses is not None:
            land_articles(responses, self.landing.path, quota=quota, clock=clock)
        self.bronze.ingest(self._feed, max_files)
        run_concurrently(
            self.spark, lambda: self._quarantine(clock), lambda: self._merge(run_no)
        )
        self.silver.flatten(clock)

    def _quarantine(self, clock: datetime) -> None:
        rejected = add_quarantine_metadata(
            self._split_new_rows(self.quarantine.last_batch)[1], clock
        ).drop(BATCH_ID)
        self.quarantine.create_if_absent(rejected.schema)
        if self.quarantine.last_batch < (last_batch := self.bronze.table.last_batch):
            self.quarantine.append(rejected, last_batch)

    def _merge(self, run_no: int) -> None:
        fields = self.bronze.fields(
            "id", "headline", "category", "_schema_phase", "datetime", "related"
        )
        epoch_seconds = F.when(
            F.col("datetime").rlike(r"\A[0-9]{1,11}\z"),
            F.col("datetime").try_cast("bigint"),
        )
        updates = (
            self._split_new_rows(self.silver.last_batch)[0]
            .select(*fields, *_LANDING_ORDER)
            .select(
                F.col("id").alias("article_id"),
                F.lit(run_no).alias("run_no"),
                F.lit(1).cast("bigint").alias("landings"),
                "headline",
                "category",
                "_schema_phase",
                F.timestamp_seconds(epoch_seconds).alias("published_at"),
                F.nullif(
                    F.array_join(F.sort_array(comma_pieces("related")), ","), F.lit("")
                ).alias("symbols"),
                *_LANDING_ORDER,
            )
        )
        self.silver.create_if_absent(updates.schema)
        bronze = self.bronze.table
        append_batch_layer(
            self.silver,
            updates,
            bronze.last_batch,
            bronze.growth_since(self.silver.last_batch),
        )

    def _split_new_rows(self, after_batch_id: int) -> tuple[DataFrame, DataFrame]:
        is_missing_id = (
            ~F.col(IS_CORRUPT)
            & get_payload_column(self.bronze.schemas.latest(), "id").isNull()
        )
        violations = {"unreadable": F.col(IS_CORRUPT), "missing_id": is_missing_id}
        return split_by_contract(self.bronze.table.read(after_batch_id), violations)


def news_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the archived files, then on the captured API responses, and return the silver articles."""
    medallion = NewsMedallion(
        Namespace.scratch(spark, "news"), ArchiveFeed(spark, data_dir, "news_files")
    )
    medallion.run(1)
    medallion.run(2, load(spark, data_dir, "news_responses"))
    return medallion.silver.read().drop(*_LANDING_ORDER)
