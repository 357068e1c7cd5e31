"""Load the rankings and the directory into catalog tables, and build the summary that joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.variants import variant_to_map, get_text_field
from siltline.operators.formats import CsvFiles, parse_batch
from siltline.operators.joins import join_skewed
from siltline.session import run_concurrently
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import load
from siltline.sources.responses import explode_response_elements

HOME_COUNTRY = "Poland"

# Declared column types of a ranking file. Ranks are strings because they may be tied (=17) or banded (601-610).
RANKING_TYPES = {
    "Institution_Name": "string",
    "Location": "string",
    "SIZE": "string",
    "RANK_2025": "string",
    "RANK_2024": "string",
    "Academic_Reputation_Score": "double",
}

# Fractional parts of scores are summed as integers scaled by this many decimal places, the precision of a double.
_SCORE_SCALE = 15


def load_rankings(
    files: DataFrame,
    namespace: Namespace,
    table: str = "rankings",
    infer_types: bool = False,
) -> DataFrame:
    """Overwrite a catalog table with the records of all ranking files, including undeclared columns."""
    records = parse_batch(
        files.select("file_name", "file_text"), CsvFiles(RANKING_TYPES, infer_types)
    )
    return namespace.overwrite(table, records, replace_schema=True)


def parse_directory_entries(responses: DataFrame) -> DataFrame:
    """Return one row per JSON object in the directory API responses, with its first domain and web page."""
    return (
        explode_response_elements(responses)
        .filter(variant_to_map("element").isNotNull())
        .select(
            "request_id",
            "country",
            F.col("element_no").alias("entry_no"),
            get_text_field("element", "$.name").alias("institution_name_api"),
            get_text_field("element", "$.domains[0]").alias("domain"),
            get_text_field("element", "$.web_pages[0]").alias("web_page"),
        )
    )


def load_directory(
    responses: DataFrame, namespace: Namespace, table: str = "directory"
) -> DataFrame:
    """Overwrite a catalog table, including its schema, with the directory entries."""
    return namespace.overwrite(
        table, parse_directory_entries(responses), replace_schema=True
    )


def summarize_by_size(
    rankings: DataFrame, directory: DataFrame, country: str
) -> DataFrame:
    """Return the row count and mean score per institution size for a country's rankings joined to the directory.

    Duplicate names on both sides would fan out the join, so each side is pre-aggregated by name. The mean uses
    integer arithmetic, which makes rounding half up to two decimal places exact. Only scores that overflow the
    decimal type, from 1e23 up, are summed as doubles.
    """
    score = F.col("Academic_Reputation_Score")
    decimal_score = score.try_cast(f"decimal(38, {_SCORE_SCALE})")
    integer_part = F.floor(decimal_score)
    scaled_fraction = (
        F.pmod(decimal_score, F.lit(1)).cast(f"decimal({_SCORE_SCALE}, {_SCORE_SCALE})")
        * 10**_SCORE_SCALE
    )
    ranking_totals = (
        rankings.filter(F.col("Location") == country)
        .groupBy(F.col("Institution_Name").alias("name"), F.col("SIZE").alias("size"))
        .agg(
            F.count("*").alias("records"),
            F.count(score).alias("scores"),
            F.sum(integer_part.cast("decimal(38, 0)")).alias("wholes"),
            F.sum(scaled_fraction.cast("decimal(38, 0)")).alias("fractions"),
            F.sum(F.when(decimal_score.isNull(), score)).alias("beyond_decimals"),
        )
    )
    entry_counts = (
        directory.filter(F.col("country") == country)
        .groupBy(F.col("institution_name_api").alias("name"))
        .agg(F.count("*").alias("entries"))
    )
    sum_columns = ("wholes", "fractions", "beyond_decimals")
    totals = (
        join_skewed(ranking_totals, entry_counts, ["name"])
        .groupBy("size")
        .agg(
            F.expr("sum(records * entries) AS university_count"),
            *(
                F.expr(f"coalesce(sum({name} * entries), 0) AS {name}")
                for name in sum_columns
            ),
            F.expr(
                "CAST(nullif(sum(scores * entries), 0) AS decimal(20, 0)) AS scores"
            ),
        )
    )
    # Use two-step long division to avoid decimal overflow. Round to two places, with ties away from zero.
    division_steps = {
        "per_cent": f"scores * {10 ** (_SCORE_SCALE - 2)}",
        "rest": f"wholes % scores * {10**_SCORE_SCALE} + fractions",
        "excess": "pmod(rest, per_cent)",
        "cents": "(wholes - wholes % scores) / scores * 100 + (rest - excess) div per_cent",
        "mean": "double((cents + int(2 * excess > per_cent OR 2 * excess = per_cent AND cents >= 0)) / 100)",
    }
    for name, expression in division_steps.items():
        totals = totals.withColumn(name, F.expr(expression))
    return totals.selectExpr(
        "size",
        "mean + beyond_decimals / scores AS avg_academic_score",
        "university_count",
    )


def run_summary_job(
    files: DataFrame,
    responses: DataFrame,
    namespace: Namespace,
    country: str = HOME_COUNTRY,
    rankings_table: str = "rankings",
    directory_table: str = "directory",
    summary_table: str = "university_summary",
) -> DataFrame:
    """Load the rankings and directory tables, then recompute and overwrite the summary table."""
    namespace.create_if_absent()
    rankings, directory = run_concurrently(
        namespace.spark,
        lambda: load_rankings(files, namespace, rankings_table),
        lambda: load_directory(responses, namespace, directory_table),
    )
    return namespace.overwrite(
        summary_table, summarize_by_size(rankings, directory, country)
    )


def rankings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rankings table and read back its typed records."""
    rankings = load_rankings(
        load(spark, data_dir, "ranking_files"), Namespace.scratch(spark, "universities")
    )
    return rankings.selectExpr(
        "file_name",
        "Institution_Name AS institution_name",
        "Location AS location",
        "SIZE AS size",
        "RANK_2025 AS rank_2025",
        "RANK_2024 AS rank_2024",
        "Academic_Reputation_Score AS academic_score",
    )


def directory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directory table and read back its entries."""
    responses = load(spark, data_dir, "directory_responses")
    return load_directory(responses, Namespace.scratch(spark, "universities")).drop(
        "country"
    )


def university_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary by size of the home country's ranked institutions that have a directory match."""
    files = load(spark, data_dir, "ranking_files")
    responses = load(spark, data_dir, "directory_responses")
    return run_summary_job(files, responses, Namespace.scratch(spark, "universities"))
