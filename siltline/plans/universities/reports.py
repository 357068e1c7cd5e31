"""Reports computed directly from the ranking files and the directory API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.text import first_number, plain_decimal
from siltline.functions.variants import get_text_field, variant_as_type, get_typed_field
from siltline.operators.dedup import first_per_key, top_per_key
from siltline.operators.fuzzy import edit_distance_join
from siltline.operators.graph import with_component
from siltline.operators.inference import csv_column_types
from siltline.operators.joins import join_many_to_many, join_skewed
from siltline.plans.universities.tables import HOME_COUNTRY, parse_directory_entries
from siltline.sources.csv_text import cell, parse_csv_records
from siltline.sources.datasets import load
from siltline.sources.responses import explode_response_elements
from siltline.sources.workspace import materialize


def parse_ranking_records(files: DataFrame) -> DataFrame:
    """Parse the declared columns of each ranking record, keeping its source ``file_name`` and ``line_no``."""
    return parse_csv_records(files).select(
        "file_name",
        "line_no",
        cell("Location").alias("location"),
        cell("Institution_Name").alias("institution_name"),
        cell("RANK_2025").alias("rank_2025"),
        cell("RANK_2024").alias("rank_2024"),
        cell("SIZE").alias("size"),
        plain_decimal(cell("Academic_Reputation_Score")).alias("academic_score"),
    )


def join_rankings_with_directory(
    files: DataFrame, responses: DataFrame, country: str
) -> DataFrame:
    """Join a country's ranking records to its directory entries on exact institution name (many-to-many)."""
    records = parse_ranking_records(files).filter(F.col("location") == country)
    entries = parse_directory_entries(
        responses.filter(F.col("country") == country)
    ).selectExpr(
        "institution_name_api AS institution_name",
        "institution_name_api",
        "domain",
        "web_page",
    )
    joined = join_many_to_many(
        materialize(records), materialize(entries), ["institution_name"]
    )
    return joined.drop("file_name", "line_no", "location")


def get_top_rank_gains(files: DataFrame, per_country: int) -> DataFrame:
    """Return each country's top institutions by rank gain. A tied or banded rank is parsed as its first number."""
    rank_columns = {name: first_number(name) for name in ("rank_2024", "rank_2025")}
    rank_gains = (
        parse_ranking_records(files)
        .withColumns(rank_columns)
        .select("location", "institution_name", *rank_columns)
        .filter(
            "location IS NOT NULL AND institution_name IS NOT NULL AND rank_2024 > rank_2025"
        )
        .distinct()
        .withColumn("places_gained", F.expr("rank_2024 - rank_2025"))
    )
    order_by = [F.desc("places_gained"), "rank_2025", "institution_name"]
    top_gains = top_per_key(rank_gains, ["location"], order_by, per_country, "mover_no")
    return top_gains.select(
        "location", "mover_no", "institution_name", *rank_columns, "places_gained"
    )


def fuzzy_match_directory_names(
    files: DataFrame, responses: DataFrame, limit: int
) -> DataFrame:
    """Return ranked institutions missing from their country's directory, each with its closest fuzzy match, if any.

    Names are trimmed and lowercased before comparison, and match if their edit distance is at most ``limit``.
    """
    directory_names = materialize(
        explode_response_elements(responses)
        .select(
            F.col("country").alias("location"),
            get_text_field("element", "$.name").alias("institution_name"),
        )
        .distinct()
    )
    join_keys = directory_names.columns
    normalized_name = F.lower(F.trim("institution_name"))
    ranked_names = parse_ranking_records(files).select(*join_keys).dropna().distinct()
    unmatched = materialize(
        ranked_names.join(directory_names, join_keys, "left_anti").withColumn(
            "probe", normalized_name
        )
    )
    name_lookup = directory_names.groupBy(
        "location", normalized_name.alias("candidate")
    ).agg(F.min("institution_name").alias("matched_name"))

    candidates = edit_distance_join(
        unmatched,
        directory_names.withColumn("probe", normalized_name),
        ["location"],
        "probe",
        limit,
    )
    best_matches = first_per_key(
        candidates.join(name_lookup, ["location", "candidate"]),
        ["location", "probe"],
        ["edit_distance", "matched_name"],
    )
    return unmatched.join(best_matches, ["location", "probe"], "left").select(
        *join_keys, "matched_name", "edit_distance"
    )


def group_institutions_by_domain(responses: DataFrame) -> DataFrame:
    """Group directory names into institutions, as connected components of names that share a domain.

    Each name is linked only to the owner (the lexicographically smallest name) of each of its domains, so a widely
    shared domain adds one edge per name rather than one per pair.
    """
    entries = explode_response_elements(responses).select(
        get_typed_field("element", "$.name", "string").alias("institution_name"),
        F.explode_outer(
            F.try_variant_get("element", "$.domains", "array<variant>")
        ).alias("domain"),
    )
    domain = F.nullif(
        F.lower(F.trim(variant_as_type(F.col("domain"), "string"))), F.lit("")
    )
    name_domains = materialize(
        entries.filter("institution_name IS NOT NULL")
        .withColumn("domain", domain)
        .distinct()
    )
    domain_owners = materialize(
        name_domains.dropna()
        .groupBy("domain")
        .agg(F.min("institution_name").alias("owner"))
    )
    edges = (
        join_skewed(name_domains, domain_owners, ["domain"])
        .selectExpr("institution_name AS a", "owner AS b")
        .filter("a != b")
    )

    # Each domain has exactly one owner, so summing the per-owner counts gives a group's distinct domain count.
    domain_counts = domain_owners.groupBy(F.col("owner").alias("institution_name")).agg(
        F.count("*").alias("owned")
    )
    vertices = (
        name_domains.select("institution_name")
        .distinct()
        .join(domain_counts, "institution_name", "left")
    )
    components = materialize(with_component(vertices, "institution_name", edges))
    component_stats = components.groupBy("component").agg(
        F.min("institution_name").alias("group_name"),
        F.count("*").alias("group_size"),
        F.coalesce(F.sum("owned"), F.lit(0)).alias("domain_count"),
    )
    return join_skewed(components.drop("owned"), component_stats, ["component"]).drop(
        "component"
    )


def rankings_directory_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home country's ranked institutions with their domain and web page."""
    files = load(spark, data_dir, "ranking_files")
    responses = load(spark, data_dir, "directory_responses")
    return join_rankings_with_directory(files, responses, HOME_COUNTRY)


def rankings_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type across all ranking files and report on its non-numeric values."""
    return csv_column_types(load(spark, data_dir, "ranking_files"))


def rankings_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five institutions per country with the largest year-over-year rank gains."""
    return get_top_rank_gains(load(spark, data_dir, "ranking_files"), per_country=5)


def rankings_near_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return institutions with no exact match, each with the closest directory name within two edits, if any."""
    files = load(spark, data_dir, "ranking_files")
    responses = load(spark, data_dir, "directory_responses")
    return fuzzy_match_directory_names(files, responses, limit=2)


def directory_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each directory name to an institution based on shared domains."""
    return group_institutions_by_domain(load(spark, data_dir, "directory_responses"))
