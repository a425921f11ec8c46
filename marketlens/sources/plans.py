"""Trade plan files: plan date and kind from the file name, latest plan selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.tickers import strict_ticker

PLAN_DATE_PATTERN = r"trade_plan_(\d{4}-\d{2}-\d{2})"


def with_plan_date(plans: DataFrame) -> DataFrame:
    """Add ``plan_date`` (parsed from the name), ``enriched`` and a strict ``ticker``."""
    return plans.withColumns({
        "plan_date": F.try_to_date(F.regexp_extract(F.col("plan_file"), PLAN_DATE_PATTERN, 1), "yyyy-MM-dd"),
        "enriched": F.col("plan_file").contains("_enriched"),
        "ticker": strict_ticker(F.col("ticker")),
    })


def plain_plans(plans: DataFrame) -> DataFrame:
    """Rows of plain (not enriched) plan files with a parsed date."""
    return with_plan_date(plans).where(~F.col("enriched") & F.col("plan_date").isNotNull())


def latest_plain_plan(plans: DataFrame) -> DataFrame:
    """Rows of the plain plan file with the greatest date in its name (never by name order)."""
    plain = plain_plans(plans)
    last = plain.select(F.max("plan_date")).scalar()
    return plain.where(F.col("plan_date") == last)


def plan_versions(plans: DataFrame) -> DataFrame:
    """Plan rows with a version order: by date, and an enriched file after its plain file."""
    return with_plan_date(plans).where(F.col("plan_date").isNotNull()).withColumn(
        "version", F.struct(F.col("plan_date"), F.col("enriched").cast("int"), F.col("plan_file"))
    )
