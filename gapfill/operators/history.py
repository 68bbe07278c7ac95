"""Versioned company profiles: consecutive records of a ticker with the same
sector and short name form one version (NULL equal to NULL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = (
    "ticker", "version", "valid_from", "valid_to", "sector", "company_name", "market_cap", "is_current",
)


def profile_versions(parsed: DataFrame) -> DataFrame:
    """History of valid parsed records (see sources.company.parse_company_records).

    Records are ordered per ticker by fetched_at, then fetch_id; a new
    version starts whenever sector or company name differs from the
    previous record. The result depends only on the set of records, not on
    how they were batched or ordered on arrival.
    """
    w = Window.partitionBy("ticker").orderBy("fetched_at", "fetch_id")
    changed = ~(
        F.lag("sector").over(w).eqNullSafe(F.col("sector"))
        & F.lag("company_name").over(w).eqNullSafe(F.col("company_name"))
    ) | (F.row_number().over(w) == 1)
    numbered = parsed.withColumn("_change", changed.cast("int")).withColumn(
        "version", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    order = F.struct("fetched_at", "fetch_id")
    versions = numbered.groupBy("ticker", "version").agg(
        F.min("fetched_at").alias("valid_from"),
        F.first("sector").alias("sector"),
        F.first("company_name").alias("company_name"),
        F.max_by("market_cap", order).alias("market_cap"),
    )
    wv = Window.partitionBy("ticker").orderBy("version")
    return versions.withColumn("valid_to", F.lead("valid_from").over(wv)).select(
        "ticker", "version", "valid_from", "valid_to", "sector", "company_name", "market_cap",
        F.col("valid_to").isNull().alias("is_current"),
    )
