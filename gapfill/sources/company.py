"""Raw company records: parsing, validity and the latest profile per ticker.

A record's payload is JSON text. It is valid when it parses as one JSON
object; ``{}`` is valid and carries no attributes. Only three keys matter:
``marketCap`` (a whole number), ``sector`` and ``shortName``. JSON escapes are
decoded, so escaped and literal non-ASCII letters give the same string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The three payload keys the jobs use, with the column each one becomes.
PAYLOAD_KEYS = {"marketCap": "market_cap", "sector": "sector", "shortName": "company_name"}

_PAYLOAD_SCHEMA = "marketCap STRING, sector STRING, shortName STRING"


def payload_is_object(payload) -> Column:
    """True when the whole text is one JSON object.

    The parser stops after the first object. Text behind it shows once the
    payload stands inside another object, or inside a list.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    member = F.json_object_keys(F.concat(F.lit('{"a":'), p, F.lit("}")))
    element = F.json_object_keys(F.concat(F.lit('{"a":['), p, F.lit("]}")))
    return F.coalesce(F.json_object_keys(p).isNotNull() & (F.size(member) == 1) & element.isNotNull(), F.lit(False))


def whole_number(text) -> Column:
    """JSON number text as a bigint; fractions and exponents go through double."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.try_cast("bigint"), t.try_cast("double").try_cast("bigint"))


def parse_company_records(records: DataFrame) -> DataFrame:
    """Company records with a validity flag and the three attributes.

    Columns: fetch_id, ticker, fetched_at, valid, market_cap, sector,
    company_name. Attributes are NULL for invalid records and for keys that
    are absent or JSON null.
    """
    parsed = F.from_json(F.col("payload"), _PAYLOAD_SCHEMA)
    valid = payload_is_object("payload")
    return records.select(
        "fetch_id",
        "ticker",
        "fetched_at",
        valid.alias("valid"),
        F.when(valid, whole_number(parsed["marketCap"])).alias("market_cap"),
        F.when(valid, parsed["sector"]).alias("sector"),
        F.when(valid, parsed["shortName"]).alias("company_name"),
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object, kept aside unused."""
    return records.where(~payload_is_object("payload")).select("fetch_id", "ticker", "fetched_at", "payload")


def company_profile_latest(records: DataFrame) -> DataFrame:
    """Each ticker's attributes from its latest valid record.

    Latest is the largest fetched_at, ties going to the larger fetch_id.
    One row per ticker with a valid record: ticker, fetch_id, fetched_at,
    market_cap, sector, company_name. Records per ticker are few (one per
    fetch), so the per-ticker ranking window stays small.
    """
    parsed = parse_company_records(records).where("valid")
    w = Window.partitionBy("ticker").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (
        parsed.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("ticker", "fetch_id", "fetched_at", "market_cap", "sector", "company_name")
    )


def company_attributes(records: DataFrame) -> DataFrame:
    """ticker, market_cap, sector, company_name of the latest valid record."""
    return company_profile_latest(records).select("ticker", "market_cap", "sector", "company_name")


def company_as_of(sessions: DataFrame, records: DataFrame, at: Column) -> DataFrame:
    """Each (ticker, date) with its ticker's latest valid record fetched no later than ``at``.

    Sessions and records of a ticker are put in one order of time, and each
    session takes the last record before it. One without a record keeps NULLs.
    """
    names = ["fetch_id", "fetched_at", "market_cap", "sector", "company_name"]
    known = parse_company_records(records).where("valid and fetched_at is not null")
    known = known.select("ticker", F.col("fetched_at").alias("_at"), F.struct(*names).alias("_record"))
    line = sessions.select("ticker", "date", at.alias("_at")).unionByName(known, allowMissingColumns=True)
    order = Window.partitionBy("ticker").orderBy("_at", F.col("date").isNotNull(), "_record.fetch_id")
    latest = F.last("_record", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return line.withColumn("_record", latest).where("date is not null").select("ticker", "date", *(f"_record.{c}" for c in names))


def company_payload_audit(records: DataFrame) -> DataFrame:
    """Classify each record: 'invalid', 'empty', 'partial' or 'complete'.

    missing_keys lists, sorted by name, those of marketCap, sector and
    shortName that are absent or JSON null; all three for 'empty' and
    'invalid' records.
    """
    keys = F.when(payload_is_object("payload"), F.json_object_keys(F.col("payload")))
    parsed = F.from_json(F.col("payload"), _PAYLOAD_SCHEMA)
    names = sorted(PAYLOAD_KEYS)
    missing = F.filter(
        F.array(*[F.when(parsed[k].isNull() | keys.isNull(), F.lit(k)) for k in names]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(keys.isNull(), "invalid")
        .when(F.size(keys) == 0, "empty")
        .when(F.size(missing) > 0, "partial")
        .otherwise("complete")
    )
    return records.select("fetch_id", "ticker", status.alias("status"), missing.alias("missing_keys"))
