"""How late data restates a monthly figure after it was published.

Rebuilding the warehouse once per month end would read the feeds over and over.
Here one pass gives every line the span of months in which it was the valid one:

* a policy's lines are reduced to the last one per landing month, and a running
  maximum over these months tells which copy was the latest at each month end;
* a company's snapshots are treated alike, so that the city in force on a day can be
  told as it was known at the end of that day's month.

Months are numbered from year 0 on, so that they can be compared and subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import fullmatch, rounded_total, totals
from stratum.plans.silver import COMPANY_ID_PATTERN, normalize_companies, normalize_policies, valid_policy


def month_number(day: "Column | str") -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _with_landing_month(feed: DataFrame) -> DataFrame:
    """The feed with its line number and landing month as one ``line_no``, which cleaning carries along."""
    return feed.withColumn("line_no", F.struct("line_no", month_number("landed_at").alias("landed")))


def policies_at_month_end(policy_feed: DataFrame) -> DataFrame:
    """Valid policies as known at the end of the month in which they start: company_id, day, premium_amount."""
    lines = normalize_policies(_with_landing_month(policy_feed)).where(F.col("policy_id").isNotNull())
    copy = F.struct(F.col("line_no.line_no").alias("line"), "company_id", "start_date", "premium_amount")
    last = lines.groupBy("policy_id", F.col("line_no.landed").alias("landed")).agg(F.max(copy).alias("copy"))
    by_month = Window.partitionBy("policy_id").orderBy("landed")
    known = last.select(
        F.max("copy").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("copy"),
        "landed", F.lead("landed").over(by_month).alias("until"),
    ).select("copy.*", "landed", "until")
    start = month_number("start_date")
    in_force = (F.col("landed") <= start) & (F.col("until").isNull() | (start < F.col("until")))
    return known.where(valid_policy() & in_force).select("company_id", F.col("start_date").cast("date").alias("day"), "premium_amount")


def cities_at_month_end(days: DataFrame, bronze_companies: DataFrame) -> DataFrame:
    """Add the ``city`` in force for each (company_id, day), as known at the end of that day's month.

    Companies unknown by then are left out.  A day before a company's first snapshot
    belongs to its first version.
    """
    lines = normalize_companies(_with_landing_month(bronze_companies))
    lines = lines.where(fullmatch("company_id", COMPANY_ID_PATTERN) & F.col("created_at").isNotNull())
    at = F.struct(F.col("created_at").alias("at"), F.col("line_no.line_no").alias("line"), "city")
    day = F.col("created_at").cast("date")
    # One row per company, day, landing month and wording, however often it was sent.
    snapshots = lines.groupBy("company_id", day.alias("day"), F.col("line_no.landed").alias("landed"), "name", "industry", "city").agg(F.max(at).alias("at"))
    wanted = days.select("company_id", "day", month_number("day").alias("month"))
    none = F.lit(None).cast(snapshots.schema["at"].dataType)
    own_month = month_number("day")
    # From the month after its day on, a snapshot stands for all earlier ones too.
    earlier = snapshots.groupBy("company_id", F.greatest(own_month + 1, "landed").alias("month")).agg(F.max("at").alias("earlier"))
    within = snapshots.where(F.col("landed") <= own_month).groupBy("company_id", "day").agg(F.max("at").alias("within"))
    line = (
        wanted.select("company_id", "month", "day", none.alias("earlier"), none.alias("within"), F.lit(True).alias("wanted"))
        .union(earlier.select("company_id", "month", F.lit(None).cast("date"), "earlier", none, F.lit(False)))
        .union(within.select("company_id", own_month, "day", none, "within", F.lit(False)))
    )
    by_month = Window.partitionBy("company_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy("company_id", "month").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("last", F.coalesce(F.max("within").over(by_day), F.max("earlier").over(by_month))).where("wanted")
    found = found.select("company_id", "day", "month", F.col("last.city").alias("city"))
    # Days before all snapshots: of the wordings known by then, the first, each placed where it was last sent that day.
    missing = found.where("city is null").select(F.col("company_id").alias("_company"), F.col("month").alias("_month")).distinct()
    known = missing.join(snapshots, (F.col("_company") == F.col("company_id")) & (F.col("landed") <= F.col("_month")))
    placed = known.groupBy("_company", "_month", "day", "name", "industry", "city").agg(F.max("at").alias("at"))
    first = placed.groupBy("_company", "_month").agg(F.min("at").alias("first"))
    joined = found.join(first, (F.col("company_id") == F.col("_company")) & (F.col("month") == F.col("_month")), "left")
    return joined.select("company_id", "day", F.coalesce("city", "first.city").alias("city")).where("city is not null")


def premium_restatement(policy_feed: DataFrame, bronze_companies: DataFrame, final: DataFrame) -> DataFrame:
    """Monthly premiums by city as published at month end beside their ``final`` figures (the premium mart)."""
    exact, rough = totals("premium_amount")
    per_day = policies_at_month_end(policy_feed).groupBy("company_id", "day").agg(exact.alias("exact"), rough.alias("rough"), F.count("*").alias("n"))
    placed = per_day.join(cities_at_month_end(per_day.select("company_id", "day"), bronze_companies), ["company_id", "day"])
    published = placed.groupBy("city", F.year("day").cast("smallint").alias("year"), F.month("day").cast("tinyint").alias("month")).agg(
        F.try_sum("exact").alias("exact"), F.sum("rough").alias("rough"), F.sum("n").alias("published_count"))
    published = published.select("city", "year", "month", rounded_total("exact", "rough").alias("published_premium"), "published_count")
    final = final.select("city", "year", "month", F.col("premium_sum").alias("final_premium"), F.col("policy_count").alias("final_count"))
    both = published.join(final, ["city", "year", "month"], "full").na.fill(0)
    cents = lambda c: F.col(c).try_cast("decimal(38,2)")
    change = F.coalesce((cents("final_premium") - cents("published_premium")).cast("double"), F.col("final_premium") - F.col("published_premium"))
    return both.select("city", "year", "month", "published_premium", "final_premium", change.alias("premium_change"),
                       F.col("published_count").cast("bigint").alias("published_count"), F.col("final_count").cast("bigint").alias("final_count"))
