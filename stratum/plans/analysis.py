"""Analyses over the Gold star schema.

Facts are aggregated on their own keys first (map-side partial aggregation)
and only the aggregated rows are joined to the dimensions.  A company that
receives a large share of all reviews therefore never concentrates rows in one
task, and the joins see one row per key instead of one row per review.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import half_up_mean_2, rounded_total, totals, week_start
from stratum.functions.numbers import EXACT_BELOW
from stratum.operators.joins import lookup_join
from stratum.operators.ranking import rank_within
from stratum.plans.gold import Gold


def _month_of(date_key: str = "date_key") -> F.Column:
    return (F.col(date_key) / 100).cast("bigint")


def _year_month(yyyymm: str = "_ym") -> list[F.Column]:
    return [
        (F.col(yyyymm) / 100).cast("bigint").cast("smallint").alias("year"),
        (F.col(yyyymm) % 100).cast("tinyint").alias("month"),
    ]


def _key_to_date(date_key: str = "date_key") -> F.Column:
    k = F.col(date_key)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("bigint") % 100).cast("int"), (k % 100).cast("int"))


def _rating_totals(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"), F.count("*").alias("review_count")
    )


def _exact_mean() -> F.Column:
    return F.col("rating_sum") / F.col("review_count")


def _versions(gold: Gold, *cols: str) -> DataFrame:
    return gold.dim_company.select("company_key", *cols)


# --------------------------------------------------------------------------- review volume


def daily_review_counts(gold: Gold) -> DataFrame:
    """Per review day and channel: review_count and exact mean rating."""
    per_key = _rating_totals(gold.fact_review, "date_key", "channel_key")
    return per_key.join(gold.dim_channel, "channel_key").select(
        _key_to_date().alias("review_day"),
        "channel_name",
        F.col("review_count").cast("bigint").alias("review_count"),
        _exact_mean().alias("avg_rating"),
    )


def rating_distribution_by_channel(gold: Gold) -> DataFrame:
    """Per channel and star rating: review_count."""
    per_key = gold.fact_review.groupBy("channel_key", "rating").agg(F.count("*").alias("review_count"))
    return per_key.join(gold.dim_channel, "channel_key").select("channel_name", "rating", "review_count")


def review_volume_by_iso_week(gold: Gold) -> DataFrame:
    """Reviews per ISO week, labelled by ISO week-year, week number and Monday."""
    per_day = gold.fact_review.groupBy("date_key").agg(F.count("*").alias("n"))
    days = per_day.select(_key_to_date().alias("d"), "n")
    monday = week_start("d")
    return (
        days.groupBy(
            F.year(F.date_add(monday, 3)).cast("int").alias("iso_year"),
            F.weekofyear("d").cast("int").alias("iso_week"),
            monday.alias("week_start"),
        )
        .agg(F.sum("n").cast("bigint").alias("review_count"))
    )


def weekday_rating_profile(gold: Gold) -> DataFrame:
    """Per English weekday name: review_count and mean rating rounded half up."""
    per_day = _rating_totals(gold.fact_review, "date_key")
    named = per_day.join(gold.dim_date.select("date_key", "weekday_name"), "date_key")
    totals = named.groupBy("weekday_name").agg(
        F.sum("review_count").alias("n"), F.sum("rating_sum").alias("s")
    )
    return totals.select("weekday_name", F.col("n").cast("bigint").alias("review_count"),
                         half_up_mean_2("s", "n").alias("avg_rating"))


# --------------------------------------------------------------------------- by company attributes


def monthly_avg_rating_by_city(gold: Gold) -> DataFrame:
    """Per city at review time, calendar year and month: rounded mean rating and count."""
    per_key = _rating_totals(gold.fact_review.withColumn("_ym", _month_of()), "company_key", "_ym")
    totals = (
        per_key.join(_versions(gold, "city"), "company_key")
        .groupBy("city", "_ym")
        .agg(F.sum("rating_sum").alias("s"), F.sum("review_count").alias("n"))
    )
    return totals.select("city", *_year_month(), half_up_mean_2("s", "n").alias("avg_rating"),
                         F.col("n").cast("bigint").alias("review_count"))


def channel_mix_by_industry_month(gold: Gold) -> DataFrame:
    """Per industry at review time, year, month and channel: review_count."""
    per_key = gold.fact_review.groupBy("company_key", _month_of().alias("_ym"), "channel_key").agg(
        F.count("*").alias("n")
    )
    joined = per_key.join(_versions(gold, "industry"), "company_key").join(gold.dim_channel, "channel_key")
    return joined.groupBy("industry", "_ym", "channel_name").agg(F.sum("n").cast("bigint").alias("review_count")).select(
        "industry", *_year_month(), "channel_name", "review_count"
    )


def _premium_totals() -> list[F.Column]:
    exact, rough = totals("premium_amount")
    return [exact.alias("_sum"), rough.alias("_rough")]


def premium_by_status_month(gold: Gold) -> DataFrame:
    """Per policy status and start month: exact premium sum rounded half up, and policy count."""
    per_key = gold.fact_policy_premium.groupBy("status_key", _month_of().alias("_ym")).agg(
        *_premium_totals(), F.count("*").alias("n")
    )
    return per_key.join(gold.dim_policy_status, "status_key").select(
        "status", *_year_month(), rounded_total("_sum", "_rough").alias("premium_sum"),
        F.col("n").cast("bigint").alias("policy_count"),
    )


def policy_status_mix_by_industry(gold: Gold) -> DataFrame:
    """Per industry at policy start and status: policy_count and its share of the industry."""
    per_key = gold.fact_policy_premium.groupBy("company_key", "status_key").agg(F.count("*").alias("n"))
    joined = per_key.join(_versions(gold, "industry"), "company_key").join(gold.dim_policy_status, "status_key")
    counts = joined.groupBy("industry", "status").agg(F.sum("n").cast("bigint").alias("policy_count"))
    industry_total = F.sum("policy_count").over(Window.partitionBy("industry"))
    return counts.select("industry", "status", "policy_count", (F.col("policy_count") / industry_total).alias("share"))


def premium_share_by_city(gold: Gold) -> DataFrame:
    """Per city at policy start: policy_count, rounded premium sum and share of all premiums."""
    per_key = gold.fact_policy_premium.groupBy("company_key").agg(
        *_premium_totals(), F.count("*").alias("n")
    )
    per_city = per_key.join(_versions(gold, "city"), "company_key").groupBy("city").agg(
        F.try_sum("_sum").alias("_sum"), F.sum("_rough").alias("_rough"), F.sum("n").cast("bigint").alias("policy_count")
    )
    # Exact sums don't depend on the order of rows; doubles are left for what is too large for them.
    exact, rough = per_city.agg(F.try_sum("_sum").cast("double")).scalar(), per_city.agg(F.sum("_rough")).scalar()
    share = F.when(rough < EXACT_BELOW, F.col("_sum").cast("double") / exact).otherwise(F.col("_rough") / rough)
    return per_city.select(
        "city", "policy_count", rounded_total("_sum", "_rough").alias("premium_sum"), share.alias("share")
    )


def policy_lapse_by_prior_rating(gold: Gold, days: int = 90) -> DataFrame:
    """Lapse rate of policies by their company's mean rating in the ``days`` days before the policy's start.

    Reviews and policies of a company form one sequence of days, and a window that
    ends the day before looks back from each.  Both are first reduced to one row per
    company and day, so a window holds at most one row per calendar day and a policy
    counts once however many reviews precede it.
    """
    company = _versions(gold, "company_id")
    lapsed = gold.fact_policy_premium.join(F.broadcast(gold.dim_policy_status.where("status = 'lapsed'").select("status_key", F.lit(1).alias("lapsed"))), "status_key", "left")
    policies = lapsed.groupBy("company_key", "date_key").agg(F.count("*").alias("policies"), F.count("lapsed").alias("lapsed"))
    reviews = _rating_totals(gold.fact_review, "company_key", "date_key")
    both = reviews.unionByName(policies, allowMissingColumns=True).join(company, "company_key")
    per_day = both.groupBy("company_id", "date_key").agg(*[F.sum(c).alias(c) for c in ("rating_sum", "review_count", "policies", "lapsed")])
    before = Window.partitionBy("company_id").orderBy(F.unix_date(_key_to_date())).rangeBetween(-days, -1)
    seen = per_day.select("policies", "lapsed", F.sum("rating_sum").over(before).alias("s"), F.sum("review_count").over(before).alias("n"))
    # Half up to one decimal in whole numbers: floor((20 s + n) / 2 n) / 10.
    rated = seen.where("policies > 0").withColumn("prior_rating", F.expr("if(n > 0, ((20 * s + n) div (2 * n)) / 10D, null)"))
    counts = rated.groupBy("prior_rating").agg(F.sum("policies").alias("policy_count"), F.sum("lapsed").alias("lapsed_count"))
    return counts.select("prior_rating", "policy_count", "lapsed_count", (F.col("lapsed_count") / F.col("policy_count")).alias("lapse_rate"))


def policy_lapse_rate_by_industry_month(gold: Gold) -> DataFrame:
    """Share of lapsed policies by the company's industry at policy start, per start month."""
    per_key = gold.fact_policy_premium.groupBy("company_key", "status_key", _month_of().alias("_ym")).agg(F.count("*").alias("n"))
    named = per_key.join(_versions(gold, "industry"), "company_key").join(gold.dim_policy_status, "status_key")
    counts = named.groupBy("industry", "_ym").agg(F.sum("n").alias("policy_count"), F.sum(F.when(F.col("status") == "lapsed", F.col("n")).otherwise(0)).alias("lapsed_count"))
    return counts.select("industry", *_year_month(), "policy_count", "lapsed_count", (F.col("lapsed_count") / F.col("policy_count")).alias("lapse_rate"))


# --------------------------------------------------------------------------- per company


def _company_totals(gold: Gold) -> DataFrame:
    """Per company_id (over all its versions): rating_sum and review_count."""
    per_key = _rating_totals(gold.fact_review, "company_key")
    return per_key.join(_versions(gold, "company_id"), "company_key").groupBy("company_id").agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("review_count").alias("review_count")
    )


def company_rating_rank_in_industry(gold: Gold, min_reviews: int = 5) -> DataFrame:
    """Companies with at least ``min_reviews`` reviews ranked by exact mean within their current industry.

    Equal means share a rank and the next rank skips.  The ranking never puts
    a whole industry in one task (see ``rank_within``).
    """
    totals = _company_totals(gold).where(F.col("review_count") >= min_reviews)
    current = gold.dim_company.where("is_current").select("company_id", "industry")
    scored = totals.join(current, "company_id").select(
        "industry", "company_id", F.col("review_count").cast("bigint").alias("review_count"),
        _exact_mean().alias("avg_rating"),
    )
    return rank_within(scored, "industry", "avg_rating", "rank").select(
        "industry", "company_id", "review_count", "avg_rating", "rank"
    )


def first_last_review_per_company(gold: Gold) -> DataFrame:
    """Per reviewed company: first and last review day, review_count and active_days."""
    per_key = gold.fact_review.groupBy("company_key").agg(
        F.min("date_key").alias("lo"), F.max("date_key").alias("hi"), F.count("*").alias("n")
    )
    per_company = per_key.join(_versions(gold, "company_id"), "company_key").groupBy("company_id").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").cast("bigint").alias("review_count")
    )
    first, last = _key_to_date("lo"), _key_to_date("hi")
    return per_company.select(
        "company_id", first.alias("first_review_day"), last.alias("last_review_day"), "review_count",
        (F.datediff(last, first) + 1).cast("int").alias("active_days"),
    )


def company_review_summary(gold: Gold) -> DataFrame:
    """Per company: current attributes with all-time review and premium totals."""
    reviews = _company_totals(gold)
    per_key = gold.fact_policy_premium.groupBy("company_key").agg(
        *_premium_totals(), F.count("*").alias("n")
    )
    policies = per_key.join(_versions(gold, "company_id"), "company_key").groupBy("company_id").agg(
        F.try_sum("_sum").alias("_sum"), F.sum("_rough").alias("_rough"), F.sum("n").alias("policy_count")
    )
    current = gold.dim_company.where("is_current").select("company_id", "name", "city", "industry")
    out = current.join(reviews, "company_id", "left").join(policies, "company_id", "left")
    return out.select(
        "company_id", "name", "city", "industry",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        half_up_mean_2("rating_sum", "review_count").alias("avg_rating"),
        F.coalesce(F.col("policy_count"), F.lit(0)).cast("bigint").alias("policy_count"),
        rounded_total("_sum", "_rough").alias("premium_sum"),
    )


def review_counts_by_version(gold: Gold) -> DataFrame:
    """Per company version (versions without reviews included): review_count and exact mean."""
    per_key = _rating_totals(gold.fact_review, "company_key")
    joined = _versions(gold, "company_id").join(per_key, "company_key", "left")
    return joined.select(
        "company_key", "company_id",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        _exact_mean().alias("avg_rating"),
    )


def review_company_as_of(gold: Gold) -> DataFrame:
    """Every fact review with the name, city and industry of the version valid on its day."""
    versions = gold.dim_company.select("company_key", "company_id", F.col("name").alias("company_name"), "city", "industry")
    joined = gold.fact_review.join(versions, "company_key").join(gold.dim_channel, "channel_key")
    return joined.select(
        "event_id", _key_to_date().alias("review_day"), "company_id", "company_name", "city", "industry",
        "channel_name", "rating",
    )


def rolling_90d_company_rating(gold: Gold, days: int = 90) -> DataFrame:
    """Per company and review day: reviews dated day - ``days`` .. day, count and exact mean.

    Reviews are first reduced to one row per (company, day), so each company's
    window holds at most one row per calendar day however many reviews it has.
    """
    per_key = _rating_totals(gold.fact_review, "company_key", "date_key")
    per_day = per_key.join(_versions(gold, "company_id"), "company_key").groupBy(
        "company_id", _key_to_date().alias("review_day")
    ).agg(F.sum("rating_sum").alias("s"), F.sum("review_count").alias("n"))
    ordinal = F.datediff(F.col("review_day"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("company_id").orderBy(ordinal).rangeBetween(-days, 0)
    return per_day.select(
        "company_id", "review_day",
        F.sum("n").over(w).cast("bigint").alias("review_count_91d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_rating_91d"),
    )


def top_companies_as_of(gold: Gold, as_of: dt.date, days: int = 90, limit: int = 20, min_reviews: int = 5) -> DataFrame:
    """The top-company ranking for the window as_of - ``days`` .. as_of."""
    in_window = gold.dim_date.where(F.col("date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))
    recent = gold.fact_review.join(in_window.select("date_key"), "date_key", "left_semi")
    return _rank_recent(gold, recent, limit, min_reviews)


def _rank_recent(gold: Gold, recent: DataFrame, limit: int, min_reviews: int) -> DataFrame:
    per_key = _rating_totals(recent, "company_key")
    groups = (
        per_key.join(gold.dim_company.select("company_key", "company_id", F.col("name").alias("company_name")), "company_key")
        .groupBy("company_id", "company_name")
        .agg(F.sum("rating_sum").alias("s"), F.sum("review_count").alias("n"))
        .where(F.col("n") >= min_reviews)
    )
    ranked = groups.select(
        "company_id", "company_name", half_up_mean_2("s", "n").alias("avg_rating_90d"),
        F.col("n").cast("bigint").alias("review_count_90d"),
    )
    return ranked.orderBy(
        F.col("avg_rating_90d").desc(), F.col("review_count_90d").desc(), "company_id", "company_name"
    ).limit(limit)


# --------------------------------------------------------------------------- company dimension views


def current_companies(gold: Gold) -> DataFrame:
    return gold.dim_company.where("is_current").select("company_id", "company_key", "name", "city", "industry", "valid_from")


def companies_as_of(gold: Gold, as_of: dt.date) -> DataFrame:
    """Each company's version valid on ``as_of`` (empty same-day intervals never match)."""
    d = F.lit(as_of)
    valid = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d <= F.col("valid_to")))
    return gold.dim_company.where(valid).select("company_id", "company_key", "name", "city", "industry")


def company_version_counts(gold: Gold) -> DataFrame:
    return gold.dim_company.groupBy("company_id").agg(
        F.count("*").cast("bigint").alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("current_valid_from"),
    )


def company_change_log(gold: Gold) -> DataFrame:
    """One row per tracked attribute that differs from the company's previous version."""
    w = Window.partitionBy("company_id").orderBy("valid_from", "company_key")
    attrs = ("name", "city", "industry")
    with_prev = gold.dim_company.select(
        "company_key", "company_id", "valid_from", *attrs, *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attrs],
        F.row_number().over(w).alias("_pos"),
    )
    changes = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"_prev_{a}").alias("old_value"), F.col(a).alias("new_value"))
        for a in attrs
    ])
    exploded = with_prev.where(F.col("_pos") > 1).select("company_key", "company_id", "valid_from", F.explode(changes).alias("c"))
    return exploded.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        "company_key", "c.attribute", "company_id", "valid_from", "c.old_value", "c.new_value"
    )


# --------------------------------------------------------------------------- approximate


def approx_distinct_companies_by_channel_month(gold: Gold, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per channel and month.

    Up to a million company versions are sent to the facts, which are then neither
    shuffled nor sorted: each task reduces its own to one sketch per group.
    """
    keys = gold.fact_review.select("company_key", "channel_key", _month_of().alias("_ym"))
    versions = _versions(gold, "company_id")
    named = lookup_join(keys, versions, "company_key", "company_key", ["company_id"])
    joined = lookup_join(named, gold.dim_channel, "channel_key", "channel_key", ["channel_name"])
    return joined.groupBy("channel_name", "_ym").agg(
        F.approx_count_distinct("company_id", rsd).cast("double").alias("companies_estimate")
    ).select("channel_name", *_year_month(), "companies_estimate")


def approx_premium_quantiles_by_city(gold: Gold, accuracy: int = 10000) -> DataFrame:
    """Per city at policy start: exact count and approximate median and 90th percentile premium.

    ``percentile_approx`` returns premiums of the group whose rank error is at
    most policy_count / accuracy.
    """
    joined = gold.fact_policy_premium.select("company_key", "premium_amount").join(_versions(gold, "city"), "company_key")
    q = F.percentile_approx("premium_amount", [0.5, 0.9], accuracy)
    return joined.groupBy("city").agg(F.count("*").cast("bigint").alias("policy_count"), q.alias("_q")).select(
        "city", "policy_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_reviewed_companies(gold: Gold, share: float = 0.01) -> DataFrame:
    """Companies receiving at least ``share`` of all reviews, with exact counts.

    Counting per company is one partially aggregated pass, so the answer is
    exact; the threshold list is at most 1 / share companies long.
    """
    totals = _company_totals(gold)
    n = gold.fact_review.agg(F.count("*")).scalar()
    return totals.where(F.col("review_count") >= n * share).select(
        "company_id", F.col("review_count").cast("bigint").alias("review_count"),
        (F.col("review_count") / n).alias("share"),
    )


# --------------------------------------------------------------------------- reviews and premiums side by side


def _activity(gold: Gold, *attributes: str) -> DataFrame:
    """Reviews and premiums per company, calendar month and the given version attributes; zero or null where there is nothing."""
    exact, rough = _premium_totals()
    reviews = _rating_totals(gold.fact_review, "company_key", _month_of().alias("_ym"))
    policies = gold.fact_policy_premium.groupBy("company_key", _month_of().alias("_ym")).agg(exact, rough, F.count("*").alias("policy_count"))
    both = reviews.unionByName(policies, allowMissingColumns=True).join(_versions(gold, "company_id", *attributes), "company_key")
    month = F.make_date((F.col("_ym") / 100).cast("int"), (F.col("_ym") % 100).cast("int"), F.lit(1)).alias("month_start")
    return both.groupBy("company_id", *attributes, month).agg(*_activity_sums())


def _activity_sums() -> list[F.Column]:
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rating_sum", "review_count", "policy_count")]
    return [*counts, F.try_sum("_sum").alias("_sum"), F.sum("_rough").alias("_rough")]


def review_premium_cube(gold: Gold) -> DataFrame:
    """Reviews and premiums by industry, city and month with all subtotals; null in one of the three stands for all its values."""
    cube = _activity(gold, "industry", "city").cube("industry", "city", "month_start")
    cells = cube.agg(*_activity_sums(), F.count_distinct("company_id").alias("company_count"))
    return cells.where("review_count + policy_count > 0").select(
        "industry", "city", "month_start", "review_count", half_up_mean_2("rating_sum", "review_count").alias("avg_rating"),
        "policy_count", rounded_total("_sum", "_rough").alias("premium_sum"), "company_count",
    )


def fact_company_month(gold: Gold) -> DataFrame:
    """Every company's reviews and premiums in each month of the calendar and up to its end, quiet months included."""
    months = gold.dim_date.agg(F.trunc(F.min("date"), "month").alias("low"), F.max("date").alias("high"))
    low, high = months.select("low").scalar(), months.select("high").scalar()
    # A company's versions follow each other without gaps, so one of them holds on each month's last day.
    versions = _versions(gold, "company_id", "valid_from", "valid_to")
    grid = versions.withColumn("month_start", F.explode(F.sequence(low, high, F.expr("interval 1 month"))))
    last = F.last_day("month_start")
    grid = grid.where((F.col("valid_from") <= last) & (F.col("valid_to").isNull() | (last <= F.col("valid_to"))))
    joined = grid.join(_activity(gold), ["company_id", "month_start"], "left")
    to_date = Window.partitionBy("company_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    amount = lambda exact, rough: F.coalesce(rounded_total(exact, rough), F.lit(0.0))
    summed = joined.withColumns({"_sum_to_date": F.try_sum("_sum").over(to_date), "_rough_to_date": F.sum("_rough").over(to_date)})
    return summed.select(
        "company_id", "month_start", F.col("company_key").cast("bigint").alias("company_key"),
        count("review_count").alias("review_count"), count("rating_sum").alias("rating_sum"), count("policy_count").alias("policy_count"),
        amount("_sum", "_rough").alias("premium_sum"), F.sum(count("review_count")).over(to_date).alias("reviews_to_date"),
        F.sum(count("rating_sum")).over(to_date).alias("rating_sum_to_date"), F.sum(count("policy_count")).over(to_date).alias("policies_to_date"),
        amount("_sum_to_date", "_rough_to_date").alias("premium_to_date"),
    )
