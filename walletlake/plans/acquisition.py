"""Mobile attribution: acquisition source per user, the weekly funnel, and
spreading media spend over acquired users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletlake.functions.money import as_double
from walletlake.functions.timefn import hour_of, local_time, month_of, week_of
from walletlake.operators.ledger import is_done
from walletlake.plans.fx import filled_rates, observed_rates
from walletlake.plans.revenue import REVENUE_BY_USER_SQL, revenue_by_user
from walletlake.sources.files import latest_file, scan_csv
from walletlake.sources.tables import Tables

INSTALL = "install"
SIGNUP = "tx_signUp"
KYC_EVENTS = ("tx_kycApproved", "KycValidatedEvent")
HIDDEN_SOURCE = "restricted"
HIDDEN_SOURCE_NAME = "Facebook Ads"
ORGANIC = "organic"


def source_name(raw: Column) -> Column:
    """Reported channel: the hidden Facebook source named, NULL as organic."""
    return (F.when(raw.isNull(), F.lit(ORGANIC))
            .when(raw == HIDDEN_SOURCE, F.lit(HIDDEN_SOURCE_NAME)).otherwise(raw))


def raw_source() -> Column:
    return F.coalesce(F.col("media_source"), F.col("af_prt"))


def install_sources(events: DataFrame) -> DataFrame:
    """(appsflyer_id, source) from each device's earliest install event."""
    return (events.where(F.col("event_name") == INSTALL)
            .groupBy("appsflyer_id")
            .agg(F.min_by(raw_source(), F.struct("event_time", raw_source())).alias("raw_source")))


def weekly_funnel(events: DataFrame) -> DataFrame:
    """Installs, sign-ups and KYC approvals per (install week, source, platform)."""
    tagged = (events.join(install_sources(events), "appsflyer_id", "left")
              .select("appsflyer_id", "platform", "event_name",
                      week_of(local_time("install_time")).alias("week"),
                      source_name(F.col("raw_source")).alias("source")))
    name = F.col("event_name")
    # One row per device and group first, then count flags: the same counts
    # as three distinct counts without copying every event three times.
    per_device = tagged.groupBy("week", "source", "platform", "appsflyer_id").agg(
        F.bool_or(name == INSTALL).alias("installed"), F.bool_or(name == SIGNUP).alias("signed"),
        F.bool_or(name.isin(*KYC_EVENTS)).alias("verified"))
    return per_device.groupBy("week", "source", "platform").agg(
        F.count_if("installed").alias("installs"), F.count_if("signed").alias("signups"),
        F.count_if("verified").alias("kyc"))


SPEND_EXPORT = "spend_id long, week date, media_source string, campaign string, total_cost string"


def spend_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """The newest CSV export of ad spend under ``folder``.  Each export is complete, so older ones are not read."""
    path = latest_file(spark, folder, "*.csv")
    if path is None:
        raise FileNotFoundError(f"no spend export under {folder}")
    return scan_csv(spark, path, StructType.fromDDL(SPEND_EXPORT))


def attribution_funnel_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_funnel(Tables(spark, source_dir).attribution_events)


def acquisition_sources(events: DataFrame) -> DataFrame:
    """Each signed-up user's device, platform, source, install, sign-up and KYC time."""
    signups = (events.where(F.col("event_name") == SIGNUP)
               .withColumn("user_id", F.col("customer_user_id").try_cast("long"))
               .where(F.col("user_id").isNotNull())
               .groupBy("user_id")
               .agg(F.min_by(F.struct("appsflyer_id", "platform", "install_time", "event_time"),
                             F.struct("event_time", "appsflyer_id")).alias("s"))
               .select("user_id", "s.appsflyer_id", "s.platform", "s.install_time",
                       F.col("s.event_time").alias("signup_time")))
    kyc = (events.where(F.col("event_name").isin(*KYC_EVENTS))
           .groupBy("appsflyer_id").agg(F.min("event_time").alias("kyc_time")))
    return (signups.join(install_sources(events), "appsflyer_id", "left")
            .join(kyc, "appsflyer_id", "left")
            .select("user_id", "appsflyer_id", "platform",
                    source_name(F.col("raw_source")).alias("source"), "install_time",
                    "signup_time", "kyc_time"))


def user_acquisition_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition_sources(Tables(spark, source_dir).attribution_events)


# Paid retargeting networks, in tie-break order, and the sources that are
# referral programmes rather than paid media.
RETARGETING_NETWORKS = ("retarget_alpha_int", "retarget_beta_int")
REFERRAL_SOURCES = ("referral_app",)
# Campaign names containing this marker are retargeting campaigns.
RETARGETING_CAMPAIGN_MARKER = "retarget"


def _user_id() -> Column:
    return F.col("customer_user_id").try_cast("long")


def _first_per_user(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    best = df.groupBy("user_id", "week").agg(
        F.min_by(F.struct(*columns), F.struct(order, *columns)).alias("_r"))
    return best.select("user_id", "week", *[F.col(f"_r.{c}").alias(c) for c in columns])


def _spread(users: DataFrame, spend: DataFrame, channel: str) -> DataFrame:
    """Each channel-week's spend divided evenly over its distinct users."""
    counts = users.groupBy("week", channel).agg(F.count_distinct("user_id").alias("_users"))
    weekly = spend.groupBy("week", channel).agg(F.sum("spend").alias("_spend"))
    return (users.join(counts, ["week", channel], "inner").join(weekly, ["week", channel], "inner")
            .withColumn("cost", F.col("_spend") / F.col("_users")).drop("_users", "_spend"))


def signup_cost(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Media cost per signed-up user, by install week and install channel.

    A user's channel is the source of the install event on the sign-up
    device; organic users cost 0, referral users are not media users, and
    paid channels without spend that week drop out.
    """
    signups = (events.where(F.col("event_name") == SIGNUP)
               .select("appsflyer_id", _user_id().alias("user_id"),
                       F.col("event_time").alias("signup_time"),
                       week_of(local_time("install_time")).alias("week"))
               .where(F.col("user_id").isNotNull())
               .join(install_sources(events), "appsflyer_id", "inner")
               .withColumn("source", source_name(F.col("raw_source")))
               .where(~F.col("source").isin(*REFERRAL_SOURCES)))
    users = _first_per_user(signups, "signup_time", ["source", "signup_time"])
    paid = _spread(users.where(F.col("source") != ORGANIC), spend, "source")
    organic = users.where(F.col("source") == ORGANIC).withColumn("cost", F.lit(0.0))
    return paid.unionByName(organic).select("week", "user_id", "source", "signup_time", "cost")


def _network(raw: Column) -> Column:
    out = F.lit(None).cast("string")
    for net in reversed(RETARGETING_NETWORKS):
        out = F.when(raw == net, F.lit(net)).otherwise(out)
    return out


def retargeting_cost(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Retargeting spend per re-engaged user, by sign-up week and network.

    A user counts when the install was not from a retargeting network but
    the sign-up, or a KYC approval in the same week, was.  The sign-up
    stage wins over KYC, and the first listed network wins ties.
    """
    installs = install_sources(events).withColumn("install_net", _network(F.col("raw_source")))
    signup = (events.where(F.col("event_name") == SIGNUP)
              .select("appsflyer_id", _user_id().alias("user_id"),
                      week_of(local_time("event_time")).alias("week"),
                      _network(raw_source()).alias("signup_net")))
    kyc = (events.where(F.col("event_name").isin(*KYC_EVENTS))
           .select("appsflyer_id", week_of(local_time("event_time")).alias("week"),
                   _network(raw_source()).alias("kyc_net"))
           .where(F.col("kyc_net").isNotNull())
           .groupBy("appsflyer_id", "week")
           .agg(F.min_by("kyc_net", F.array_position(
               F.array(*[F.lit(n) for n in RETARGETING_NETWORKS]), F.col("kyc_net"))).alias("kyc_net")))
    joined = (signup.where(F.col("user_id").isNotNull())
              .join(installs.select("appsflyer_id", "install_net"), "appsflyer_id", "left")
              .join(kyc, ["appsflyer_id", "week"], "left")
              .where(F.col("install_net").isNull()
                     & (F.col("signup_net").isNotNull() | F.col("kyc_net").isNotNull())))
    staged = joined.select(
        "user_id", "week", F.coalesce("signup_net", "kyc_net").alias("network"),
        F.when(F.col("signup_net").isNotNull(), F.lit("signup")).otherwise(F.lit("kyc"))
        .alias("stage"))
    users = _first_per_user(staged, "stage", ["network", "stage"])
    return _spread(users, spend.withColumnRenamed("source", "network"), "network").select(
        "week", "user_id", "network", "stage", "cost")


def kyc_cost(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Media cost per KYC approval outside retargeting campaigns, by KYC week.

    The channel is the source of the device's sign-up; a KYC without a
    sign-up drops out unless its own source is the hidden Facebook source.
    """
    campaign = F.coalesce(F.lower("campaign"), F.lit(""))
    kyc = (events.where(F.col("event_name").isin(*KYC_EVENTS)
                        & ~campaign.contains(RETARGETING_CAMPAIGN_MARKER))
           .select("appsflyer_id", _user_id().alias("kyc_user"),
                   F.to_date(local_time("event_time")).alias("kyc_date"),
                   week_of(local_time("event_time")).alias("week"),
                   raw_source().alias("kyc_source")))
    signup = (events.where(F.col("event_name") == SIGNUP)
              .groupBy("appsflyer_id")
              .agg(F.min_by(F.struct(_user_id().alias("user_id"), raw_source().alias("src")),
                            "event_time").alias("s")))
    joined = kyc.join(signup, "appsflyer_id", "left").select(
        F.coalesce("s.user_id", "kyc_user").alias("user_id"), "week", "kyc_date",
        F.when(F.col("s.user_id").isNotNull(), source_name(F.col("s.src")))
        .when(F.col("kyc_source") == HIDDEN_SOURCE, F.lit(HIDDEN_SOURCE_NAME)).alias("source"))
    users = _first_per_user(joined.where(F.col("source").isNotNull() & F.col("user_id").isNotNull()),
                            "kyc_date", ["source", "kyc_date"])
    paid = _spread(users.where(F.col("source") != ORGANIC), spend, "source")
    organic = users.where(F.col("source") == ORGANIC).withColumn("cost", F.lit(0.0))
    return paid.unionByName(organic).select("week", "user_id", "source", "kyc_date", "cost")


def gift_values(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """USD value of each user's sign-up gifts (done gift credits at the hourly sale rate)."""
    gifts = (ledger.where(is_done() & (F.col("transaction_type") == "REWARD_ACQUISITION_GIFT")
                          & (F.col("operation_type") == "CREDIT"))
             .withColumn("hour", hour_of("createdat"))
             .join(rates, ["hour", "currency"], "inner"))
    return gifts.groupBy("user_id").agg(
        F.sum(as_double("amount") * F.col("rate_sale")).alias("gift_usd"))


def cost_per_user(signup: DataFrame, kyc: DataFrame, retargeting: DataFrame,
                  gifts: DataFrame) -> DataFrame:
    """Media, retargeting and gift cost per user at the sign-up and KYC stages.

    The gift counts at both stages; the stages are full-joined on user.
    """
    re_by_stage = retargeting.groupBy("user_id").agg(
        F.sum(F.when(F.col("stage") == "signup", F.col("cost"))).alias("re_signup"),
        F.sum(F.when(F.col("stage") == "kyc", F.col("cost"))).alias("re_kyc"))
    s = signup.groupBy("user_id").agg(F.sum("cost").alias("signup_media"))
    k = kyc.groupBy("user_id").agg(F.sum("cost").alias("kyc_media"))
    users = s.join(k, "user_id", "full").join(re_by_stage, "user_id", "left").join(
        gifts, "user_id", "left")
    zero = F.lit(0.0)
    sm, km = F.coalesce("signup_media", zero), F.coalesce("kyc_media", zero)
    sr, kr = F.coalesce("re_signup", zero), F.coalesce("re_kyc", zero)
    g = F.coalesce("gift_usd", zero)
    return users.select(
        "user_id", sm.alias("signup_media"), sr.alias("signup_retargeting"), g.alias("signup_gift"),
        (sm + sr + g).alias("signup_total"), km.alias("kyc_media"), kr.alias("kyc_retargeting"),
        g.alias("kyc_gift"), (km + kr + g).alias("kyc_total"))


def monthly_source_cost(events: DataFrame, users: DataFrame, monthly_cost: DataFrame,
                        gifts: DataFrame, first_month: str = "2022-03-01") -> DataFrame:
    """Monthly media cost per KYC'd user, by source and user-creation month.

    ``monthly_cost`` has (month, source, cost).  Gift value is the sum of
    the users' gift values.
    """
    sources = acquisition_sources(events).where(F.col("kyc_time").isNotNull())
    created = users.select(F.col("id").alias("user_id"), month_of("createdat").alias("month"))
    kyc_users = (sources.join(created, "user_id", "inner")
                 .where(F.col("month") >= F.lit(first_month).cast("date"))
                 .join(gifts, "user_id", "left"))
    per = kyc_users.groupBy("month", "source").agg(
        F.count_distinct("user_id").alias("kyc_users"),
        F.sum(F.coalesce("gift_usd", F.lit(0.0))).alias("gift_usd"))
    cost = monthly_cost.groupBy("month", "source").agg(F.sum("cost").alias("media_cost"))
    return (per.join(cost, ["month", "source"], "left")
            .select("month", "source", "kyc_users", "media_cost",
                    (F.col("media_cost") / F.col("kyc_users")).alias("cost_per_kyc"), "gift_usd"))


def amount_from_text(text: str) -> Column:
    """A number kept as text; anything else counts as 0."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), trimmed.cast("double")).otherwise(F.lit(0.0))


def channel_spend(ad_spend: DataFrame, retargeting: bool = False) -> DataFrame:
    """(week, source, spend) of the campaigns that win new users, or of those that win users back."""
    again = (F.col("media_source").isin(*RETARGETING_NETWORKS)
             | F.coalesce(F.lower("campaign").contains(RETARGETING_CAMPAIGN_MARKER), F.lit(False)))
    return (ad_spend.where(again if retargeting else ~again)
            .groupBy("week", source_name(F.col("media_source")).alias("source"))
            .agg(F.sum(amount_from_text("total_cost")).alias("spend")))


class CohortCosts:
    """Acquisition costs of the cohorts that are complete at ``as_of`` (by default the day of the latest event).

    Sign-ups follow an install for up to five weeks and users come back within two, so
    younger cohorts would look too dear.
    """

    def __init__(self, t: Tables, as_of=None):
        self.events, self.ad_spend, self.tables = t.attribution_events, t.read("ad_spend"), t
        latest = self.events.agg(F.max(local_time("event_time"))).scalar() if as_of is None else F.lit(str(as_of)).cast("date")
        self.week = week_of(latest)

    def complete(self, costs: DataFrame, weeks: int) -> DataFrame:
        return costs.where(F.col("week") <= F.date_sub(self.week, 7 * weeks))

    def signup(self) -> DataFrame:
        return self.complete(signup_cost(self.events, channel_spend(self.ad_spend)), 5)

    def retargeting(self) -> DataFrame:
        return self.complete(retargeting_cost(self.events, channel_spend(self.ad_spend, retargeting=True)), 2)

    def kyc(self) -> DataFrame:
        return kyc_cost(self.events, channel_spend(self.ad_spend))

    def gifts(self) -> DataFrame:
        t = self.tables
        rates = filled_rates(observed_rates(t.activities, t.crypto_sales, t.crypto_purchases, t.app_users), t.activities)
        return gift_values(t.activities, rates)


def cac_signup(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Media cost per signed-up user of each complete weekly cohort."""
    return CohortCosts(Tables(spark, source_dir), as_of).signup()


def cac_retargeting(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Retargeting cost per user won back, for each complete weekly cohort."""
    return CohortCosts(Tables(spark, source_dir), as_of).retargeting()


def cac_kyc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Media cost per user who passed the identity check."""
    return CohortCosts(Tables(spark, source_dir)).kyc()


def cac_per_user(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Media, retargeting and gift cost of each user."""
    costs = CohortCosts(Tables(spark, source_dir), as_of)
    return cost_per_user(costs.signup(), costs.kyc(), costs.retargeting(), costs.gifts())


def cac_monthly_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly media and gift cost of users who passed the identity check, by source."""
    costs = CohortCosts(Tables(spark, source_dir))
    monthly = channel_spend(costs.ad_spend).select(F.trunc("week", "month").alias("month"), "source", F.col("spend").alias("cost"))
    return monthly_source_cost(costs.events, costs.tables.app_users, monthly, costs.gifts())


def payback(sources: DataFrame, ad_spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Spend, sign-ups and fee revenue per source and sign-up month, and the share of the spend that came back."""
    earned = revenue.groupBy("user_id").agg(F.sum("total").alias("revenue_usd"))
    users = sources.select("user_id", "source", month_of(local_time("signup_time")).alias("month")).join(
        earned, "user_id", "left").groupBy("source", "month").agg(
        F.count("*").alias("signups"), F.sum("revenue_usd").alias("revenue_usd"))
    spent = ad_spend.groupBy(source_name(F.col("media_source")).alias("source"), month_of("week").alias("month")).agg(
        F.sum(amount_from_text("total_cost")).alias("spend_usd"))
    both = users.join(spent, ["source", "month"], "full").fillna(0, ["signups", "spend_usd", "revenue_usd"])
    return both.select("source", "month", "signups", "spend_usd", "revenue_usd",
                       F.try_divide("revenue_usd", "spend_usd").alias("payback"))


def channel_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each channel's spend its users have paid back in fees."""
    t = Tables(spark, source_dir)
    return payback(acquisition_sources(t.attribution_events), t.read("ad_spend"), revenue_by_user(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_INSTALL_SOURCE_SQL = """
SELECT appsflyer_id, arg_min(coalesce(media_source, af_prt),
                             (event_time, coalesce(media_source, af_prt))) AS raw_source
FROM attribution_events WHERE event_name = 'install' GROUP BY appsflyer_id
"""


def _source_name_sql(raw: str) -> str:
    return (f"CASE WHEN {raw} IS NULL THEN 'organic' WHEN {raw} = 'restricted' "
            f"THEN 'Facebook Ads' ELSE {raw} END")


ATTRIBUTION_FUNNEL_WEEKLY_SQL = f"""
WITH e AS (
    SELECT e.*, {_source_name_sql("s.raw_source")} AS source,
           CAST(date_trunc('week', e.install_time - INTERVAL 3 HOUR) AS DATE) AS week
    FROM attribution_events e LEFT JOIN ({_INSTALL_SOURCE_SQL}) s USING (appsflyer_id))
SELECT week, source, platform,
       count(DISTINCT CASE WHEN event_name = 'install' THEN appsflyer_id END) AS installs,
       count(DISTINCT CASE WHEN event_name = 'tx_signUp' THEN appsflyer_id END) AS signups,
       count(DISTINCT CASE WHEN event_name IN ('tx_kycApproved', 'KycValidatedEvent')
                      THEN appsflyer_id END) AS kyc
FROM e GROUP BY 1, 2, 3
"""

USER_ACQUISITION_SOURCE_SQL = f"""
WITH s AS (
    SELECT TRY_CAST(customer_user_id AS BIGINT) AS user_id, appsflyer_id, platform, install_time,
           event_time AS signup_time
    FROM attribution_events
    WHERE event_name = 'tx_signUp' AND TRY_CAST(customer_user_id AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(customer_user_id AS BIGINT)
                               ORDER BY event_time, appsflyer_id, platform, install_time) = 1),
k AS (SELECT appsflyer_id, min(event_time) AS kyc_time FROM attribution_events
      WHERE event_name IN ('tx_kycApproved', 'KycValidatedEvent') GROUP BY 1)
SELECT s.user_id, s.appsflyer_id, s.platform, {_source_name_sql("i.raw_source")} AS source,
       s.install_time, s.signup_time, k.kyc_time
FROM s LEFT JOIN ({_INSTALL_SOURCE_SQL}) i USING (appsflyer_id) LEFT JOIN k USING (appsflyer_id)
"""

CHANNEL_PAYBACK_SQL = f"""
WITH r AS (SELECT user_id, sum(total) AS usd FROM ({REVENUE_BY_USER_SQL}) GROUP BY 1),
u AS (SELECT source, CAST(date_trunc('month', signup_time - INTERVAL 3 HOUR) AS DATE) AS month,
             count(*) AS signups, sum(usd) AS usd
      FROM ({USER_ACQUISITION_SOURCE_SQL}) LEFT JOIN r USING (user_id) GROUP BY ALL),
s AS (SELECT {_source_name_sql("media_source")} AS source, CAST(date_trunc('month', week) AS DATE) AS month,
             sum(coalesce(TRY_CAST(trim(total_cost) AS DOUBLE), 0)) AS spend
      FROM ad_spend GROUP BY ALL)
SELECT source, month, coalesce(signups, 0) AS signups, coalesce(spend, 0) AS spend_usd,
       coalesce(usd, 0) AS revenue_usd, CASE WHEN spend <> 0 THEN coalesce(usd, 0) / spend END AS payback
FROM u FULL JOIN s USING (source, month)
"""
