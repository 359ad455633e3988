"""What was known about a listing and its agency when a delivery arrived.

Only rows received earlier count, so models trained on these columns see nothing that a
run at that time could not have seen.  Rows are summed up per time of arrival first: the
running totals then pass over one row per delivery, however many rows an agency has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln.operators.cleaning import drop_repeats
from featurekiln.plans.money import AMOUNT, AMOUNT_CODE, VALID_REPLIES_SQL, _decimal, prices_at_arrival
from featurekiln.sources.tables import materialize, new_run_dir, read_table

#: Stands for ages, means and shares that no earlier row gives.
UNKNOWN = -1


def earlier_rows(arrivals: DataFrame, owner: str) -> DataFrame:
    """For every ``owner`` and time of arrival, the sums over its rows received before."""
    before = Window.partitionBy(owner).orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)

    def total(column: str) -> Column:
        return F.sum(column).over(before)

    sums = ("n_rows", "usd", "n_priced", "n_interested", "n_labelled")
    daily = arrivals.groupBy(owner, "received_at").agg(*(F.sum(c).alias(c) for c in sums))
    return daily.select(
        owner, "received_at",
        F.coalesce(total("n_rows"), F.lit(0)).alias("rows"),
        F.min("received_at").over(before).alias("first_received_at"),
        F.try_divide(total("usd"), total("n_priced")).alias("mean_usd"),
        F.last(F.try_divide("usd", "n_priced"), ignorenulls=True).over(before).alias("last_usd"),
        F.try_divide(total("n_interested"), total("n_labelled")).alias("interest"),
    )


def history_features(listings: DataFrame, rate_fetches: DataFrame) -> DataFrame:
    """One row per listing, agency and time of arrival, from rows received before that time."""
    rows = prices_at_arrival(drop_repeats(listings), rate_fetches, "listing_key", "agency_id", "received_at", "response_value")
    price = F.nullif("amount_usd", F.lit(0.0))
    interested = F.col("response_value") == "interested"
    arrivals = rows.groupBy("listing_key", "agency_id", "received_at").agg(
        F.count("*").alias("n_rows"),
        F.sum(price).alias("usd"),
        F.count(price).alias("n_priced"),
        F.count_if(interested).alias("n_interested"),
        F.count_if(interested | (F.col("response_value") == "not_interested")).alias("n_labelled"),
    )
    arrivals = materialize(arrivals, f"{new_run_dir(listings.sparkSession, 'listing_history')}/arrivals")
    of_listing, of_agency = earlier_rows(arrivals, "listing_key").alias("l"), earlier_rows(arrivals, "agency_id").alias("a")
    known = arrivals.join(of_listing, ["listing_key", "received_at"]).join(of_agency, ["agency_id", "received_at"])
    age = F.floor((F.unix_micros("received_at") - F.unix_micros("l.first_received_at")) / 1_000_000)

    def filled(value: Column | str, kind: str = "double") -> Column:
        return F.coalesce(value, F.lit(UNKNOWN)).cast(kind)

    return known.select(
        "listing_key", "agency_id", "received_at",
        F.col("l.rows").alias("listing_rows"),
        filled(age, "long").alias("listing_age_seconds"),
        filled("l.last_usd").alias("listing_usd"),
        filled("l.interest").alias("listing_interest"),
        F.col("a.rows").alias("agency_rows"),
        filled("a.mean_usd").alias("agency_usd"),
        filled("a.interest").alias("agency_interest"),
    )


def listing_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier rows, prices and interest of every listing and its agency at each arrival."""
    return history_features(read_table(spark, tables_dir, "listings"), read_table(spark, tables_dir, "rate_fetches"))


_SHARE_SQL = "coalesce(avg(CASE p.response_value WHEN 'interested' THEN 1.0 WHEN 'not_interested' THEN 0.0 END), -1)"

LISTING_HISTORY_SQL = VALID_REPLIES_SQL + f""",
lines AS (SELECT DISTINCT * FROM listings),
t AS (SELECT DISTINCT received_at FROM lines),
at_arrival AS (SELECT t.received_at, u.currency, arg_max(u.rate, u.snapshot_ts) AS rate
               FROM t JOIN usable u ON u.snapshot_ts <= t.received_at AND u.base = 'USD'
               GROUP BY t.received_at, u.currency),
priced AS (SELECT l.listing_key, l.agency_id, l.received_at, l.response_value,
                  nullif({_decimal('l.' + AMOUNT)} / r.rate, 0.0) AS usd
           FROM lines l LEFT JOIN at_arrival r ON r.received_at = l.received_at AND r.currency = l.{AMOUNT_CODE}),
of_listing AS (SELECT k.listing_key, k.received_at, count(p.listing_key) AS n, min(p.received_at) AS since, {_SHARE_SQL} AS interest
               FROM (SELECT DISTINCT listing_key, received_at FROM lines) k
               LEFT JOIN priced p ON p.listing_key = k.listing_key AND p.received_at < k.received_at GROUP BY ALL),
means AS (SELECT listing_key, received_at, avg(usd) AS usd FROM priced WHERE usd IS NOT NULL GROUP BY ALL),
last_price AS (SELECT k.listing_key, k.received_at, arg_max(m.usd, m.received_at) AS usd
               FROM of_listing k JOIN means m ON m.listing_key = k.listing_key AND m.received_at < k.received_at GROUP BY ALL),
of_agency AS (SELECT k.agency_id, k.received_at, count(p.agency_id) AS n, coalesce(avg(p.usd), -1) AS usd, {_SHARE_SQL} AS interest
              FROM (SELECT DISTINCT agency_id, received_at FROM lines) k
              LEFT JOIN priced p ON p.agency_id = k.agency_id AND p.received_at < k.received_at GROUP BY ALL)
SELECT k.listing_key, k.agency_id, k.received_at, l.n AS listing_rows,
       coalesce((epoch_us(k.received_at) - epoch_us(l.since)) // 1000000, -1) AS listing_age_seconds,
       coalesce(p.usd, -1) AS listing_usd, l.interest AS listing_interest,
       a.n AS agency_rows, a.usd AS agency_usd, a.interest AS agency_interest
FROM (SELECT DISTINCT listing_key, agency_id, received_at FROM lines) k
JOIN of_listing l USING (listing_key, received_at) JOIN of_agency a USING (agency_id, received_at)
LEFT JOIN last_price p USING (listing_key, received_at)
"""
