"""Reference SQL (DuckDB dialect) for billing the live impression log."""

from bidflow.plans.feeds_sql import VALID_FEEDS_CTES

BILLING_CTES = f"""
{VALID_FEEDS_CTES},
imps AS (
  SELECT impression_id, policy, qid, slot, advertiser_id, price, served_at, count(*) AS copies
  FROM served_ads GROUP BY ALL),
counted AS (
  SELECT *, row_number() OVER (PARTITION BY policy, advertiser_id ORDER BY qid, slot, impression_id) AS impression_no
  FROM imps),
billed AS (
  SELECT c.*, ((c.impression_no - 1) % 100) + 1 AS counter, a.ctc, a.budget,
         a.ctc * 100 >= ((c.impression_no - 1) % 100) + 1 AS billable
  FROM counted c JOIN valid_adv a USING (advertiser_id)),
charged AS (
  SELECT *, CASE WHEN billable AND price IS NOT NULL THEN price ELSE 0 END AS charge FROM billed),
running AS (
  SELECT *, budget - sum(charge) OVER (PARTITION BY policy, advertiser_id ORDER BY qid, slot, impression_id
                                        ROWS UNBOUNDED PRECEDING) AS balance
  FROM charged)
"""

DEDUPE_SERVED_ADS = f"WITH {BILLING_CTES} SELECT * FROM imps"

IMPRESSION_COUNTER = f"""
WITH {BILLING_CTES}
SELECT impression_id, policy, advertiser_id, qid, impression_no, ((impression_no - 1) % 100) + 1 AS counter
FROM counted
"""

BILLABLE_IMPRESSIONS = f"""
WITH {BILLING_CTES}
SELECT impression_id, policy, advertiser_id, qid, counter, ctc, billable FROM billed
"""

BILL_SERVED_ADS = f"""
WITH {BILLING_CTES}
SELECT impression_id, policy, advertiser_id, qid, charge, balance, balance < 0 AS overdrawn FROM running
"""

BALANCE_BEFORE_IMPRESSION = f"""
WITH {BILLING_CTES}
SELECT impression_id, policy, advertiser_id, qid,
       budget - coalesce(sum(charge) OVER (PARTITION BY policy, advertiser_id ORDER BY qid
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS balance_before
FROM charged
"""

OVERSPEND_CHECK = f"""
WITH {BILLING_CTES}
SELECT policy, advertiser_id, budget, sum(charge) AS spent, sum(charge) - budget AS overspend,
       arg_min(impression_id, (qid, slot, impression_id)) FILTER (WHERE balance < 0) AS first_overdrawn_id,
       arg_min(qid, (qid, slot, impression_id)) FILTER (WHERE balance < 0) AS first_overdrawn_qid
FROM running GROUP BY policy, advertiser_id, budget
HAVING sum(charge) > budget
"""

DAILY_SPEND_BY_ADVERTISER = f"""
WITH {BILLING_CTES}
SELECT policy, advertiser_id, CAST(served_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS impressions,
       count(*) FILTER (WHERE billable) AS billed, sum(charge) AS spend
FROM charged GROUP BY ALL
"""

ARM_REVENUE_BY_DAY = f"""
WITH {BILLING_CTES}
SELECT i.policy, CAST(i.served_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT i.qid) AS searches,
       count(DISTINCT i.impression_id) AS impressions, count(DISTINCT i.advertiser_id) AS advertisers,
       coalesce(sum(c.charge), 0) AS revenue
FROM imps i LEFT JOIN charged c USING (impression_id)
GROUP BY ALL
"""

SLOT_POSITION_STATS = f"""
WITH {BILLING_CTES}
SELECT policy, slot, count(*) AS impressions, avg(price) AS avg_price,
       count(*) FILTER (WHERE billable) / count(*) AS billed_share
FROM billed GROUP BY policy, slot
"""

SERVED_ADS_ORPHANS = f"""
WITH {BILLING_CTES},
flags AS (
  SELECT impression_id, policy, qid, advertiser_id,
         advertiser_id NOT IN (SELECT advertiser_id FROM advertisers) AS no_adv,
         qid NOT IN (SELECT qid FROM search_queries) AS no_q
  FROM imps)
SELECT impression_id, policy, qid, advertiser_id,
       CASE WHEN no_adv AND no_q THEN 'both' WHEN no_adv THEN 'unknown_advertiser' ELSE 'unknown_search' END AS reason
FROM flags WHERE no_adv OR no_q
"""

COMPETITOR_OVERLAP = """
WITH shown AS (
  SELECT policy, qid, advertiser_id, min(slot) AS place FROM served_ads GROUP BY policy, qid, advertiser_id),
pages AS (SELECT advertiser_id, count(*) AS pages FROM shown GROUP BY advertiser_id),
pairs AS (
  SELECT a.advertiser_id, b.advertiser_id AS rival_id, count(*) AS shared, count(*) FILTER (WHERE b.place < a.place) AS above
  FROM shown a JOIN shown b ON a.policy = b.policy AND a.qid = b.qid AND a.advertiser_id <> b.advertiser_id
  GROUP BY a.advertiser_id, b.advertiser_id)
SELECT advertiser_id, rival_id, pages, shared, shared / pages AS overlap, above / shared AS rival_above
FROM pairs JOIN pages USING (advertiser_id)
"""

ARM_EXPERIMENT_READOUT = f"""
WITH {BILLING_CTES},
searches AS (
  SELECT i.policy, q.market, i.qid, coalesce(sum(c.charge), 0) AS income
  FROM imps i JOIN valid_q q USING (qid) LEFT JOIN charged c USING (impression_id)
  GROUP BY i.policy, q.market, i.qid),
arms AS (SELECT policy, count(*) AS n, CAST(sum(income) AS DOUBLE) / count(*) AS mean FROM searches GROUP BY policy),
cells AS (SELECT policy, market, count(*) AS n, CAST(sum(income) AS DOUBLE) AS income FROM searches GROUP BY policy, market),
errors AS (
  SELECT a.policy AS arm_a, b.policy AS arm_b, a.n AS searches_a, b.n AS searches_b, a.mean AS mean_a, b.mean AS mean_b,
         (coalesce(cb.income, 0) - b.mean * coalesce(cb.n, 0)) / b.n - (coalesce(ca.income, 0) - a.mean * coalesce(ca.n, 0)) / a.n AS e
  FROM arms a JOIN arms b ON a.policy < b.policy
  CROSS JOIN (SELECT DISTINCT market FROM cells) m
  LEFT JOIN cells ca ON ca.policy = a.policy AND ca.market = m.market
  LEFT JOIN cells cb ON cb.policy = b.policy AND cb.market = m.market
  WHERE ca.n IS NOT NULL OR cb.n IS NOT NULL),
measured AS (
  SELECT arm_a, arm_b, searches_a, searches_b, count(*) AS markets, mean_a, mean_b, mean_b - mean_a AS difference,
         CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(e * e)) END AS std_error
  FROM errors GROUP BY ALL)
SELECT *, difference - 1.96 * std_error AS low, difference + 1.96 * std_error AS high FROM measured
"""
