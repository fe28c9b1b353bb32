"""Reference SQL (DuckDB dialect) for scoring and pricing at opening budgets."""

from bidflow.plans.searches_sql import CANDIDATE_CTES

ELIGIBLE_CTES = f"""
{CANDIDATE_CTES},
eligible AS (SELECT * FROM candidates WHERE sum_bid <= budget)
"""

OPENING_SCORES = f"""
WITH {CANDIDATE_CTES}
SELECT qid, market, advertiser_id, quality * sum_bid AS greedy_score, quality * budget AS balance_score,
       CASE WHEN budget > 0 THEN quality * sum_bid * (1 - exp(-1)) ELSE 0 END AS generalized_score,
       sum_bid <= budget AS eligible
FROM candidates
"""

ELIGIBLE_AT_OPENING = f"""
WITH {ELIGIBLE_CTES}
SELECT qid, market, advertiser_id, sum_bid, budget, quality FROM eligible
"""

NEXT_LOWER_BID = f"""
WITH {ELIGIBLE_CTES}
SELECT e.qid, e.advertiser_id, e.sum_bid,
       (SELECT max(r.sum_bid) FROM eligible r WHERE r.qid = e.qid AND r.sum_bid < e.sum_bid) AS next_lower_bid
FROM eligible e
"""

SECOND_PRICE_AT_OPENING = f"""
WITH {ELIGIBLE_CTES}
SELECT e.qid, e.market, e.advertiser_id, e.sum_bid,
       coalesce((SELECT max(r.sum_bid) FROM eligible r WHERE r.qid = e.qid AND r.sum_bid < e.sum_bid), e.sum_bid)
         AS second_price
FROM eligible e
"""

LOWER_BIDDERS = f"""
WITH {ELIGIBLE_CTES}
SELECT a.qid, a.advertiser_id, b.advertiser_id AS rival_id, a.sum_bid, b.sum_bid AS rival_bid
FROM eligible a JOIN eligible b ON a.qid = b.qid AND b.sum_bid < a.sum_bid
"""

# Auctions every keyword once for each eligible bid as the reserve.
KEYWORD_RESERVE_PRICES = f"""
WITH {ELIGIBLE_CTES},
able AS (
  SELECT k.*, c.keyword_count FROM valid_kw k JOIN kw_counts c USING (advertiser_id)
  WHERE k.keyword <> '' AND NOT contains(k.keyword, ' ') AND k.bid <= k.budget),
tries AS (SELECT DISTINCT market, keyword, bid AS reserve FROM able),
ranked AS (
  SELECT t.reserve, a.market, a.keyword, floor(a.ctc * 100) AS charged, a.bid,
         row_number() OVER (PARTITION BY t.market, t.keyword, t.reserve
           ORDER BY (a.ctc * 10000)::DOUBLE * (a.bid * 100)::DOUBLE * (a.ctc * 10000)::DOUBLE * (a.bid * 100)::DOUBLE
                    / a.keyword_count DESC, a.advertiser_id) AS place
  FROM tries t JOIN able a ON a.market = t.market AND a.keyword = t.keyword AND a.bid >= t.reserve),
priced AS (
  SELECT r.*, coalesce((SELECT max(t.reserve) FROM tries t WHERE t.market = r.market AND t.keyword = r.keyword
                        AND t.reserve < r.bid AND t.reserve >= r.reserve), r.bid) AS price
  FROM ranked r WHERE place <= (SELECT num_ads FROM policy_settings WHERE policy = 'greedy_second')),
incomes AS (SELECT market, keyword, reserve, sum(charged * price) AS income FROM priced GROUP BY ALL),
bidders AS (SELECT market, keyword, count(*) AS bidders FROM able GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY market, keyword ORDER BY income DESC, reserve) AS place,
         first_value(income) OVER (PARTITION BY market, keyword ORDER BY reserve) AS income_without
  FROM incomes)
SELECT market, keyword, bidders, reserve, income::DECIMAL(38,2) AS income, income_without::DECIMAL(38,2) AS income_without
FROM best JOIN bidders USING (market, keyword) WHERE place = 1
"""
