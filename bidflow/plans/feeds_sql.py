"""Reference SQL (DuckDB dialect) for the feed jobs, over views named after the tables.

The tests run these next to the Spark jobs and compare the rows.
"""

# Distinct rows with copies and status of the three feeds, and their valid rows.
VALID_FEEDS_CTES = """
adv_rows AS (
  SELECT advertiser_id, market, budget, ctc, count(*) AS copies FROM advertisers GROUP BY ALL),
adv_status AS (
  SELECT *, CASE
      WHEN count(*) OVER (PARTITION BY advertiser_id) > 1 THEN 'duplicate_key'
      WHEN budget IS NULL THEN 'null_budget'
      WHEN ctc IS NULL THEN 'null_ctc'
      WHEN budget < 0 THEN 'negative_budget'
      WHEN ctc < 0 OR ctc > 1 THEN 'ctc_out_of_range'
      ELSE 'valid' END AS status
  FROM adv_rows),
valid_adv AS (SELECT advertiser_id, market, budget, ctc FROM adv_status WHERE status = 'valid'),
kw_rows AS (
  SELECT advertiser_id, market, keyword, bid, count(*) AS copies FROM keywords GROUP BY ALL),
kw_status AS (
  SELECT k.*, CASE
      WHEN keyword IS NULL THEN 'null_keyword'
      WHEN count(*) OVER (PARTITION BY advertiser_id, keyword) > 1 THEN 'duplicate_key'
      WHEN bid IS NULL THEN 'null_bid'
      WHEN bid < 0 THEN 'negative_bid'
      WHEN length(keyword) > 100 THEN 'keyword_too_long'
      WHEN advertiser_id NOT IN (SELECT advertiser_id FROM valid_adv) THEN 'orphan'
      ELSE 'valid' END AS status
  FROM kw_rows k),
valid_kw AS (
  SELECT k.advertiser_id, a.market, k.keyword, k.bid, a.budget, a.ctc
  FROM kw_status k JOIN valid_adv a USING (advertiser_id)
  WHERE k.status = 'valid'),
q_rows AS (
  SELECT qid, market, ts, received_at, query, count(*) AS copies FROM search_queries GROUP BY ALL),
q_status AS (
  SELECT *, CASE
      WHEN count(*) OVER (PARTITION BY qid) > 1 THEN 'duplicate_key'
      WHEN length(query) > 400 THEN 'query_too_long'
      ELSE 'valid' END AS status
  FROM q_rows),
valid_q AS (SELECT qid, market, ts, received_at, query FROM q_status WHERE status = 'valid')
"""

VALIDATE_ADVERTISERS = f"WITH {VALID_FEEDS_CTES} SELECT * FROM adv_status"

VALIDATE_KEYWORDS = f"WITH {VALID_FEEDS_CTES} SELECT * FROM kw_status"

VALIDATE_SEARCH_QUERIES = f"WITH {VALID_FEEDS_CTES} SELECT * FROM q_status"

VALIDATE_CARRIED_STATE = f"""
WITH {VALID_FEEDS_CTES}
SELECT s.policy, s.advertiser_id, s.balance, s.impressions, CASE
    WHEN s.policy NOT IN (SELECT policy FROM policy_settings) THEN 'unknown_policy'
    WHEN a.advertiser_id IS NULL THEN 'unknown_advertiser'
    WHEN s.balance < 0 OR s.impressions < 0 THEN 'negative'
    WHEN s.balance > a.budget THEN 'above_budget'
    ELSE 'valid' END AS status
FROM carried_state s LEFT JOIN valid_adv a USING (advertiser_id)
"""

KEYWORD_REFERENCE_CHECK = """
SELECT advertiser_id, min(market) AS market, count(*) AS keyword_rows, count(DISTINCT keyword) AS distinct_keywords
FROM keywords
WHERE advertiser_id NOT IN (SELECT advertiser_id FROM advertisers)
GROUP BY advertiser_id
"""

DEDUPE_SEARCH_QUERIES = f"""
WITH {VALID_FEEDS_CTES}
SELECT qid, market, ts, received_at, query FROM q_rows
WHERE qid IN (SELECT qid FROM q_rows GROUP BY qid HAVING count(*) = 1)
"""

QUERY_COUNT = f"""
WITH {VALID_FEEDS_CTES},
raw AS (SELECT market, count(*) AS rows, count(DISTINCT qid) AS distinct_qids FROM search_queries GROUP BY market),
v AS (
  SELECT market, count(*) AS valid_queries,
         count(*) FILTER (WHERE query IS NOT NULL AND query <> '') AS with_text
  FROM valid_q GROUP BY market)
SELECT r.market, r.rows, r.distinct_qids, coalesce(v.valid_queries, 0) AS valid_queries,
       coalesce(v.with_text, 0) AS with_text
FROM raw r LEFT JOIN v USING (market)
"""

INITIAL_STATE = f"""
WITH {VALID_FEEDS_CTES}
SELECT p.policy, a.advertiser_id, a.market, a.budget, a.budget AS balance, 0::BIGINT AS impressions
FROM valid_adv a, policy_settings p
"""

SELECT_QUERIES_RANGE = f"""
WITH {VALID_FEEDS_CTES}
SELECT * FROM valid_q
WHERE qid BETWEEN (SELECT min(qid) FROM search_queries) AND (SELECT max(qid) FROM search_queries)
"""

REJECTS_SUMMARY = f"""
WITH {VALID_FEEDS_CTES}
SELECT 'advertisers' AS feed, status, count(*) AS distinct_rows, sum(copies) AS rows,
       count(DISTINCT advertiser_id) AS keys
FROM adv_status GROUP BY status
UNION ALL
SELECT 'keywords', status, count(*), sum(copies), count(DISTINCT (advertiser_id, keyword)) FROM kw_status GROUP BY status
UNION ALL
SELECT 'search_queries', status, count(*), sum(copies), count(DISTINCT qid) FROM q_status GROUP BY status
"""
