"""Reference SQL (DuckDB dialect) for tokens, matching, candidates and search-log reports."""

from bidflow.plans.feeds_sql import VALID_FEEDS_CTES

# Pieces of each valid search cut at U+0020, their frequencies, norms and the candidates.
CANDIDATE_CTES = f"""
{VALID_FEEDS_CTES},
pieces AS (
  SELECT qid, market, unnest(string_split(query, ' ')) AS piece,
         unnest(range(1, len(string_split(query, ' ')) + 1)) AS position
  FROM valid_q WHERE query IS NOT NULL AND query <> ''),
tf AS (
  SELECT qid, market, nullif(piece, '') AS token, count(*) AS tf, min(position) AS first_position
  FROM pieces GROUP BY qid, market, piece),
norms AS (
  SELECT qid, market, sum(tf) AS token_count, sum(tf * tf) AS query_norm_sq FROM tf GROUP BY qid, market),
kw_counts AS (SELECT advertiser_id, count(*) AS keyword_count FROM valid_kw GROUP BY advertiser_id),
matches AS (
  SELECT t.qid, t.market, k.advertiser_id, k.keyword, t.tf, k.bid, k.budget, k.ctc
  FROM tf t JOIN valid_kw k ON k.market = t.market AND k.keyword = t.token),
cand_base AS (
  SELECT m.qid, m.market, m.advertiser_id, sum(m.tf) AS hits, sum(m.bid) AS sum_bid,
         c.keyword_count, n.query_norm_sq, m.budget, m.ctc
  FROM matches m JOIN kw_counts c USING (advertiser_id) JOIN norms n USING (qid)
  GROUP BY m.qid, m.market, m.advertiser_id, c.keyword_count, n.query_norm_sq, m.budget, m.ctc),
candidates AS (
  SELECT *, hits / sqrt(query_norm_sq * keyword_count) AS similarity,
         ctc * hits / sqrt(query_norm_sq * keyword_count) AS quality
  FROM cand_base)
"""

TOKENIZE_QUERIES = f"WITH {CANDIDATE_CTES} SELECT qid, market, position, nullif(piece, '') AS token FROM pieces"

TERM_FREQUENCIES = f"WITH {CANDIDATE_CTES} SELECT qid, market, token, tf FROM tf"

QUERY_NORMS = f"WITH {CANDIDATE_CTES} SELECT qid, market, token_count, query_norm_sq FROM norms"

DISTINCT_TOKENS = f"WITH {CANDIDATE_CTES} SELECT qid, market, token, first_position FROM tf WHERE token IS NOT NULL"

KEYWORD_COUNTS = f"""
WITH {CANDIDATE_CTES}
SELECT advertiser_id, market, count(*) AS keyword_count, min(bid) AS min_bid, max(bid) AS max_bid
FROM valid_kw GROUP BY advertiser_id, market
"""

MATCH_KEYWORDS = f"WITH {CANDIDATE_CTES} SELECT qid, market, advertiser_id, keyword, tf, bid FROM matches"

HIT_COUNTS = f"""
WITH {CANDIDATE_CTES}
SELECT qid, market, advertiser_id, sum(tf) AS hits, count(*) AS matched_keywords
FROM matches GROUP BY qid, market, advertiser_id
"""

BID_SUMS = f"""
WITH {CANDIDATE_CTES}
SELECT qid, market, advertiser_id, sum(bid) AS sum_bid FROM matches GROUP BY qid, market, advertiser_id
"""

CANDIDATE_FEATURES = f"""
WITH {CANDIDATE_CTES}
SELECT qid, market, advertiser_id, hits, sum_bid, keyword_count, query_norm_sq, budget, ctc, similarity, quality
FROM candidates
"""

HOURLY_SEARCH_VOLUME = f"""
WITH {VALID_FEEDS_CTES}
SELECT market, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, count(DISTINCT qid) AS searches,
       count(*) AS rows, count(*) FILTER (WHERE received_at - ts > INTERVAL 10 MINUTE) AS late
FROM q_rows GROUP BY ALL
"""

LATE_ARRIVALS = f"""
WITH {VALID_FEEDS_CTES},
ordered AS (
  SELECT qid, market, ts, received_at,
         max(qid) OVER (PARTITION BY market ORDER BY received_at, qid, query
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM q_rows)
SELECT qid, market, ts, received_at, max_before, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM ordered WHERE qid < max_before
"""

HEAD_QUERIES_TOP_K = f"""
WITH {VALID_FEEDS_CTES},
texts AS (
  SELECT market, query, count(*) AS searches FROM valid_q
  WHERE query IS NOT NULL AND query <> '' GROUP BY market, query),
ranked AS (
  SELECT market, row_number() OVER (PARTITION BY market ORDER BY searches DESC, query) AS rank, query, searches
  FROM texts)
SELECT market, rank, query, searches FROM ranked WHERE rank <= 20
"""

# Whitespace other than U+0020: Unicode White_Space and U+001C..U+001F.
QUERY_TEXT_ANOMALIES = rf"""
WITH {VALID_FEEDS_CTES}
SELECT market,
  count(*) FILTER (WHERE query IS NULL OR query = '') AS null_or_empty,
  count(*) FILTER (WHERE length(query) > 400) AS too_long,
  count(*) FILTER (WHERE contains(query, '  ')) AS double_space,
  count(*) FILTER (WHERE starts_with(query, ' ') OR ends_with(query, ' ')) AS edge_space,
  count(*) FILTER (WHERE length(query) >= 2 AND starts_with(query, '"') AND ends_with(query, '"')) AS quoted,
  count(*) FILTER (WHERE regexp_matches(query, '\p{{L}}') AND NOT regexp_matches(query, '\p{{Ll}}')) AS no_letters_lower,
  count(*) FILTER (WHERE regexp_matches(query,
      '[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]'))
      AS other_space
FROM q_rows GROUP BY market
"""

UNMATCHED_QUERIES = f"""
WITH {CANDIDATE_CTES}
SELECT q.qid, q.market, q.query,
       CASE WHEN q.query IS NULL OR q.query = '' THEN 0 ELSE len(string_split(q.query, ' ')) END AS token_count
FROM valid_q q WHERE q.qid NOT IN (SELECT qid FROM candidates)
"""

KEYWORD_COMPETITION = f"""
WITH {CANDIDATE_CTES},
k AS (
  SELECT market, keyword, count(*) AS bidders, min(bid) AS min_bid, max(bid) AS max_bid, avg(bid) AS avg_bid
  FROM valid_kw GROUP BY market, keyword),
s AS (SELECT market, token, count(*) AS searches FROM tf WHERE token IS NOT NULL GROUP BY market, token)
SELECT k.market, k.keyword, k.bidders, k.min_bid, k.max_bid, k.avg_bid, coalesce(s.searches, 0) AS searches
FROM k LEFT JOIN s ON s.market = k.market AND s.token = k.keyword
"""

ADVERTISERS_WITHOUT_KEYWORDS = f"""
WITH {VALID_FEEDS_CTES}
SELECT a.advertiser_id, a.market, a.budget,
       (SELECT count(*) FROM kw_status k WHERE k.advertiser_id = a.advertiser_id AND k.status <> 'valid')
         AS rejected_keywords
FROM valid_adv a WHERE a.advertiser_id NOT IN (SELECT advertiser_id FROM valid_kw)
"""

ADVERTISER_REACH = f"""
WITH {CANDIDATE_CTES},
r AS (
  SELECT advertiser_id, count(*) AS candidacies, count(*) FILTER (WHERE sum_bid <= budget) AS affordable,
         sum(hits) AS total_hits, max(sum_bid) AS max_sum_bid
  FROM candidates GROUP BY advertiser_id),
k AS (SELECT DISTINCT advertiser_id, market FROM valid_kw)
SELECT k.advertiser_id, k.market, coalesce(r.candidacies, 0) AS candidacies, coalesce(r.affordable, 0) AS affordable,
       coalesce(r.total_hits, 0) AS total_hits, r.max_sum_bid
FROM k LEFT JOIN r USING (advertiser_id)
"""

CANDIDATE_FANOUT_BY_MARKET = f"""
WITH {CANDIDATE_CTES},
per_q AS (SELECT market, qid, count(*) AS n FROM candidates GROUP BY market, qid),
c AS (SELECT market, count(*) AS with_candidate, sum(n) AS candidates, max(n) AS max_per_query FROM per_q GROUP BY market),
q AS (SELECT market, count(*) AS queries FROM valid_q GROUP BY market),
a AS (SELECT market, count(*) AS advertisers FROM valid_adv GROUP BY market)
SELECT q.market, q.queries, coalesce(c.with_candidate, 0) AS with_candidate, coalesce(c.candidates, 0) AS candidates,
       coalesce(c.max_per_query, 0) AS max_per_query, coalesce(a.advertisers, 0) AS advertisers
FROM q LEFT JOIN c USING (market) LEFT JOIN a USING (market)
"""

TOKEN_VOCABULARY = f"""
WITH {CANDIDATE_CTES},
v AS (SELECT market, token, count(*) AS searches, sum(tf) AS occurrences FROM tf WHERE token IS NOT NULL GROUP BY market, token),
b AS (SELECT market, keyword, count(*) AS bidders FROM valid_kw GROUP BY market, keyword)
SELECT v.market, v.token, v.searches, v.occurrences, coalesce(b.bidders, 0) AS bidders
FROM v LEFT JOIN b ON b.market = v.market AND b.keyword = v.token
"""

# Searches refused by the arrival gate, in stored order (received_at, qid).
STREAM_LATE_QUERY_REJECTS = """
WITH g AS (
  SELECT qid, market, received_at, length(query) > 400 AS too_long,
         max(CASE WHEN length(query) > 400 THEN NULL ELSE qid END)
           OVER (PARTITION BY market ORDER BY received_at, qid, query
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM search_queries)
SELECT qid, market, received_at, high_water,
       CASE WHEN coalesce(too_long, false) THEN 'too_long' ELSE 'late' END AS reason
FROM g WHERE coalesce(too_long, false) OR qid <= high_water
"""

KEYWORD_SUGGESTIONS = f"""
WITH {CANDIDATE_CTES},
words AS (SELECT qid, market, token FROM tf WHERE token IS NOT NULL),
searches AS (SELECT advertiser_id, count(*) AS searches FROM candidates GROUP BY advertiser_id),
with_word AS (SELECT market, token, count(*) AS with_word FROM words GROUP BY market, token),
pairs AS (
  SELECT c.advertiser_id, c.market, w.token, count(*) AS together
  FROM candidates c JOIN words w USING (qid) WHERE length(w.token) <= 100
  GROUP BY c.advertiser_id, c.market, w.token),
ranked AS (
  SELECT p.*, together / sqrt(searches * with_word) AS similarity,
         row_number() OVER (PARTITION BY advertiser_id ORDER BY together * together / with_word DESC, token) AS rank
  FROM pairs p JOIN searches USING (advertiser_id) JOIN with_word USING (market, token)
  WHERE NOT EXISTS (SELECT 1 FROM valid_kw k WHERE k.advertiser_id = p.advertiser_id AND k.keyword = p.token))
SELECT advertiser_id, rank, market, token AS keyword, together, similarity FROM ranked WHERE rank <= 10
"""

# Compares every word with every keyword.
NEAR_MISSED_KEYWORDS = f"""
WITH {CANDIDATE_CTES},
t AS (
  SELECT market, token, count(*) AS searches FROM tf
  WHERE token IS NOT NULL AND qid NOT IN (SELECT qid FROM candidates) GROUP BY market, token),
k AS (SELECT market, keyword, count(*) AS bidders FROM valid_kw GROUP BY market, keyword)
SELECT market, token, keyword, searches, bidders FROM t JOIN k USING (market)
WHERE CASE length(token) - length(keyword)
  WHEN 0 THEN len(list_filter(range(1, length(token) + 1), lambda i: substr(token, i, 1) <> substr(keyword, i, 1))) = 1
  WHEN 1 THEN list_contains(list_transform(range(1, length(token) + 1), lambda i: substr(token, 1, i - 1) || substr(token, i + 1)), keyword)
  WHEN -1 THEN list_contains(list_transform(range(1, length(keyword) + 1), lambda i: substr(keyword, 1, i - 1) || substr(keyword, i + 1)), token)
  ELSE false END
"""
