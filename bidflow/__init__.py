"""bidflow: budgeted keyword-ad auctions as Spark DataFrame jobs.

Advertisers bid on keywords within a market; searches arrive as a log. Every
search is matched to the bids whose keyword equals one of its tokens, the
candidates are scored by cosine relevance, and the ad slots are filled under
three ranking rules (greedy, balance, generalized balance) and two pricing
rules (first and second price), charging each advertiser's budget in search
order.

Subpackages:

* ``sources``   -- reading the feeds (Parquet tables, tab-separated files) and
                   writing ledgers, exports and state.
* ``functions`` -- Column expressions: tokenizing, scores, money, time.
* ``operators`` -- DataFrame -> DataFrame building blocks: validation,
                   matching, pricing, the ordered auction pass, billing of
                   served impressions, reports and sketches.
* ``plans``     -- end-to-end jobs that take a folder of tables.
* ``streaming`` -- Structured Streaming versions of the auction and billing.
"""

__all__ = ["POLICY_NAMES"]

# The six auction policies: ranking rule x pricing rule.
POLICY_NAMES = (
    "greedy_first",
    "greedy_second",
    "balance_first",
    "balance_second",
    "generalized_first",
    "generalized_second",
)
