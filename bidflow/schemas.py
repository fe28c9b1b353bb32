"""Fixed schemas of the feeds and of the job outputs."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)

ADVERTISERS = T.StructType(
    [
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("market", T.LongType()),
        T.StructField("budget", MONEY),
        T.StructField("ctc", RATE),
    ]
)

KEYWORDS = T.StructType(
    [
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("market", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("bid", MONEY),
    ]
)

SEARCH_QUERIES = T.StructType(
    [
        T.StructField("qid", T.LongType()),
        T.StructField("market", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
    ]
)

SERVED_ADS = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("policy", T.StringType()),
        T.StructField("qid", T.LongType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("served_at", T.TimestampType()),
    ]
)

ACCOUNT_STATE = T.StructType(
    [
        T.StructField("policy", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("balance", MONEY),
        T.StructField("impressions", T.LongType()),
    ]
)

POLICY_SETTINGS = T.StructType(
    [
        T.StructField("policy", T.StringType()),
        T.StructField("ranking", T.StringType()),
        T.StructField("pricing", T.StringType()),
        T.StructField("num_ads", T.IntegerType()),
        T.StructField("output_no", T.IntegerType()),
    ]
)

# One row per ad shown: the balance after the charge, the impression number
# of the advertiser under the policy (a running total) and the charge.
LEDGER = T.StructType(
    [
        T.StructField("policy", T.StringType()),
        T.StructField("market", T.LongType()),
        T.StructField("qid", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("balance", MONEY),
        T.StructField("budget", MONEY),
        T.StructField("impression_no", T.LongType()),
        T.StructField("charge", MONEY),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
