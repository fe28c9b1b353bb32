"""Matching searches to the bids of their market inside one task.

Pairs of a search and a keyword bid far outnumber searches and bids, and in a busy
market their number grows with the square of the log.  So they are never shuffled:
bids and searches are, and each task builds the candidates of its searches.  Searches
travel as their text, which takes half the room of its terms, and are cut there.

* All rows of a small market meet in one partition.
* The searches of a market with more than ``BUSY_BIDS`` bids are dealt to all
  partitions, and its bids are copied to each.
* A market's bids are cut by advertiser into shards of about ``SHARD_BIDS``, which
  bounds the memory of a task.

Rows arrive sorted, each shard's bids before its searches, and candidates leave in
the order (market, shard, qid, advertiser_id), ``CHUNK`` matches at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.session import ship_code

BUSY_BIDS = 1024
SHARD_BIDS = 1_000_000
CHUNK = 1 << 18
ACCOUNT, BID, SEARCH = 0, 1, 2  # kinds of rows, in the order in which a task needs them
CANDIDATE_SCHEMA = (
    "qid bigint, market bigint, advertiser_id bigint, hits bigint, sum_bid decimal(18,2), "
    "keyword_count bigint, query_norm_sq bigint, budget decimal(18,2), ctc decimal(5,4)"
)


def bid_rows(bids: DataFrame) -> DataFrame:
    """Valid bids with their accounts (``matching.keyword_side``) as rows of the match."""
    return bids.select(
        "market",
        F.lit(BID).alias("kind"),
        F.lit(None).cast("long").alias("qid"),
        "advertiser_id",
        F.col("keyword").alias("text"),
        F.array((F.col("bid") * 100).cast("long")).alias("amounts"),
        F.col("keyword_count").alias("size"),
        "budget",
        "ctc",
    )


def search_rows(terms: DataFrame) -> DataFrame:
    """Searches (``matching.query_terms``) as rows of the match, with their ``day`` if they have one."""
    return terms.select(
        "market",
        F.lit(SEARCH).alias("kind"),
        "qid",
        F.lit(None).cast("long").alias("advertiser_id"),
        F.col("query").alias("text"),
        F.lit(None).cast("array<bigint>").alias("amounts"),
        F.lit(None).cast("long").alias("size"),
        F.lit(None).cast("decimal(18,2)").alias("budget"),
        F.lit(None).cast("decimal(5,4)").alias("ctc"),
        *[c for c in terms.columns if c == "day"],
    )


def candidates(terms: DataFrame, bids: DataFrame) -> DataFrame:
    """Every (search, advertiser) with a keyword in the search: its hits and the sum of its bids."""
    spark = terms.sparkSession
    ship_code(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # at most one market in BUSY_BIDS bids is busy, so this table is small
    busy = bids.groupBy("market").agg(F.count(F.lit(1)).alias("_bids")).filter(F.col("_bids") > BUSY_BIDS)
    busy = F.broadcast(busy.select("market", F.ceil(F.col("_bids") / SHARD_BIDS).cast("int").alias("_shards")))
    home = F.pmod(F.hash("market"), F.lit(n))
    shards = F.coalesce("_shards", F.lit(1))
    b = bid_rows(bids).join(busy, "market", "left")
    b = b.withColumn("shard", F.pmod(F.hash("advertiser_id"), shards))
    b = b.withColumn("_at", F.explode(F.when(F.col("_shards").isNull(), F.array(home)).otherwise(F.sequence(F.lit(0), F.lit(n - 1)))))
    s = search_rows(terms).join(busy, "market", "left")
    s = s.withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1)))
    s = s.withColumn("_at", F.when(F.col("_shards").isNull(), home).otherwise(F.pmod(F.hash("qid"), F.lit(n))))
    rows = b.unionByName(s).filter(F.col("market").isNotNull()).drop("_shards")
    rows = rows.repartitionById(n, "_at").drop("_at").sortWithinPartitions("market", "shard", "kind", "qid", "advertiser_id")
    return rows.mapInArrow(candidate_batches, CANDIDATE_SCHEMA)


def groups(batches, keys: list[str]):
    """Cut sorted batches where a key changes: (key, rows) pairs, in order."""
    for rb in batches:
        if rb.num_rows == 0:
            continue
        cols = [rb.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(rb.num_rows, bool)
        new[0] = True
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(new)
        for lo, hi in zip(starts.tolist(), [*starts[1:].tolist(), rb.num_rows]):
            yield tuple(int(c[lo]) for c in cols), rb.slice(lo, hi - lo)


def searches_with_bids(batches, keys: list[str]):
    """Batches of searches with their market's bids: (key, bids, searches).

    ``batches`` are sorted by the keys, then kind.
    """
    at, rows_of, bids = None, {}, None
    for (*key, kind), rows in groups(batches, [*keys, "kind"]):
        if at != key:
            at, rows_of, bids = key, {ACCOUNT: [], BID: []}, None
        if kind != SEARCH:
            rows_of[kind].append(rows)
        elif rows_of[BID]:
            bids = bids or MarketBids(rows_of[BID], rows_of[ACCOUNT])
            yield key, bids, rows


def candidate_batches(batches):
    """mapInArrow body: the candidates of rows sorted by (market, shard, kind, qid, advertiser_id)."""
    for (market, _), bids, searches in searches_with_bids(batches, ["market", "shard"]):
        norms = norms_sq(searches)
        for c in bids.match(searches):
            yield c.records(market, norms)


def _pieces(searches: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The pieces of the searches, cut at each space (``functions.text``), and the search of each."""
    lists = pc.split_pattern(searches.column("text"), " ")
    return lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def norms_sq(searches: pa.RecordBatch) -> np.ndarray:
    """Each search's sum of squared term frequencies; its empty pieces are one term."""
    pieces, search = _pieces(searches)
    term, tf = np.unique(search * len(pieces) + pieces.dictionary_encode().indices.to_numpy(), return_counts=True)
    return np.bincount(term // len(pieces), tf * tf, searches.num_rows).astype(np.int64)


def _money(cents: np.ndarray) -> pa.Array:
    """Whole cents as DECIMAL(18,2), which Arrow keeps as 128-bit whole numbers."""
    wide = np.stack([cents, cents >> 63], axis=1)
    return pa.Array.from_buffers(pa.decimal128(18, 2), len(cents), [None, pa.py_buffer(wide)])


def whole(decimals: pa.Array) -> np.ndarray:
    """Decimals as whole numbers of their last place: money as cents, rates as basis points."""
    wide = np.frombuffer(decimals.buffers()[1], np.int64).reshape(-1, 2)
    return wide[decimals.offset : decimals.offset + len(decimals), 0].copy()


class Candidates:
    """Some searches' candidates: numbers of search and account, hits and cents, one entry each."""

    def __init__(self, bids: MarketBids, searches: pa.RecordBatch, search, account, hits, cents):
        self.bids, self.searches = bids, searches
        self.search, self.account, self.hits, self.cents = search, account, hits, cents

    def records(self, market: int, norms: np.ndarray) -> pa.RecordBatch:
        search, account = pa.array(self.search), pa.array(self.account)
        a, s = self.bids.accounts, self.searches
        columns = {
            "qid": s.column("qid").take(search),
            "market": pa.array(np.full(len(search), market, np.int64)),
            "advertiser_id": a.column("advertiser_id").take(account),
            "hits": pa.array(self.hits),
            "sum_bid": _money(self.cents),
            "keyword_count": a.column("size").take(account),
            "query_norm_sq": pa.array(norms[self.search]),
            "budget": a.column("budget").take(account),
            "ctc": a.column("ctc").take(account),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


class MarketBids:
    """The bids of one market (or of one shard of it), found by keyword.

    ``saved`` keeps the rows of accounts that were saved earlier.
    """

    def __init__(self, batches: list[pa.RecordBatch], saved: list[pa.RecordBatch]):
        self.saved = saved
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        ids = rows.column("advertiser_id").to_numpy()
        first = np.append(True, ids[1:] != ids[:-1])
        self.accounts = rows.filter(pa.array(first))  # one row per advertiser
        account = np.cumsum(first) - 1
        words = rows.column("text").dictionary_encode()
        self.words = words.dictionary
        word = words.indices.to_numpy()
        order = np.argsort(word, kind="stable")
        self.account = account[order]
        self.cents = rows.column("amounts").flatten().to_numpy()[order]
        self.count = np.bincount(word, minlength=len(self.words))
        self.start = np.cumsum(self.count) - self.count

    def keep(self, accounts: np.ndarray) -> None:
        """Leave out the bids of all accounts but those marked."""
        kept = accounts[self.account]
        word = np.repeat(np.arange(len(self.count)), self.count)[kept]
        self.account, self.cents = self.account[kept], self.cents[kept]
        self.count = np.bincount(word, minlength=len(self.words))
        self.start = np.cumsum(self.count) - self.count

    def match(self, searches: pa.RecordBatch):
        """The candidates of the searches, in their order, about ``CHUNK`` matches at a time."""
        pieces, search = _pieces(searches)
        word = pc.index_in(pieces, value_set=self.words).fill_null(-1).to_numpy()
        known = (word >= 0) & (pc.binary_length(pieces).to_numpy() > 0)  # an empty piece matches nothing
        word, search = word[known], search[known]
        wanted = self.count[word] > 0
        term, tf = np.unique(search[wanted] * len(self.words) + word[wanted], return_counts=True)
        search, word = np.divmod(term, len(self.words))
        done = np.cumsum(self.count[word])
        lo = 0
        while lo < len(word):
            before = done[lo - 1] if lo else 0
            # whole searches, at least one
            hi = np.searchsorted(done, before + CHUNK, "right")
            hi = np.searchsorted(search, search[hi], "left") if hi < len(word) else hi
            hi = max(hi, np.searchsorted(search, search[lo], "right"))
            yield self._expand(searches, word[lo:hi], search[lo:hi], tf[lo:hi])
            lo = hi

    def _expand(self, searches: pa.RecordBatch, word, search, tf) -> Candidates:
        n = self.count[word]
        end = np.cumsum(n)
        bid = np.arange(end[-1]) + np.repeat(self.start[word] - end + n, n)
        key = np.repeat(search * len(self.accounts), n) + self.account[bid]
        hits, cents = np.repeat(tf, n), self.cents[bid]
        if (search[1:] == search[:-1]).any():  # an advertiser may bid on several words of a search
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            hits, cents, key = np.add.reduceat(hits[order], first), np.add.reduceat(cents[order], first), key[first]
        return Candidates(self, searches, *np.divmod(key, len(self.accounts)), hits, cents)
