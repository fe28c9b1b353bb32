"""Exact copies, shared lines and near duplicates against plain Python on small rows."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from bidflow.llm import exact_dedup, line_dedup, near_duplicates

ODD = [(1, "a b"), (2, None), (3, ""), (4, "a b"), (4, "a b"), (5, "A b"), (None, "a b"), (6, "x" * 50_000)]


def _docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumn("place", F.lit("clash")).withColumn("row_id", F.lit(1))


def test_exact_copies_keep_one_row_of_each_text(spark):
    found = exact_dedup.find_copies(_docs(spark, ODD)).collect()
    assert len(found) == len(ODD)
    texts = {hashlib.sha256((t or "").encode()).hexdigest() for _, t in ODD}
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(texts)
    same = [r for r in found if r.text_sha256 == hashlib.sha256(b"a b").hexdigest()]
    assert {(r.keep_id, r.group_size) for r in same} == {(4, 4)}
    assert exact_dedup.find_copies(_docs(spark, [])).count() == 0


def test_equal_digests_of_different_texts_are_told_apart(spark):
    rows = [(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")]
    found = exact_dedup.find_copies(_docs(spark, rows), digest=lambda t: F.unhex(F.hex(F.length(t)))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1)}


def test_exact_copies_meet_rows_of_earlier_calls(spark, tmp_path):
    first, second = _docs(spark, [(9, "a"), (2, "b")]), _docs(spark, [(1, "a"), (3, "c")])
    exact_dedup.find_copies(first, state_dir=str(tmp_path))
    found = exact_dedup.find_copies(second, state_dir=str(tmp_path), earlier=first).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in found} == {1: (9, False), 3: (3, True)}


def _cleaned(rows, least):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    held = [{key(x) for x in (t or "").split("\n")} - {""} for _, t in rows]
    often = {k for keys in held for k in keys if sum(k in h for h in held) >= least}
    return sorted("\n".join(x for x in (t or "").split("\n") if key(x) not in often) for _, t in rows)


def test_shared_lines_go_and_come_back(spark):
    rows = [(i, f"own {i}\n Shared \n\nend") for i in range(3)] + [(3, "SHARED\t"), (4, None), (5, "Ä\n\x85shared"), (5, "Ä")]
    docs = _docs(spark, rows)
    index = line_dedup.build_index(spark, docs, min_docs=3)
    texts = lambda i: sorted(r.text for r in line_dedup.drop_frequent_lines(docs, i).collect())
    assert texts(index) == _cleaned(rows, 3)
    # without two of its documents the line is rare again; added back, it is frequent
    some = docs.filter("doc_id < 2")
    fewer = index.remove(some)
    assert texts(fewer) == sorted(t or "" for _, t in rows)
    assert texts(fewer.add(some)) == texts(index)


def test_cuckoo_filter_holds_what_was_not_deleted():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    cells = line_dedup.CuckooFilter(1000)  # too small, so some keys overflow
    cells.insert(keys)
    cells.delete(keys[:1000])
    again = line_dedup.CuckooFilter(state=cells.to_bytes())
    assert again.contains(keys[1000:]).all()
    assert again.contains(keys[:1000]).mean() < 0.5


def _groups(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, at = [(0, None), (1, ""), (2, "one"), (3, "one"), (4, "two words")], 5
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([12, 60, 200]))
        for _ in range(8):
            copy = [rng.choice(words) if rng.random() < rng.choice([0.0, 0.01, 0.03]) else w for w in base]
            rows.append((at, " ".join(copy)))
            at += 1
    for size, percent in ((3, 90), (5, 80)):
        found = near_duplicates.find_groups(_docs(spark, rows), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, size, percent)


def test_slices_with_fewer_words_than_a_shingle():
    for n in range(7):
        (found,) = near_duplicates.shingle_sets(pa.array([" ".join("abcdefg"[:n])]), 5)
        assert len(found) == (n > 0) + max(0, n - 5)


def test_copies_of_rows_with_any_column_names(spark):
    rows = spark.createDataFrame([(1, "a b", "x"), (2, "a b", "y"), (3, "c", "z")], "doc_id long, text string, file string")
    rows = rows.select("*", *[F.lit(c).alias(c) for c in ("_file", "_row", "row", "number", "doc", "component_id", "_metadata")])
    for keep in (exact_dedup.keep_one, near_duplicates.keep_one):
        kept = keep(rows)
        assert kept.columns == rows.columns and kept.count() == 2


def test_near_copies_keep_one_row_of_each_group(spark):
    base = [f"w{i}" for i in range(100)]
    near = " ".join(base[:-1])
    rows = [(5, " ".join(base)), (7, near), (7, "another text of its own"), (3, near + " x"), (3, near + " y"), (None, near + " z"), (None, "no id"), (8, None)]
    found = near_duplicates.keep_one(_docs(spark, rows).coalesce(1), 5, 80)
    assert found.columns == ["doc_id", "text", "place", "row_id"]
    texts = {(r.doc_id, r.text) for r in found.collect()}
    assert len(texts & {rows[3], rows[4]}) == 1
    assert texts - {rows[3], rows[4]} == {rows[2], rows[6], rows[7]}


def test_linked_sets_share_an_index_entry():
    import numpy as np

    rng = np.random.default_rng(2)
    sketch = np.where(rng.random(near_duplicates.SKETCH) < 0.8, 100, 1)  # most shingles are frequent
    for size in (2, 9, 10, 40, 127, 130, 900):
        for _ in range(20):
            base = np.unique(rng.integers(0, 1 << 62, size).astype(np.uint64))
            keep = rng.permutation(base)[: -(-9 * len(base) // 10)]
            one, two = (near_duplicates.signatures(np.sort(x), sketch, 50, 90) for x in (base, keep))
            assert len(np.intersect1d(one, two))
