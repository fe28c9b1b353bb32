from hypothesis import given
from hypothesis import strategies as st

from bidflow.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_comparing_all(counts, min_length, min_count, ratio):
    n = {w: k for w, k in counts.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


@given(st.lists(st.text("abcéß漢🙂", max_size=6), min_size=1, max_size=8), st.lists(st.text("abcéß漢🙂", max_size=6), min_size=1, max_size=8))
def test_gram_matrix_finds_every_pair_one_edit_apart(left, right):
    i, j = spelling.near_pairs(left, right)
    assert set(zip(i.tolist(), j.tolist())) == {(x, y) for x, a in enumerate(left) for y, b in enumerate(right) if one_edit(a, b)}


def test_no_two_edits_lead_to_the_same_block():
    for classes in range(4, 20):
        steps = spelling._neighbours(classes)
        both_ways = steps + [-d for d in steps[1:]]
        assert len({d % spelling._MODULUS for d in both_ways}) == len(both_ways)


def test_groups_equal_comparing_all_words(spark):
    counts = {
        "separate": 300, "seperate": 30, "seperatee": 3, "separat": 31, "seprate": 2, "Separate": 12, "naïvely": 50, "naively": 5, "naïvly": 4,
        "abcdefg": 10, "abcdefh": 10, "abcdefi": 1, "short": 90, "shortt": 9, "gfedcba": 100, "x" * 5000: 20, "x" * 5001: 2, "漢字漢字漢字漢": 2, "漢字漢字漢字字": 40,
    }
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), ("",)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string"))
    assert {tuple(r) for r in got.collect()} == by_comparing_all(counts, 7, 2, 10)


def test_a_block_above_the_size_of_a_tile_keeps_its_pairs(spark):
    # made-up words with the same letters, so that all are in one block
    digits = "abcd"
    words = [f"{a}{b}{c}{d}{e}zzz" for a in digits for b in digits for c in digits for d in digits for e in digits]
    words = sorted({w + "".join(c * (5 - w.count(c)) for c in digits) for w in words} | {w + "q" for w in words})
    assert len(words) > spelling.TILE
    got = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string"), min_count=1)
    near = {r.word: r.n_near for r in got.collect()}
    keyed = {}
    for w in words:
        for i in range(len(w)):
            keyed.setdefault((i, w[:i], w[i + 1 :]), set()).add(w)
    want = {w: set() for w in words}
    for group in keyed.values():
        for w in group:
            want[w] |= group - {w}
    for w in words:
        for i in range(len(w)):
            if (shorter := w[:i] + w[i + 1 :]) in want:
                want[w].add(shorter)
                want[shorter].add(w)
    assert near == {w: len(vs) for w, vs in want.items()}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n int")).collect() == []
