"""Blocks of untidy markup, and the likeliest labels against every sequence of labels."""

import itertools
import random

from bidflow.llm.page_text import Field, features, leaf_blocks


def test_items_and_cells_need_no_end_tag():
    blocks = leaf_blocks("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><th>g<td>h</table><dl><dt>i<dd>j</dl>k")
    assert [b.text for b in blocks] == list("abcdefghijk")
    assert [b.place.depth for b in blocks] == [2, 2, 4, 2, 3, 3, 3, 3, 2, 2, 0]


def test_open_elements_keep_their_text():
    for tag in ("<li>", "<div>", "<p><b>", "<div class=x>"):
        assert [b.text for b in leaf_blocks(f"{tag}word " * 20_000)] == ["word"] * 20_000


def test_decoding_finds_the_likeliest_labels():
    rng = random.Random(5)
    page = [features(b) for b in leaf_blocks("<nav>Menu</nav><article><h1>Title</h1><p>Text, and more.<p>End.</article><footer>Contact")]
    names = sorted({name for block in page for name in block})
    for _ in range(50):
        model = Field({name: rng.gauss(0, 1) for name in names}, [[rng.gauss(0, 2) for _ in "ab"] for _ in "ab"])
        scores = model.scores(page)

        def total(labels):
            return sum(s for s, on in zip(scores, labels) if on) + sum(model.pairs[a][b] for a, b in itertools.pairwise(labels))

        assert tuple(model.decode(page)) == max(itertools.product((0, 1), repeat=len(page)), key=total)
