"""Connected components against a plain search, and token caches that are let go while in use."""

from __future__ import annotations

import os
import random

from spendlens.llm import tokens
from spendlens.llm.components import connected_components


def smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    least = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_equal_a_plain_search(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    ring = [(2000 + i, 2000 + (i + 1) % 15) for i in range(15)]
    star = [(3000, 3000 + i) for i in range(1, 50)] + [(3100 + i, 3049) for i in range(20)]
    mixed = [(draw.randrange(200), draw.randrange(200, 400)) for _ in range(150)]
    links = [*chain, *ring, *star, *mixed, *mixed[:10]]
    draw.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([(5, 5)], "a long, b long")).count() == 0
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_forgotten_words_are_encoded_again():
    text = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = tokens.TokenEncoder(text)
    texts = ["The owl's feathers, wet and grey.", "", "  The owl  sleeps\n"]
    first = encoder.encode(texts)
    assert encoder.words and encoder.idle.daemon
    encoder.forget()
    assert not encoder.words
    assert encoder.encode(texts) == first == encoder._encode(texts)
    encoder.idle.cancel()
