"""The search for similar texts connects the same ones as comparing all pairs."""

import random

import pytest

from ledgerkit.llm.near_duplicates import shingles, spanning_links


def groups(count, links):
    parent = list(range(count))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(count)]


@pytest.mark.parametrize("percent", [50, 80, 85])
@pytest.mark.parametrize("size", [1, 2, 5])
def test_links_connect_what_all_pairs_connect(percent, size):
    draw = random.Random(100 * size + percent)
    for _ in range(20):
        texts = [b"", b" "]
        for _ in range(draw.randint(1, 5)):
            base = [str(draw.randint(0, 30)) for _ in range(draw.randint(1, 60))]
            for _ in range(draw.randint(1, 8)):
                words = list(base)
                for _ in range(draw.randint(0, 3)):
                    words[draw.randrange(len(words))] = str(draw.randint(0, 99))
                texts.append(" ".join(words).encode())
        draw.shuffle(texts)
        sets = [set(shingles([t], size)[0].tolist()) for t in texts]
        similar = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
                   and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        assert groups(len(texts), spanning_links(texts, size, percent)) == groups(len(texts), similar)
