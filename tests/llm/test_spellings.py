"""Spelling variants against comparing all words. The words are made up for the test."""

import random

import pytest

from ticketflow.llm import spellings, tables


@pytest.fixture(autouse=True)
def code(spark):
    tables.ship_package(spark)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def by_comparing_all(counts):
    forms = {}
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(out, key=str)


def test_equal_to_comparing_all_words(spark):
    draw = random.Random(3)
    counts = {}
    for base in range(150):
        word = "".join(draw.choice("abcéÿ" if base % 3 else "ab") for _ in range(draw.randint(6, 9)))
        for size in (700, 130, 130, 20, 6):
            counts.setdefault(word, size)
            at, letter = draw.randrange(len(word)), draw.choice("abcéÿ")
            word = draw.choice([word[:at] + word[at + 1 :] + "a" * (len(word) < 7), word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rarely",)] * 4 + [("short",)] * 9 + [(None,)] * 9
    got = spellings.group_variants(spark.createDataFrame(rows, "word string"))
    got = sorted(map(tuple, got.collect()), key=str)
    assert got == by_comparing_all(counts)
    assert max(n for *_, n, _ in got) > 3 and sum(f is not None for _, f, *_ in got) > 100


def test_words_of_odd_texts(spark):
    texts = [None, "", "123 - ×", "Hello-WORLDLY Été ÉTAGÈRE x", "abcdef1abcdef " * 20_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = [tuple(r) for r in spellings.words_in(docs).collect()]
    assert sorted(found[:2]) == [(3, "worldly"), (3, "ÉtagÈre")] and found[2:] == [(4, "abcdef")] * 40_000
    assert spellings.group_variants(spellings.words_in(docs.limit(0))).count() == 0


def test_pivots_are_the_cheapest_pair():
    draw = random.Random(9)
    for _ in range(300):
        places = sorted(draw.sample(range(12), draw.randint(3, 8)))
        left_costs, right_costs = ({p: draw.randint(0, 9) for p in places} for _ in "lr")
        left, right = spellings.choose_pivots(places, list(left_costs.values()), list(right_costs.values()))
        cheapest = min(left_costs[a] + right_costs[b] for a in places for b in places if b - a >= 2)
        assert right - left >= 2 and left_costs[left] + right_costs[right] == cheapest
