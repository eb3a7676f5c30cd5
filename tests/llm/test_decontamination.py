"""Leaked items are found, whole or reordered, and clean documents are not."""

from __future__ import annotations

import random
import time

from hopscope.llm import decontamination


def test_leaks(spark):
    # Made up for the test.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    items = [[word() for _ in range(30)] for _ in range(5)]
    other = [word() for _ in range(3000)]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(5, None), (6, ""), (7, "too short"), (8, " ".join(items[0]))]
    texts = [
        None, "", " ".join(other),
        " ".join(other[:500] + items[0] + other[500:]),
        " ".join(items[1]).upper().replace(" ", ",  "),
        " ".join(items[2][15:] + other[:9] + items[2][:15]),
        " ".join(items[3][:10] + other[:20]),
        " ".join(items[4][:8] * 9),
        "too short",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    for block_chars in (1, 1 << 20):
        rows = decontamination.leaks(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id, r.covered_words) for r in rows} == {(3, 0, 30), (3, 8, 30), (4, 1, 30), (5, 2, 30)}
    kept = decontamination.keep_clean(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 6, 7, 8}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_tiles_take_longest_first():
    assert decontamination.tiles(list(range(12)), [5, 6, 7, 8, 9, 10, 99, 0, 1, 2, 3, 4, 5]) == [(5, 0, 6), (0, 7, 5)]


def plain_tiles(item, text, least):
    """Every length from the longest down, every place of the text, every place of the item."""
    used_item, used_text, made = set(), set(), []
    for n in range(min(len(item), len(text)), least - 1, -1):
        for j in range(len(text) - n + 1):
            for i in range(len(item) - n + 1):
                if (item[i:i + n] == text[j:j + n] and -1 not in text[j:j + n]
                        and used_item.isdisjoint(range(i, i + n)) and used_text.isdisjoint(range(j, j + n))):
                    made.append((i, j, n))
                    used_item.update(range(i, i + n))
                    used_text.update(range(j, j + n))
    return made


def test_tiles_equal_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        item = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(25))]
        text = [rng.choice([-1, *range(3)]) for _ in range(rng.randrange(20))] + item[rng.randrange(9):][:12] + item[:7]
        least = rng.choice([1, 2, 5])
        assert decontamination.tiles(item, text, least) == plain_tiles(item, text, least)


def test_long_items_take_seconds():
    rng = random.Random(5)
    item = [rng.randrange(3000) for _ in range(10_000)]
    cuts = sorted(rng.sample(range(10_000), 150))
    parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
    rng.shuffle(parts)
    start = time.process_time()
    made = decontamination.tiles(item, [c for part in parts for c in part])
    assert sum(n for _, _, n in made) > 9000
    assert decontamination.tiles([1] * 10_000, [1] * 9_000) == [(0, 0, 9000)]
    assert time.process_time() - start < 30
