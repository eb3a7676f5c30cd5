"""Base scores equal plain counting; the model equals a slow version and heeds the order of words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from hopscope.llm import mixing_lm, symbol_mixing


def corpus():
    rng = random.Random(8)  # made up for the test
    parts = ["the", "ing", "un", "re", "tion", "er", "al", "ed"]
    word = lambda: "".join(rng.choice(parts) for _ in range(min(5, 1 + int(rng.expovariate(0.8)))))
    texts = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(300)]
    return [None, "", " \n", "The  THE\tÉa \x1cb", "x" * 1000, *texts]


def test_scores(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in mixing_lm.score_documents(docs.repartition(4), mixing_lm.every_seventh).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), "\n"] for i, t in enumerate(texts)}
    out = dict(zip(tokens, mixing_lm.every_seventh(np.array(list(tokens)))))
    counts = Counter(w for i, t in tokens.items() if not out[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (out[i], len(words), n)
        assert row.n_known == sum(w in counts for w in words)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    held = [r for r in rows.values() if r.held_out and r.doc_id > 4]
    # The base gives any unseen word the same chance; only with its spelling is that a probability.
    spelled = sum((len(w) + 1) * math.log10(256) for r in held for w in tokens[r.doc_id] if w not in counts)
    assert sum(r.score for r in held) > sum(r.base_score for r in held) - spelled


def bits_of(symbol):
    """The code of a symbol: six bits for its length, then the bits below its leading one."""
    plain = bin(symbol + 1)[3:]
    return f"{len(plain):06b}{plain}"


def slow_score(texts, training, k, place, prior):
    """The log10 chance of one symbol of text k, by counting every bit anew, with weights as they start."""
    def contexts(t, i):
        return (texts[t][i - 1] if i else 0, texts[t][i - 2] if i > 1 else 0)

    last, before = contexts(k, place)
    others = [(bits_of(s), contexts(t, i)) for t, text in enumerate(texts) for i, s in enumerate(text)
              if training[t] and (t, i) != (k, place)]
    code, total = bits_of(texts[k][place]), 0.0
    for i, bit in enumerate(code):
        here, taken = (sum(n for s, n in prior.items() if bits_of(s).startswith(code[:j])) for j in (i, i + 1))
        if taken == here:
            continue
        one = [s for s, c in others if c[0] == last and s.startswith(code[:i])]
        if not one:
            return total + math.log10(prior[texts[k][place]] / here)
        two = [s for s, c in others if c == (last, before) and s.startswith(code[:i])]
        chance = taken / here
        dot = 0.0
        for seen, weight in ((one, 0.3), (two, 0.7)):
            chance = (sum(s[i] == bit for s in seen) + chance) / (len(seen) + 1)
            dot += weight * math.log(chance / (1 - chance))
        mixed = 1 / (1 + math.exp(-dot))
        if abs(dot) < 5:
            cell = math.floor(abs(dot) * 2)
            favoured = 1 / (1 + math.exp(-cell / 2 - 0.25))
            mixed = (mixed + (favoured if dot >= 0 else 1 - favoured)) / 2
        total += math.log10(mixed)
    return total


def fast_scores(texts, training, prior):
    flat = lambda rows: np.array([x for row in rows for x in row], np.int64)
    below = np.zeros(symbol_mixing.N_CELLS, np.int64)
    np.add.at(below, symbol_mixing.cells(np.array(list(prior))), list(prior.values()))
    return symbol_mixing.score_symbols(
        flat([0, *t[:-1]] for t in texts), flat([0, 0, *t[:-2]][:len(t)] for t in texts), flat(texts),
        flat([int(n)] * len(t) for t, n in zip(texts, training)), np.concatenate([[0], np.cumsum(below)]),
        symbol_mixing.Mixer(rate=0))


def test_symbols_equal_counting_every_bit():
    rng = random.Random(4)
    texts = [[min(int(rng.expovariate(0.3)), 30) for _ in range(rng.randint(1, 25))] for _ in range(12)]
    training = [k % 4 > 0 for k in range(12)]
    prior = Counter(s for t in texts for s in t)
    slow = [slow_score(texts, training, k, i, prior) for k, t in enumerate(texts) for i in range(len(t))]
    assert np.allclose(fast_scores(texts, training, prior), slow, atol=1e-4)


def test_chances_after_a_context_add_up():
    training = [[3, 5, 3, 5, 9, 3, 5, 3, 700, 3, 5, 9]] * 3
    prior = Counter(training[0])
    asked = [[3, 5, s] for s in prior]
    found = fast_scores(training + asked, [True] * 3 + [False] * len(asked), prior)[36:].reshape(-1, 3)[:, 2]
    assert math.isclose((10**found).sum(), 1, rel_tol=1e-4)


def test_symbol_stream():
    answers = pa.table({"symbol": [300, 0, 0], "spelling": ["", "cat", ""]})
    symbols, context, longer, sizes = mixing_lm.symbol_stream(np.array([3, 0]), np.array([0, 1, 2]), answers)
    assert symbols.tolist() == [300, *b"cat ", 10, 10]
    assert sizes.tolist() == [6, 1]
    assert context.tolist() == [20, 600, 2 * 99 + 1, 2 * (97 + 256 * 99) + 1, 2 * (116 + 256 * 97) + 1, 64, 20]
    assert longer[:2].tolist() == [10, 10] and longer[-1] == 10


def test_contexts_after_a_frequent_symbol_are_split():
    below = np.zeros(symbol_mixing.N_CELLS, np.int64)
    below[symbol_mixing.cells(np.array([300, 400]))] = [100_000, 1]
    parts = mixing_lm.context_parts(np.concatenate([[0], np.cumsum(below)]), 4)
    longer = np.arange(5000)
    assert len(np.unique(mixing_lm.split_contexts(np.full(5000, 600), longer, parts))) == mixing_lm.PARTS
    assert len(np.unique(mixing_lm.split_contexts(np.full(5000, 800), longer, parts))) == 1


def test_repeated_rows_stay_apart(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (1, "a b a b"), (2, None)], "doc_id long, text string")
    rows = mixing_lm.score_documents(docs.coalesce(1), lambda ids: ids == 2).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 5), (1, 5), (2, 1)]


def test_word_order_counts(spark):
    # Made up for the test: one sentence many times, then its words in order and shuffled.
    sentence = "the old boat left the small harbour before the first storm of the year".split()
    shuffled = random.Random(3).sample(sentence, len(sentence))
    texts = [" ".join(sentence)] * 40 + [" ".join(shuffled)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = mixing_lm.score_documents(docs, lambda ids: ids >= 39).where("held_out").orderBy("doc_id").collect()
    assert rows[0].n_known == rows[1].n_known == len(sentence) + 1
    assert math.isclose(rows[0].base_score, rows[1].base_score)
    assert rows[0].score > rows[1].score + 5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mixing_lm.score_documents(docs, mixing_lm.every_seventh).count() == 0
