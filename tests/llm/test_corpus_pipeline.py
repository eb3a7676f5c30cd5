"""The pipeline drops or cleans each kind of bad document and encodes what is left."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_rows_of_the_pipeline(spark, scratch_dir):
    # Made up for the test.
    rng = random.Random(12)
    line = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    text = lambda: [line(15) for _ in range(6)]
    first, second, third, item = text(), text(), text(), line(30)
    texts = {1: first, 2: [line(20)], 3: [*third[:3], item, *third[3:]], 4: [*second, first[2]], 5: [line(9)] * 12,
             6: first, 7: first}
    rows = [(i, "\n".join(x), "en", len("\n".join(x))) for i, x in texts.items()] + [(8, None, None, None), (9, "", "", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = lambda lines: tokenizer.encode("\n".join(lines), add_special_tokens=False).ids
    # Copies lose all their lines; of the documents that this empties one stays.
    assert found == {1: encoded(first), 4: encoded(second), 6: []}
