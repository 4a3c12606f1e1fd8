"""Token ids against the tokenizer's own, and sequences that waste little."""

from __future__ import annotations

import os
from array import array

import numpy as np
from tokenizers import Tokenizer

from cardiolens.llm.packing import WordIds, pack, read_vocabulary, repacked, token_pieces


def test_ids_equal_those_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, words = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), WordIds(*read_vocabulary(folder))
    texts = ["", " ", "a<|endoftext|>b", "<|endoftext|>", "one  <|endoftext|>  two \n<|endoftext|><|endoftext|>", "it's 3 o'clock  ", "é\t\tü <|endoftext", "x" * 3000]
    for text in texts:
        assert list(array("I", words.of_text(text))) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_open_bins_are_packed_again():
    draw = np.random.default_rng(1)
    lengths = np.sort(draw.integers(1, 500, 5000))[::-1]
    bins, offsets = repacked(lengths, 1024)
    assert len(np.unique(bins)) <= -(-lengths.sum() // 1024) * 1.005
    for b in np.unique(bins)[::50]:
        inside = np.argsort(offsets[bins == b])
        starts, sizes = offsets[bins == b][inside], lengths[bins == b][inside]
        assert starts[0] == 0 and (starts[1:] == np.cumsum(sizes)[:-1]).all() and sizes.sum() <= 1024


def test_sequences_hold_the_ids(spark):
    docs = spark.createDataFrame([(i, "made up words " * i) for i in range(0, 900, 30)] + [(1, None)], "doc_id long, text string")
    rows = pack(token_pieces(docs, with_ids=True)).toPandas()
    assert (rows["ids"].map(len) == 4 * rows["length"]).all() and rows["length"].max() == 1024
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 1024
