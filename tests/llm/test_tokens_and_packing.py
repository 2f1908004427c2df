import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm.cutting_stock import packing_plan
from newsflow.llm.packing import pack, token_pieces
from newsflow.llm.token_counts import count_tokens
from newsflow.llm.tokens import default_tokenizer, read_tokenizer


@pytest.fixture(scope="module")
def tokens(texts):
    library = Tokenizer.from_file(default_tokenizer())
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_pieces_hold_every_token_once(documents, tokens):
    found = defaultdict(list)
    for row in pack(token_pieces(documents, default_tokenizer(), 64), 64).collect():
        found[row.doc_id].append(row)
    assert found.keys() == tokens.keys()
    for doc_id, rows in found.items():
        ids, at = np.array([*tokens[doc_id], 0], "<u4"), 0
        for row in sorted(rows, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)


def test_sequences_have_no_gaps_and_little_padding(spark, documents):
    pieces = token_pieces(documents, default_tokenizer())
    assert pack(pieces.limit(0)).count() == 0
    sequences = defaultdict(list)
    for row in pack(pieces.union(pieces)).collect():  # equal rows are packed each for itself
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for rows in sequences.values():
        end = 0
        for offset, length in sorted(rows):
            assert offset == end
            end += length
        assert end <= 1024
    used = sum(length for rows in sequences.values() for _, length in rows)
    assert used / (1024 * len(sequences)) > 0.97


@pytest.mark.parametrize("order", [None, "at"])
def test_sequences_follow_the_order_of_their_pieces(spark, order):
    pieces = spark.range(4000, numPartitions=1).select(
        "id", (4000 - F.col("id")).alias("at"),
        F.element_at(F.array(*map(F.lit, (1024, 600, 420, 300))), (F.xxhash64("id") % 2 + F.col("id") % 2 + 2).cast("int")).alias("length"))
    places = defaultdict(list)
    for row in pack(pieces, order=order).collect():
        places[row.sequence_id].append(row[order or "id"])
    means = [np.mean(places[i]) for i in range(len(places))]
    assert means == sorted(means)
    assert np.mean([max(p) - min(p) for p in places.values()]) < 200


@pytest.mark.parametrize("histogram", [{}, {7: 1}, {128: 3, 64: 5, 1: 1000}, {i: i * 37 % 101 for i in range(1, 129)}])
def test_plan_holds_exactly_the_items(histogram):
    plan, held = packing_plan(histogram, 128), defaultdict(int)
    for times, items in plan:
        assert sum(length * n for length, n in items.items()) <= 128
        for length, n in items.items():
            held[length] += times * n
    assert held == {length: n for length, n in histogram.items() if n}
    total, containers = sum(length * n for length, n in histogram.items()), sum(p.times for p in plan)
    assert containers <= 1.03 * total / 128 + 2


@pytest.mark.parametrize("looked_up", [500_000, 1])
def test_token_counts(documents, texts, tokens, nothing, looked_up):
    found = {r.doc_id: r for r in count_tokens(documents, default_tokenizer(), looked_up).collect()}
    assert {i: (r.n_bytes, r.n_tokens) for i, r in found.items()} == {
        i: (len((texts[i] or "").encode()), len(ids)) for i, ids in tokens.items()}
    assert found[1].source == "s1"
    assert count_tokens(nothing, default_tokenizer()).count() == 0


@pytest.mark.parametrize("looked_up", [500_000, 1])
def test_separators_among_control_characters_are_no_white_space(spark, looked_up):
    texts = ["end.\n\n\x1enext", "a \x1c\x1d b", "\x1f\x1f  \x1f", "é\n\n\x1enext"]  # made up for this test
    library = Tokenizer.from_file(default_tokenizer())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, default_tokenizer(), looked_up).collect()}
    assert found == {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
