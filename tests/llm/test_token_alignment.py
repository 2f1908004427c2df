"""Aligned tokens against a plain version that tokenises whole texts.  All texts are made up."""

from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm import jobs
from newsflow.llm.token_alignment import align_tokens, default_pieces, group_ends
from newsflow.llm.tokens import default_tokenizer

ODD = ["", None, " ", "  ", "a ", " a", "a  b", "a\n b", "a\n  b\t c ", "it's <|endoftext|> here", "<s> [INST] <0x41> </s>", "▁a b",
       "ﬁne ½ text", "日本語 の テキスト", "🙂 🙂🙂 x", "é ÿ ɏ x", "word" * 3000, "1234 5678", "tab\tseparated text", "Ωmega 　 wide", "x\x00y z",
       "... --- !!!", "​ zero width", "same words", "same words", "many   spaces    here     "]


def plain(texts):
    """Counts and groups of every text, straight from the definition."""
    import json

    from sentencepiece import SentencePieceProcessor

    from newsflow.llm.tokens import _byte_characters

    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    names = {i: name for name, i in json.load(open(default_tokenizer()))["model"]["vocab"].items()}
    byte = _byte_characters()
    second = SentencePieceProcessor(model_file=default_pieces())

    def piece_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in names[i])) for i in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in second.encode(text or "")]
        if not text or {b"".join(t for _, t in side) for side in (a, b)} != {f" {text}".encode()}:
            rows.append(([], []))
            continue
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((at, at + len(token), i))
                at += len(token)
            spans.append(found)
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [([], []) for _ in ends]
        for n, side in enumerate(spans):
            for _, e, i in side:
                groups[bisect_left(ends, e)][n].append(i)
        links, j = [], 0
        for s, e, i in spans[0]:
            while spans[1][j][1] <= s:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][0] < e:
                links.append((i, spans[1][k][2]))
                k += 1
        rows.append((groups, links))
    documents = Counter(pair for _, links in rows for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
             sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links),
             ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)) for groups, links in rows]


@pytest.mark.parametrize("looked_up", [500_000, 20])
def test_odd_texts_as_in_the_plain_version(spark, looked_up):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3)
    rows = align_tokens(docs, default_tokenizer(), default_pieces(), looked_up).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(plain(ODD)))


def test_job_as_in_the_plain_version(spark, documents, texts, work_dir):
    documents.write.parquet(f"{work_dir}/documents.parquet")
    expected = {i: (*row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest()) for i, row in zip(texts, plain(texts.values()))}
    assert {r.doc_id: tuple(r)[1:] for r in jobs.token_alignment(spark, work_dir).collect()} == expected


def test_groups_end_where_both_sides_do():
    # one long chain of tokens that overlap until the very end, then two groups of a token each
    ends_a = np.r_[np.arange(2, 2001, 2), 2001, 2002, 2003]
    ends_b = np.r_[np.arange(1, 2001, 2), 2001, 2002, 2003]
    a, b = group_ends(ends_a, ends_b)
    assert a.tolist() == [0] * 1001 + [1, 2] and b.tolist() == [0] * (len(ends_b) - 2) + [1, 2]


def test_other_columns_and_empty_tables(spark, nothing):
    docs = spark.createDataFrame([(1, "some text", 3, "x", "y")], "doc_id long, text string, row int, pair string, rest string")
    row = align_tokens(docs, default_tokenizer(), default_pieces()).first()
    assert (row.doc_id, row.row, row.pair, row.rest, row.n_a) == (1, 3, "x", "y", 2)
    assert align_tokens(nothing, default_tokenizer(), default_pieces()).count() == 0


def test_texts_are_tokenised_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(number):
        read.add(1)
        return f"text number {number}"

    rows = align_tokens(spark.range(20).select("id", text("id").alias("text")), default_tokenizer(), default_pieces()).collect()
    assert len(rows) == 20 and read.value == 20
