"""Quality rules, token ids and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from contrail.llm import bpe, queries

RANKS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))


def measures(text):
    """The base measures, counted plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    n = Counter(windows)
    again = {k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_ids_match_the_public_library():
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=RANKS, special_tokens={})
    codec, draw = bpe.Codec(RANKS), random.Random(3)
    pieces = ["a", "the", " ", "  ", "\n", "\t", "'s", "'re", "é", "́", "漢", "😀", "½", "12", "!!", "\x1c", "\x85", "​", "<|endoftext|>"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["ab" * 20_000, "".join(draw.choices("abcdef", k=30_000)), " " * 5000]
    for text in texts:
        ids = codec.encode(text)
        assert list(map(int, ids.split())) == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoded_documents(spark, odd, documents):
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=RANKS, special_tokens={})
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = plain.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest((r.text or "").encode())))
    assert sorted(map(tuple, queries.token_ids(spark, odd).collect())) == sorted(want)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    assert bpe.encode(documents([]).limit(0), ranks).count() == 0
    ids = bpe.encode(documents(["the the", None]), ranks, with_ids=True).orderBy("doc_id").collect()
    assert [r.ids for r in ids] == [plain.encode_ordinary("the the"), []]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pipeline(spark, folder, request):
    root = request.getfixturevalue(folder)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    left = documents
    for name, step in corpus_pipeline.STAGES[:-1]:
        before, left = left, step(spark, left, root).checkpoint()
        assert left.columns == documents.columns, name
        assert 0 < left.count() and left.select("doc_id").subtract(before.select("doc_id")).isEmpty()
        if name == "exact dedup":
            assert left.count() == left.select("doc_id").distinct().count()
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.count() == left.count()
    assert tokens.where("size(ids) != n_tokens").isEmpty()
