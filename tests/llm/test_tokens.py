"""Encoders and counters give what the public tokenizer libraries give."""

import os
from collections import Counter, defaultdict

import numpy as np

from hoopframe.llm.byte_bpe import ByteBpe, encode_texts, round_trip_digests
from hoopframe.llm.packing import LINEAR_COST, balance, pack_documents
from hoopframe.llm.token_counts import count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_byte_bpe_encodes_like_tiktoken_and_decodes_back(texts, rows, tokenizers_dir):
    import tiktoken

    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        own = ByteBpe.from_file(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    expected = Counter((r[0], tuple(library.encode_ordinary(r[1] or ""))) for r in rows)
    found = encode_texts(texts, path).collect()
    assert Counter((r[0], tuple(r[1])) for r in found) == expected
    assert all(own.decode(ids) == (t or "").encode() for t, ids in ((r[1], own.encode(r[1] or "").tolist()) for r in rows))
    assert round_trip_digests(texts.limit(0), path).count() == 0


def test_long_runs_encode_like_tiktoken_in_seconds(tokenizers_dir):
    import time

    import tiktoken

    with open(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        own = ByteBpe.from_file(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    start = time.time()
    for text in ("a" * 100_000, "-" * 4000, " " * 50_000, "=-" * 20_000, "ab" * 300 + "-" * 999):
        assert own.encode(text).tolist() == library.encode_ordinary(text)
    assert time.time() - start < 60


def test_token_counts_equal_sentencepiece(texts, rows, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    expected = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or ""))) for r in rows)
    assert Counter(map(tuple, count_tokens(texts, path).collect())) == expected


def test_packing_places_each_token_once(texts, rows, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(texts.where("doc_id is not null").dropDuplicates(["doc_id"]), path, end_id=1).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            joined = [i for _, ids in sorted(documents[doc_id]) for i in ids]
            assert joined == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or end < 2048 and end & (end - 1) == 0


def test_balance_is_near_that_of_plain_greedy_packing():
    """Costs of full sequences against whole documents put one by one, longest first, where the cost is least."""
    import random

    rng = random.Random(6)
    lengths = [min(2000, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(3000)]
    cost = lambda n: LINEAR_COST * n + n * n
    packed = Counter()
    for _, _, n, sequence, _ in balance(lengths, 2048):
        packed[sequence] += cost(n)
    full = sum(lengths) // 2048
    plain = [0] * full
    for n in sorted(lengths, reverse=True):
        plain[plain.index(min(plain))] += cost(n)
    own = [packed[s] for s in range(full)]
    assert max(own) / (sum(own) / full) < 1.05 * max(plain) / (sum(plain) / full)
