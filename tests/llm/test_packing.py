import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelscope.llm.harmonic_packing import cut, pack_documents
from reelscope.llm.matrix_output import best_fit_decreasing, packed_matrices
from reelscope.llm.word_tokens import WordTokenizer, vocabulary_path, windows

# Made-up texts: odd spaces, combining marks, special-token strings, digits and runs of signs.
ODD = ["", None, "  ", "It's 3.5, isn't it?., ...ok!, ", "é, a b\x1cc \x85 ΟΔΟΣ. ΣΑΣ,", "<|endoftext|>, x.",
       "東京,12.5.'s, don't'll. ½, ²."]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(vocabulary_path())
    t.encode_special_tokens = True
    return t


def whole(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


def made_texts(n=400, seed=5):
    rng = random.Random(seed)
    words = ["river", "stone,", "light.", "under", "seven", "12", "x-ray"]
    return [" ".join(rng.choices(words, k=int(rng.paretovariate(0.7)) % 9_000)) for _ in range(n)]


def test_ids_equal_the_library(library, sf0001, spark):
    own = WordTokenizer(vocabulary_path())
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    for text in ODD + texts:
        assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == whole(library, text)


def test_windows_cut_at_white_space():
    text = "ab cd " * 400_000
    assert "".join(windows(text)) == text and len(list(windows(text))) > 1


def test_cuts_are_whole_and_fit_their_class():
    for length in [*range(1, 3_000), 100_001]:
        pieces = cut(length)
        assert sum(n for n, _ in pieces) == length
        assert all(n * k <= 2_048 for n, k in pieces)


@pytest.mark.parametrize("texts", [ODD, [], made_texts()])
def test_harmonic_packing_is_lossless(make_docs, library, texts):
    rows = [r.asDict() for r in pack_documents(make_docs(texts), vocabulary_path()).collect()]
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert len(by_doc) == len(texts)
    for i, text in enumerate(texts):
        ids, at = np.array(whole(library, text), dtype="<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2_048
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= total / 2_048 * 1.01 + 1.5


def test_best_fit_matches_a_plain_search():
    rng = random.Random(1)
    for _ in range(50):
        lengths = [rng.randint(1, 64) for _ in range(rng.randint(0, 80))]
        free = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, f in enumerate(free) if f >= n]
            if fits:
                free[min(fits, key=lambda i: free[i])] -= n
            else:
                free.append(64 - n)
        bins = best_fit_decreasing(lengths, 64)
        assert sorted(64 - sum(lengths[i] for i in b) for b in bins) == sorted(free)


def test_matrices_hold_every_token_once(make_docs, library):
    texts = ODD + made_texts(150, 8)
    docs = {}
    for r in packed_matrices(make_docs(texts), vocabulary_path()).collect():
        line, ends = np.frombuffer(r["ids"], dtype="<u2"), r["cu_seqlens"]
        assert len(line) == 2_048 and ends[0] == 0 and ends[-1] == r["n_tokens"] and not line[ends[-1]:].any()
        assert r["position_resets"] == [e for e in ends if e < 2_048]
        for doc, start, a, b in zip(r["doc_ids"], r["doc_starts"], ends, ends[1:]):
            docs.setdefault(doc, []).append((start, line[a:b].tolist()))
    assert {i: [x for _, part in sorted(p) for x in part] for i, p in docs.items()} \
        == {i: whole(library, t) for i, t in enumerate(texts)}
    assert packed_matrices(make_docs([]), vocabulary_path()).count() == 0
