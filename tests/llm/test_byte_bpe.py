import hashlib
import os
import random

import pytest
import regex
import tiktoken

from reelscope.llm.byte_bpe import (_WINDOW, RANK_FILE, SPLIT_PATTERN, ByteBpe, encode_digests, read_ranks,
                                    split_pieces)

# Made-up texts with mixed scripts, odd spacing and repeated characters.
TEXTS = ["", " ", "Hello  world's end\n\n  42 aaaaaaaaaaaaaaaa", "żółć 東京 🎬🎬 \t x", "they'll'll ''s 's",
         "ab" * 3_000, "a" * 2_000, "é" * 700 + " tail", None]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def ranks(rank_file):
    with open(rank_file, "rb") as f:
        return read_ranks(f.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_equal_the_library(ranks, library):
    rng = random.Random(3)
    alphabet = "aaeeinorst thing é東'\n"
    pieces = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))).encode() for _ in range(3_000)]
    bpe = ByteBpe(ranks)
    for piece, ids in zip(pieces, bpe.encode_pieces(pieces)):
        assert ids == library._core_bpe.encode_single_piece(piece)
        assert bpe.decode(ids) == piece


def test_digests_equal_the_library(make_docs, rank_file, library):
    rows = {r["doc_id"]: r for r in encode_digests(make_docs(TEXTS), rank_file).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_windows_do_not_change_the_pieces():
    text = "word  word's 12 \n" * 80_000 + "x" * 1_300_000 + "   end"
    pattern = regex.compile(SPLIT_PATTERN)
    assert [p for part in split_pieces(text, pattern) for p in part] == pattern.findall(text)


@pytest.mark.parametrize("ending", ["'ll", "'re", "'ve", "'s", "  x", " 12"])
@pytest.mark.parametrize("inside", [1, 2])
def test_a_window_may_end_inside_a_piece(ending, inside):
    text = ("a " * _WINDOW)[:_WINDOW - inside - 2] + "we" + ending + " go on"
    pattern = regex.compile(SPLIT_PATTERN)
    assert text[_WINDOW - inside:].startswith(ending)
    assert [p for part in split_pieces(text, pattern) for p in part] == pattern.findall(text)


def test_empty_table(make_docs, rank_file):
    assert encode_digests(make_docs([]), rank_file).collect() == []
