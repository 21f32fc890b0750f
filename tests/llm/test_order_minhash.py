import random
from collections import Counter

import numpy as np

from reelscope.llm.order_minhash import (WordHashes, aligned_similarity, common_words, link_blocks, near_duplicates,
                                         one_per_class, shingles, sketches, word_hashes)

HASHES = WordHashes()


def hashed(text):
    words = word_hashes(text, HASHES)
    return words, shingles(words)


def longest_common(a, b):
    """Textbook table of the longest common subsequence, one row at a time."""
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b):
            diagonal, row[j + 1] = row[j + 1], diagonal + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def alike(a, b):
    """Word-by-word similarity of two texts; a bound by common words saves most tables."""
    a, b = (a or "").lower().split(), (b or "").lower().split()
    total = len(a) + len(b)
    if not total or 2 * (Counter(a) & Counter(b)).total() < 0.8 * total:
        return 0.0
    return 2 * longest_common(a, b) / total


def made_words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def edited(rng, words, share):
    """A copy with that share of its words replaced, dropped or doubled."""
    copy = [[w] for w in words]
    for i in rng.sample(range(len(words)), round(share * len(words))):
        copy[i] = rng.choice(([made_words(rng, 1)[0]], [], copy[i] * 2, [made_words(rng, 1)[0]]))
    return [w for part in copy for w in part]


def made_texts():
    """Made-up texts: originals with edited copies, exact copies, texts with a common passage, odd ones."""
    rng = random.Random(12)
    passage, texts = made_words(rng, 40), ["", None, " \n", "one two", "one two", "a b c d e f g h", "a b c d e f g h i"]
    for _ in range(40):
        base = made_words(rng, rng.randint(60, 400))
        texts.append(" ".join(base))
        texts += [" ".join(edited(rng, base, rng.random() * 0.08)) for _ in range(rng.randint(0, 4))]
    texts += [" ".join(made_words(rng, 90) + passage + made_words(rng, 60)) for _ in range(40)]
    return texts


def test_classes_equal_all_pairs(make_docs):
    texts = made_texts()
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and alike(texts[i], texts[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    docs = make_docs(texts)
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(label))
    kept = one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))


def test_finds_pairs_with_every_tenth_word_changed(make_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        base = made_words(rng, rng.randint(60, 500))
        texts += [" ".join(base), " ".join(w if rng.random() > 0.1 else made_words(rng, 1)[0] for w in base)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(make_docs(texts)).collect()}
    pairs = [(i, i + 1) for i in range(0, len(texts), 2) if alike(texts[i], texts[i + 1]) >= 0.88]
    assert len(pairs) > 200
    assert sum(found[a] == found[b] for a, b in pairs) >= 0.95 * len(pairs)


def test_links_across_classes_that_share_no_leader():
    """Made-up chain: the middle text is like both ends, which are unlike each other."""
    import pandas as pd

    rng = random.Random(3)
    base = made_words(rng, 200)
    left, right = made_words(rng, 30) + base[30:], base[:170] + made_words(rng, 30)
    texts = [" ".join(t) for t in (left, right, base)]
    assert alike(texts[0], texts[1]) < 0.8 < min(alike(texts[0], texts[2]), alike(texts[1], texts[2]))
    rows = pd.DataFrame({"doc_id": [1, 2, 3], "text": texts, "class": [1, 2, 3],
                         "keys": [sketches(hashed(t)[1]).tolist() for t in texts]})
    assert sorted(link_blocks(rows, rows, HASHES, 0.8)) == [(1, 3), (2, 3)]
    rows["class"] = [1, 2, 1]
    assert link_blocks(rows, rows, HASHES, 0.8) == [(2, 3)]


def test_alignment_equals_word_by_word_comparison():
    rng = random.Random(8)
    for _ in range(200):
        base = made_words(rng, rng.randint(1, 120))
        base += rng.choices(base, k=len(base) // 2)
        copy = edited(rng, base, rng.random() * 0.2)
        got, exact = aligned_similarity(hashed(" ".join(base)), hashed(" ".join(copy))), alike(" ".join(base), " ".join(copy))
        assert got <= exact + 1e-12
        if exact >= 0.85:
            assert got >= 0.8 or len(base) < 12


def test_common_words():
    rng = random.Random(2)
    for _ in range(200):
        a, b = rng.choices(range(6), k=rng.randint(0, 90)), rng.choices(range(6), k=rng.randint(0, 90))
        assert common_words(a, b) == longest_common(a, b)


def test_alignment_sees_order():
    words = [f"w{i}" for i in range(100)]
    a, b = hashed(" ".join(words)), hashed(" ".join(words[50:] + words[:50]))
    assert len(set(a[1].tolist()) & set(b[1].tolist())) == 92
    assert aligned_similarity(a, a) == 1.0 and aligned_similarity(a, b) < 0.8
    assert len(set(hashed("x " * 30)[1].tolist())) == 26


def test_long_text_is_read_whole():
    rng = random.Random(4)
    words = made_words(rng, 400_000)
    text = " ".join(words)
    whole = np.array([HASHES[w] for w in words], dtype=np.uint64)
    assert (word_hashes(text, HASHES) == whole).all()
    late = hashed(" ".join(words[:-40_000] + made_words(rng, 40_000)))
    assert 0.89 < aligned_similarity(hashed(text), late, 0.89) < 0.91
    assert aligned_similarity(hashed(text), late, 0.91) == 0.0


def test_no_documents(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
