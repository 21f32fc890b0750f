import hashlib
import random
from collections import Counter

from reelscope.llm.repeated_passages import removal_digests, remove_repeats


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        out.append((len(d), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(),
                    bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_texts():
    """Made-up texts that share passages around the length limit, periodic ones and copies with edits."""
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))
    passages = [words(70), words(45)[:199], words(50)[:200], words(50)[:201], "line " * 30]
    texts = ["", None, "a" * 199, "b" * 200, "c" * 201, "xy" * 400, "short"]
    for _ in range(60):
        parts = [words(rng.randint(0, 60)) for _ in range(3)]
        parts[1:1] = rng.sample(passages, 2)
        texts.append("|".join(parts))
    base = words(200)
    for _ in range(30):
        at = rng.randrange(len(base))
        texts.append(base[:at] + "#" + base[at + rng.randint(0, 2):])
    return texts + [texts[10]] * 3


def test_removal_equals_brute_force(make_docs):
    texts = made_texts()
    docs = make_docs(texts)
    rows = {r["doc_id"]: r for r in removal_digests(docs).collect()}
    want = plain(texts)
    assert len(rows) == len(texts)
    for i, (n, removed, spans, kept) in enumerate(want):
        assert (rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"]) == (n, removed, spans), i
        assert rows[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    # Counting single windows, as for keys with very many runs, gives the same rows.
    assert {r["doc_id"]: r for r in removal_digests(docs, wide_key=1).collect()} == rows
    cut = remove_repeats(docs)
    assert cut.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert got == {i: None if texts[i] is None else w[3].decode(errors="ignore") for i, w in enumerate(want)}


def test_no_documents(make_docs):
    assert removal_digests(make_docs([])).count() == 0
