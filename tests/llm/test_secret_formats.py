import hashlib
import random
import re

from reelscope.llm.secret_formats import (LONGEST, Automaton, document_secrets, find_secrets, labelled_credentials,
                                          learn_formats, learn_prose, redact_secrets, secret_spans)

ASSIGN = (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
          r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Made-up credentials in made-up texts.
TEXTS = ["é password = 'abcDEF123456', Token:short API_KEY=\"zzzzzzzzzzzz\"", "AKIAABCDEFGHIJKLMN AKIAABC",
         "0123456789abcdef0 token=0123456789abcdef01", "secret", "", None, "ſecret=abcdefabcdef12",
         "deadbeefdeadbeef", "tokentoken==aaaaaaaaaaaaaa"]


def plain_spans(text):
    out = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    out += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18]
    out += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [s[2] for s in sorted(out)]


def test_pattern_spans_equal_a_plain_search(spark, make_docs, sf0001):
    texts = TEXTS + [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    for r in find_secrets(make_docs(texts), []).collect():
        want = plain_spans(texts[r["doc_id"]] or "")
        assert r["spans"] == ",".join(want)
        assert r["base_sha256"] == hashlib.sha256(r["spans"].encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] \
            == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]


def test_learned_format_finds_values_without_keyword(spark, make_docs):
    # Made-up keys: "sk_" and 20 mixed characters.
    rng = random.Random(4)
    key = lambda: "sk_" + "".join(rng.choices("abcdefghijkmnpqrstuvwxyz23456789", k=20))
    docs = make_docs([f"token={key()} end" for _ in range(200)])
    formats = learn_formats(labelled_credentials(docs))
    assert len(formats) == 1 and len(formats[0].next) > 1
    value = key() + "7"
    plain = "call 555-0100-2234-11 on 2026-01-02T10:00 or see internationalisation"
    tests = make_docs([f"it is {value}.", plain, None, ""])
    rows = {r["doc_id"]: r["spans"] for r in find_secrets(tests, formats).collect()}
    assert rows == {0: f"format:6:{6 + len(value)}", 1: "", 2: "", 3: ""}
    cleaned = redact_secrets(tests, formats)
    assert cleaned.columns == tests.columns
    assert [r["text"] for r in cleaned.orderBy("doc_id").collect()] == ["it is [format].", plain, None, ""]


def test_learned_format_finds_values_of_letters_only(spark, make_docs, sf0001):
    # Made-up passwords of 16 letters.
    rng = random.Random(5)
    password = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=16))
    formats = learn_formats(labelled_credentials(make_docs([f"password={password()} end" for _ in range(200)])))
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    words = [w for t in texts for w in re.findall("[A-Za-z]{12,}", t or "")]
    prose = learn_prose(make_docs(texts))
    docs = make_docs([f"it is {password()}.", " ".join(words), None])
    assert len(words) > 20
    assert [r["spans"] for r in find_secrets(docs, formats, prose).orderBy("doc_id").collect()] \
        == ["format:6:22", "", ""]
    assert redact_secrets(docs, formats, prose).orderBy("doc_id").first()["text"] == "it is [format]."


def test_long_values_are_scored_to_their_end():
    # Made-up keys: "sk_" and groups of two letters and a digit.
    rng = random.Random(6)
    groups = lambda n: "sk_" + "".join(rng.choice("xyz") + rng.choice("XYZ") + rng.choice("123") for _ in range(n))
    formats = [Automaton([groups(4 + int(rng.expovariate(0.1))) for _ in range(400)])]
    value = groups(200)
    assert secret_spans(f"it is {value} here", formats) == [(6, 6 + len(value), 3)]
    assert secret_spans(f"it is {value}/// here", formats) == []
    assert secret_spans(f"it is {value}xX here", formats) == []


def test_formats_of_long_values_only(make_docs):
    # Made-up keys: a digit and 400 capitals.
    rng = random.Random(7)
    key = lambda n: "7" + "".join(rng.choices("GHJKLMNPQRSTUVWXYZ", k=n))
    credentials = labelled_credentials(make_docs([f"token={key(400)} end" for _ in range(50)]))
    assert {len(r["value"]) for r in credentials.collect()} == {LONGEST + 1}
    formats = learn_formats(credentials)
    value = key(400)
    assert secret_spans(f"it is {value} here", formats) == [(6, 6 + len(value), 3)]
    assert secret_spans(f"it is {value}/a here", formats) == []


def test_automaton_is_a_distribution():
    model = Automaton(["ab1", "ab2", "ab", "b1"] * 30)
    for state in range(len(model.next)):
        out = model.ends[state] + sum(n for _, n in model.next[state].values())
        assert out in (0, model.arrivals[state]) or model.arrivals[state] == 0
    assert Automaton([]).score("abc") == float("-inf")


def test_no_documents(make_docs, spark, sf0001):
    assert find_secrets(make_docs([]), learn_formats(labelled_credentials(make_docs([])))).count() == 0
    assert document_secrets(spark, sf0001).where("spans != ''").count() > 0
