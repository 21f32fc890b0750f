from reelscope.llm.language import identify, learn_profiles, ngram_counts, letter_table, predict_languages

# Made-up training sentences.
ENGLISH = "the weather in the north is colder than the weather in the south and the days are short"
GERMAN = "das wetter im norden ist kälter als das wetter im süden und die tage sind kurz und dunkel"


def test_counts_equal_a_plain_count():
    text = "Ab, b1c ab"
    padded = [" ab ", " b ", " c ", " ab "]
    want = {}
    for word in padded:
        for n in (1, 2, 3):
            for i in range(len(word) - n + 1):
                gram = word[i:i + n]
                if gram.strip() and " " not in gram[1:-1]:
                    want[gram] = want.get(gram, 0) + 1
    keys, counts = ngram_counts(text, letter_table())
    got = {}
    for key, n in zip(keys.tolist(), counts.tolist()):
        symbols = []
        while key:
            symbols.append(" " if (key & 0x1FFFFF) == 1 else chr((key & 0x1FFFFF) - 1))
            key >>= 21
        got["".join(reversed(symbols))] = n
    assert got == want


def test_predictions_and_odd_texts(make_docs):
    profiles = learn_profiles(make_docs([ENGLISH, GERMAN], ["en", "de"]))
    texts = ["the days in the north are short", "die tage im norden sind kurz", None, "", "123 !?", "é"]
    rows = {r["doc_id"]: r for r in identify(make_docs(texts), profiles).collect()}
    assert [rows[i]["lang_pred"] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert rows[5]["lang_pred"] in ("de", "en")
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert identify(make_docs([]), profiles).count() == 0
    assert [r["lang_pred"] for r in identify(make_docs(["text"]), {}).collect()] == ["und"]


def test_held_out_accuracy(spark, sf001):
    got = predict_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = got.where("held_out").join(docs, "doc_id").collect()
    assert got.count() == docs.count()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) >= 0.97
