import random

import pytest
from corpus import corpus, odd_rows, sentence, varied

from txrisk.llm.fingerprints import Prefixes, fingerprint, fingerprint_likeness, likeness, with_fingerprints


def test_spans_and_common_extensions_match_plain_comparison():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ("".join(rng.choice("ab😀") for _ in range(rng.randint(1, 40))) for _ in range(2))
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        n = rng.randint(0, min(len(a) - i, len(b) - j))
        one, other = Prefixes.of(a), Prefixes.of(b)
        assert (one.spans([i], [i + n]) == other.spans([j], [j + n]))[0] == (a[i : i + n] == b[j : j + n])
        shared = 0
        while a[i : i + shared + 1] == b[j : j + shared + 1] and max(i, j) + shared < max(len(a), len(b)):
            if i + shared >= len(a) or j + shared >= len(b):
                break
            shared += 1
        assert one.extension(i, other, j) == shared


def test_likeness_follows_the_shared_text():
    rng = random.Random(5)
    for words in (30, 300, 9000):
        a, b = sentence(rng, words), sentence(rng, words)
        half = a[: len(a) // 2] + b[: len(a) // 2]
        moved = sentence(rng, 5) + " " + a
        assert likeness(fingerprint(a), fingerprint(a)) == 1
        assert likeness(fingerprint(a), fingerprint(b)) < 0.05
        assert 0.25 < likeness(fingerprint(a), fingerprint(half)) < 0.6
        assert likeness(fingerprint(a), fingerprint(half)) == likeness(fingerprint(half), fingerprint(a))
        if words > 100:
            assert likeness(fingerprint(a), fingerprint(moved)) > 0.8


def test_repeated_short_and_very_long_texts():
    assert likeness(fingerprint(""), fingerprint("")) == 1
    assert likeness(fingerprint(""), fingerprint("x")) == 0
    assert likeness(fingerprint("abcd"), fingerprint("abxx")) == 0.5
    repeated = "the " * 100_000
    assert likeness(fingerprint(repeated), fingerprint(repeated[:200_000] + "z" * 200_000)) == pytest.approx(0.5, abs=0.17)


def test_tables_with_odd_rows(spark):
    texts = varied(n=10) | odd_rows(100)
    docs = corpus(spark, texts)
    rows = with_fingerprints(docs, ["text"], ["doc_id", "shard"]).collect()
    assert {r.doc_id: r.text_fingerprint for r in rows} == {i: fingerprint(t or "") for i, t in texts.items()}
    assert with_fingerprints(docs.where("false"), ["text"], ["doc_id"]).count() == 0
    pairs = spark.createDataFrame([(fingerprint("a"), None), (fingerprint("a"), fingerprint("a"))], "x string, y string")
    assert {r[0] for r in pairs.select(fingerprint_likeness(pairs.x, pairs.y)).collect()} == {None, 1.0}
