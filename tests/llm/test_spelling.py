import random
from collections import Counter

from txrisk.llm import spelling
from txrisk.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up(seed, n, low, high):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice("abé") for _ in range(rng.randint(low, high))) for _ in range(n)})


def test_near_words_are_all_pairs_one_edit_apart(spark, monkeypatch):
    words = made_up(1, 500, 1, 8) + ["aaaaaaaaaaaa", "aaaaaaaaaaaaa", "x"]
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    for limit in (3, 2000):  # groups that are dealt again and again, and groups that aren't
        monkeypatch.setattr(spelling, "GROUP_WORDS", limit)
        got = near_words(vocabulary).collect()
        assert len(got) == len(expected) and {(r.word, r.near) for r in got} == expected
        assert all(words[r.near_n] == r.near for r in got)


def test_forms_and_roots_match_the_definition(spark):
    rng = random.Random(4)
    counts = Counter({w: int(3 * 2 ** (rng.random() * 7)) for w in made_up(2, 150, 5, 7)}) + Counter({"shortly": 2, "ab": 50})
    rows = [(w.upper() if w.isascii() and i % 2 else w, "extra") for w, n in counts.items() for i in range(n)] + [(None, "extra")]
    got = spelling_variants(spark.createDataFrame(rows, "word string, near string")).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if one_edit(v, w)] for w in kept}
    form = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if kept[f] >= 2 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert set(map(tuple, got)) == expected and len(got) == len(kept)
    assert any(root(w) != f for w, f in form.items())  # some chains have several steps


def test_odd_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), ("naïve-Straße 12x",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == [[], [], ["naïve", "Straße", "x"]]
    assert spelling_variants(texts.selectExpr("text as word").where("false")).count() == 0
