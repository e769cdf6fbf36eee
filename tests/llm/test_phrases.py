import random
import re
from collections import Counter

from txrisk.llm import phrases
from txrisk.llm.phrases import PhraseTrie, collocations


def plain(rows, least, top):
    """The definition, phrase by phrase."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                own.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in found.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up(seed=11, n=150):
    rng = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "é", "x\u0085y", "a", "b", "#"]
    texts = [rng.choice(["", " "]).join(rng.choice(words) + rng.choice([" ", "\t", ". ", "\n", " , "]) for _ in range(40))
             for _ in range(n)]
    odd = [None, "", " . \n", "new", "new york times " * 3000, "a b." * 50]
    return [(rng.choice(["en", "fr", None]), t) for t in texts + odd]


def test_matches_the_definition(spark):
    rows = made_up()
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, n long, head string")
    for top in (5, 2000):
        got = collocations(docs.repartition(7), least=10, top=top).collect()
        assert sorted(map(tuple, got)) == plain(rows, 10, top)
    assert collocations(docs.where("false")).count() == 0


def test_bursting_and_spilling_lose_no_count(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 50)
    rng, trie, expected, runs = random.Random(2), PhraseTrie(2), Counter(), Counter()
    for _ in range(20):
        words = [f"w{min(rng.randrange(60), rng.randrange(60))}".encode() for _ in range(200)]
        distinct = sorted(set(words))
        ids = dict(zip(distinct, trie.known(phrases.pa.array(distinct, phrases.pa.large_binary()))))
        path = phrases.np.array([ids[w] for w in words])
        trie.add(phrases.np.array([path[:-1], path[1:]]))
        expected.update(zip(words, words[1:]))
        for run in trie.spill(rng.choice([0, 100, 10**6])):
            runs.update({(h.encode(), t.encode()): n for h, t, n in zip(*(x.to_pylist() for x in run))})
        assert len(trie.containers) == len(trie.roots) and len(trie) <= 60 * 60
    for run in trie.spill(0):
        runs.update({(h.encode(), t.encode()): n for h, t, n in zip(*(x.to_pylist() for x in run))})
    assert runs == expected
