"""Texts made up for the tests: random words, copies, near copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, n_words long, spans string, shard int"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_rows(first_id):
    texts = [None, "", " \n\t ", "one", "two words", "one", "é\u0085ü 😀 x ▁ ▁▁", "the " * 3000]
    return {first_id + i: t for i, t in enumerate(texts)}


def corpus(spark, texts):
    """Documents with columns that clash with names the operators add."""
    rows = [(i, t, "en", -1, "x", 99) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def varied(seed=7, n=60):
    rng = random.Random(seed)
    base = [" ".join(sentence(rng, rng.randint(5, 40)) for _ in range(3)) for _ in range(n)]
    texts = {i: t for i, t in enumerate(base)}
    for i in range(n, 2 * n):
        words = rng.choice(base).split()
        if i % 3:  # near copies: one word changed, or a passage inside other words
            words[rng.randrange(len(words))] = "changed"
        else:
            words = sentence(rng, 9).split() + words[:20] + sentence(rng, 9).split()
        texts[i] = " ".join(words)
    return texts | odd_rows(2 * n)
