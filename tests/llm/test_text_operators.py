"""Line dedup, decontamination, sampled pieces and surrogates on built rows."""

import os
import random
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus import corpus, sentence, varied

from txrisk.llm.decontamination import contaminated
from txrisk.llm.privacy import assign_surrogates, entities, with_surrogates
from txrisk.llm.sampling import Pieces, default_model, sample_pieces, with_sampled_pieces


def test_benchmark_items_are_found_whole_and_reordered(spark):
    rng = random.Random(2)
    items = [sentence(rng, 30) for _ in range(4)]
    halves = items[1].split()
    texts = {
        1: f"{sentence(rng, 40)} {items[0].upper()} {sentence(rng, 5)}",
        2: f"{' '.join(halves[15:])} {sentence(rng, 9)} {' '.join(halves[:15])}",
        3: f"{sentence(rng, 50)} {' '.join(items[2].split()[:12])}",
        4: None,
        5: "",
        6: "a few words",
    }
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "a few words")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["tiles"] for r in contaminated(corpus(spark, texts), benchmark).collect()}
    assert got == {(1, 0): 1, (2, 1): 2}
    assert contaminated(corpus(spark, texts), benchmark.limit(0)).count() == 0


def test_sampled_pieces_decode_exactly_and_repeat(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = varied(n=10)
    first = {r["doc_id"]: r for r in with_sampled_pieces(corpus(spark, texts), model).collect()}
    again = {r["doc_id"]: r["pieces"] for r in with_sampled_pieces(corpus(spark, texts).repartition(2), model).collect()}
    other = {r["doc_id"]: r["pieces"] for r in with_sampled_pieces(corpus(spark, texts), model, seed=1).collect()}
    assert all(r["lossless"] is (None if texts[i] is None else True) for i, r in first.items())
    assert {i: r["pieces"] for i, r in first.items()} == again != other


def test_sampling_a_long_text_takes_little_memory():
    pieces, rng = Pieces(default_model(), 1.0), random.Random(5)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 10))) for _ in range(40_000))
    tracemalloc.start()
    try:
        (ids,) = sample_pieces([text], np.array([7], np.uint64), pieces)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert b"".join(pieces.raw[i] for i in ids).decode() == " " + text
    assert peak < 190 * len(text)


def test_surrogates_are_consistent_distinct_and_leave_the_rest(spark):
    # personal data made up for this test
    texts = {
        1: "Mail Ann.Lee@site.org or +1 (212) 555-0100, card 4111 1111 1111 1111.",
        2: "Again ann.lee@site.org and 12125550100 from 10.1.2.3 with Mr. John Smith.",
        3: "Nothing here but 12 words.", 4: None, 5: "",
    }
    got = {r["doc_id"]: r for r in with_surrogates(corpus(spark, texts), b"key").collect()}
    assert got[3]["text"] == texts[3] and got[4]["text"] is None and got[5]["text"] == ""
    joined = got[1]["text"] + got[2]["text"]
    for secret in ("ee@site.org", "555-0100", "4111 1111", "10.1.2.3", "John", "Smith"):
        assert secret not in joined
    assert got[1]["text"].split()[1].lower() == got[2]["text"].split()[1]
    names = spark.range(3000).select(F.lit("number").alias("kind"), F.format_string("%04d", "id").alias("identity"))
    made = assign_surrogates(names.where("identity < '1200'"), b"key")
    assert made.count() == made.select("surrogate").distinct().count() == 1200
    assert made.where("surrogate < '1200'").count() == 0


def test_surrogates_end_when_a_format_is_full(spark):
    # numbers and addresses made up for this test
    full = spark.range(9500).select(F.lit("number").alias("kind"), F.format_string("%04d", "id").alias("identity"))
    rest = spark.createDataFrame([("ip", "10.0.0.1"), ("given", "m:adam"), ("given", ":adam-ivan")], "kind string, identity string")
    made = assign_surrogates(full.union(rest), b"key").cache()
    assert made.count() == made.select("kind", "surrogate").distinct().count() == 9503
    assert made.where("surrogate = identity or surrogate is null").count() == 0
    assert [e[2:4] for e in entities("Call +1234 or +1234567")] == [("phone", "1234567")]


def test_people_and_phones_keep_one_surrogate_in_all_forms(spark):
    # people and numbers made up for this test
    texts = {
        1: "Dr Anna Kovacs met Mr John Paul Smith. Later Mr Smith and Anna left; Smith's car stayed.",
        2: "Frau Anna Kovacs, +1 (212) 555-0100", 3: "(212) 555-0100 is Prof. Dr. J. O'Brien",
    }
    got = {r["doc_id"]: r for r in with_surrogates(corpus(spark, texts), b"key").collect()}
    text = " ".join(got[i]["text"] for i in texts)
    assert not any(x in text for x in ("Anna", "Kovacs", "John", "Paul", "Smith", "Brien", "555-0100"))
    words = got[1]["text"].replace(".", "").replace("'s", "").split()
    assert words[7] == words[10] == words[14] and words[1] == words[12]
    assert got[2]["text"].split(",")[0].split()[1:] == words[1:3]
    assert got[2]["text"].split("+1 ")[1] == got[3]["text"].split(" is")[0]
    assert [got[i]["n_replaced"] for i in texts] == [5, 2, 2]
