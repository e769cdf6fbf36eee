"""Documents whose ids are missing or repeat."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from corpus import sentence

from corpus_pipeline import decontamination, near_document_dedup
from txrisk.llm.repeats import without_repeats
from txrisk.llm.simhash import near_duplicates


def test_null_and_repeated_ids_lose_no_document_and_keep_no_copy(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, leak = (sentence(rng, 60) for _ in range(4))
    big = 2**60 + 1
    rows = [(None, a), (None, b), (3, b), (3, b), (big, c), (None, c), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = near_document_dedup(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (3, b), (big, c), (None, leak)], key=str)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = decontamination(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=str) == sorted(rows[:-1], key=str)
    whole = [(r["doc_id"], r["kept_text"]) for r in without_repeats(docs).collect() if r["kept_text"]]
    assert sorted(whole, key=str) == sorted([(None, a), (3, b), (big, c), (None, leak)], key=str)
    components = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert components == {(None, None), (None, 3), (3, 3), (big, big), (None, big)}
