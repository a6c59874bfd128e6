"""The five corpus stages on rows whose ids are missing or repeated."""

import collections
import random

from corpus_pipeline import STAGES
from helpers import documents


def made_up(seed, words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(words))


def test_missing_and_repeated_ids_pass_all_stages(spark, scratch_dir):
    # All texts, the insult and the benchmark question are made up for this test.
    clean, question = [made_up(i) for i in range(150)], made_up(900)
    labelled = [(i, t) for i, t in enumerate(clean)] + [(200 + i, made_up(200 + i) + " blargface") for i in range(50)]
    alone = [made_up(i) for i in range(300, 305)]
    odd = [
        (None, alone[0]), (None, alone[1]), (None, made_up(310) + " blargface"), (None, clean[3]), (None, f"{made_up(311)} {question}"),
        (500, alone[2]), (500, alone[2]), (501, clean[4]), (501, alone[3]), (502, f"{made_up(312)} {question}"), (502, alone[4]),
    ]
    documents(spark, labelled + odd).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, int(k >= 200)) for k, _ in labelled], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, texts = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in STAGES:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        texts[name] = collections.Counter(r.text for r in docs.select("text").collect()) if "text" in docs.columns else docs.count()
    assert not any("blargface" in t for t in texts["toxicity"]) and texts["toxicity"].total() == 160
    assert texts["decontamination"] == collections.Counter(clean + alone)
    mixed = texts["mixing"]
    assert set(mixed) == set(clean + alone) and abs(mixed.total() - 1.5 * 155) < 1
    assert texts["sharding"] == mixed.total()
