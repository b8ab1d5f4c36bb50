"""The whole pipeline on planted cases."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, scratch, tokenizer_dir):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8))) for _ in range(3_000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    clean = {n: text(rng.randint(60, 400)) for n in range(200)}
    passages = {n: text(30) for n in range(5)}
    toxic = {1_000 + n: f"{text(40)} grumbler {text(10)} grumbler" for n in range(60)}  # a made-up insult
    near = {}
    for n in range(20):
        near[2_000 + n] = clean[n] + " end"
    planted = {
        **{3_000 + n: clean[n].replace(" ", "  ") for n in range(20, 40)},
        **{4_000 + n: f"{text(90)} {passages[n]} {text(50)}" for n in range(5)},
        **toxic,
    }
    rows = [(i, t, "en", "made-up", len(t)) for i, t in {**clean, **near, **planted}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*passages.items()], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(n, 1, 0) for n in range(150)] + [(n, 1, 1) for n in toxic if n % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
    left = {r.doc_id for r in docs.collect()}
    assert not left & set(toxic) and not left & set(range(4_000, 4_005)) and not left & set(range(40, 60)) - set(clean)
    assert len([n for n in range(20, 40) if n in left or 3_000 + n in left]) == 20
    assert not {n for n in range(20, 40) if n in left and 3_000 + n in left}
    assert set(range(40, 200)) | set(range(20)) <= left
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left
