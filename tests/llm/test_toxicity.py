import random

from bedside.llm.toxicity import fold, labelled_examples, learn_lexicon, score_toxicity


def test_folding():
    assert fold("Ты 1D10T, $tupid—оk") == " tы idiot stupid ok "
    assert fold(None) == fold("") == "  "


def test_disguised_insults_and_exceptions(documents, spark):
    rng = random.Random(1)
    # Made-up documents: "grumbler" stands for an insult.
    text = lambda toxic: " ".join([rng.choice(["sun", "rain", "wind", "snow"]) for _ in range(rng.randint(5, 60))] + ["grumbler"] * toxic)
    rows = [(n, text(n % 4 == 0)) for n in range(400)] + [(500, None)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(400)] + [(500, 1), (None, 1), (3_000, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(labelled_examples(documents(rows), labels), exceptions=("grumbler fish",))
    docs = documents([(1, "sun GRUM8LER rain"), (2, "a grumbler fish swam"), (3, None), (4, ""), (5, "sun and rain"), (5, "sun and rain")])
    found = sorted((r.doc_id, r.toxicity >= 0.5) for r in score_toxicity(docs, lexicon).collect())
    assert found == [(1, True), (2, False), (3, False), (4, False), (5, False), (5, False)]
    assert lexicon.score("wind gru​mbler snow") >= 0.5  # a zero-width space inside the word


def test_without_toxic_examples_nothing_is_toxic(documents, spark):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    lexicon = learn_lexicon(labelled_examples(documents([(1, "x")]), labels))
    assert [r.toxicity for r in score_toxicity(documents([(1, "x")]), lexicon).collect()] == [0.0]


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    lexicon = learn_lexicon(labelled_examples(docs, labels.filter("doc_id % 4 != 0")))
    held_out = score_toxicity(docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), lexicon)
    pairs = [(r.toxicity >= 0.5, bool(r.toxic)) for r in held_out.select("toxicity", "toxic").collect()]
    right, found, toxic = sum(a and b for a, b in pairs), sum(a for a, _ in pairs), sum(b for _, b in pairs)
    assert right / found > 0.95 and right / toxic > 0.8, (right, found, toxic)
