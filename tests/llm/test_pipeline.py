"""The corpus pipeline from raw documents to packed sequences."""

import random

import corpus_pipeline


def test_stages_filter_redact_and_pack(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.schema.names == docs.schema.names
        assert 0 < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
    again = corpus_pipeline.run(spark, tables)
    assert again.count() == packed.count()


def test_random_letters_of_any_script_are_left_out(spark):
    rng = random.Random(8)
    words = "река идёт под зелёными камнями пока семь птиц поют о деревьях и домах возле этого старого города".split()
    prose = lambda: " ".join(rng.choice(words) for _ in range(200))
    # Made up for this test: words of the usual lengths with their letters in random order.
    text = prose()
    letters = list(text.replace(" ", ""))
    rng.shuffle(letters)
    mixed = "".join(c if c == " " else letters.pop() for c in text)
    rows = [(i, prose(), "ru") for i in range(60)] + [(100, mixed, "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.reject_poor_documents(spark, docs, "")
    assert 100 not in {r.doc_id for r in left.collect()}
    assert left.count() > 0
