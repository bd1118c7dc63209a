"""The order of the corpus pipeline's mix in its packed sequences."""

import corpus_pipeline
from candela.session import run_folder


def test_packed_sequences_follow_the_mix(spark):
    rows = [(i, "big", "long text " * 40) for i in range(900)] + [(1000 + i, "small", "text " * 40) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    folder = run_folder(spark, "stored-mix")
    # several files, of which those with only the larger source are the largest
    corpus_pipeline.mixed(spark, docs, "").write.option("maxRecordsPerFile", 100).parquet(folder)
    pieces = corpus_pipeline.packed(spark, spark.read.parquet(folder), "").filter("start = 0")
    order = [r.doc_id for r in pieces.orderBy("sequence_id", "offset").collect()]
    assert len(order) == len(rows)
    # weights are 30 to 10 until the smaller source runs out
    early = sum(doc >= 1000 for doc in order[:200])
    assert 35 <= early <= 65


def test_stages_leave_other_columns_alone(spark):
    names = ["name", "number", "count", "base", "score", "rejected", "spans", "row", "part", "a.b"]
    texts = ["the cat and the dog in the old garden", "the house and the garden by the sea", "der hund und die katze im garten"]
    rows = [(i, text, "en" if i < 2 else "de", "web", *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
    got = docs.toPandas()
    assert list(got)[4:] == [*names, "position"] and sorted(got.doc_id) == [0, 1, 2]
    assert all((got[name] == name + " " + got.doc_id.astype(str)).all() for name in names)
