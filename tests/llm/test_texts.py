"""Packing, secrets, personal data, languages and mixing on small made-up tables."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm import language, mixing, packing, personal_data, secrets
from tests.llm.samples import corpus, frame

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)


def test_packing_round_trip(spark):
    rows = [*corpus(4), (10**6, "one <|endoftext|> two  <|endoftext|>")]
    pieces = packing.pack_documents(frame(spark, rows).repartition(3), RANKS, windows=4).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces.doc_id.isna() if doc is None else pieces.doc_id == doc].sort_values("start")
        assert b"".join(own.ids) == ids.tobytes()
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(x) for x in own.ids] == own.ids_crc32.tolist()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= packing.LENGTH
    assert pieces.length.sum() / (pieces.sequence_id.nunique() * packing.LENGTH) > 0.95
    assert packing.pack_documents(frame(spark, []), RANKS).count() == 0


def test_packed_sequences_keep_the_order_of_the_tasks(spark):
    docs = spark.range(0, 4000, 1, 8).selectExpr("id AS doc_id", "repeat('some text ', 20 + cast(id % 90 AS int)) AS text")
    pieces = packing.pack_documents(docs, RANKS, windows=4).toPandas().sort_values(["sequence_id", "offset"])
    task = pieces.doc_id.to_numpy() // 500
    # only a sequence that fills up a task's last window holds documents of the tasks after it
    assert pieces.assign(task=task).groupby("sequence_id").task.min().is_monotonic_increasing
    assert (np.maximum.accumulate(task) - task).max() <= 1


def test_token_ids_of_long_white_space():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    run = " " * 70_000
    for text in (" " * 1_200_000 + "x", f"é{run}<|endoftext|>\n{run}'s", f"a{run}\x1c{run}", run):
        assert packing.token_ids(RANKS, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_secrets(spark):
    # keys made up for the test
    key, digest = "Zk3xQ9vT7pLw2RbN8yHd4", "d41d8cd98f00b204e9800998ecf8427e"
    rows = [(1, f"é API_KEY = \"{key}\" end"), (2, f"see {key}"), (3, f"sum {digest}"), (4, None), (5, "AKIA" + "B7" * 8), (6, "")]
    got = {r.doc_id: r for r in secrets.find_secrets(frame(spark, rows), RANKS).collect()}
    assert got[1].spans == f"assign:2:{13 + len(key)}" and got[1].redacted == "é [secret]\" end"
    assert got[2].spans == f"random:4:{4 + len(key)}" and got[2].n_assign == 0
    assert got[3].spans == "hex:4:36" and got[5].spans == "access:0:20"
    assert got[4].spans == got[6].spans == "" and got[4].redacted is None


def test_keys_beside_words_and_digests():
    # keys and paths made up for the test
    encoding, key = packing.load_encoding(RANKS), "Zk3xQ9vT7pLw2RbN8yHd4"
    digest = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"
    words = "/static/assets/download/release/products/category/article/"
    for text in (words + key, f"{words}{key}/download/latest", f"/commit/{digest}/{key}", f"{words}{digest}{words}{key}"):
        spans = secrets.pattern_spans(text)
        found = secrets.random_spans(text, spans, encoding, secrets.CHARACTERS_PER_TOKEN)
        assert key not in secrets.blank(text, spans + found) and len(found) == 1
    assert not secrets.random_spans(words + "2015/report", [], encoding, secrets.CHARACTERS_PER_TOKEN)


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(_digits(s)) <= 15),
}


def test_personal_data_matches_plain_patterns(spark):
    texts = ["a@b.c_d@e.f a@b.c%x@y.z @ a@b a@b.c.", "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1", "4111111111111111 x 4111-1111-1111-1111",
             "+1 (389) 555-5010. ++49 30 1234567890 +1 2", "é😀 x@y.de " + "9" * 300, "", None, "x" * 50_000, "1-" * 20_000 + "1"]
    rows = list(enumerate(texts)) + [(3, texts[3])]        # made-up numbers and addresses
    got = personal_data.find_personal_data(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, holds)) in enumerate(BASE.items())
                       for m in re.finditer(pattern, texts[row.doc_id] or "") if holds(m[0]))
        assert [s for s in row.spans.split(",") if s.split(":")[0] in BASE] == [s[2] for s in spans]
        assert row.n_email == sum(s[1] == 0 for s in spans) and row.n_phone == sum(s[1] == 3 for s in spans)
    assert personal_data.find_personal_data(frame(spark, [])).count() == 0


def test_labelers_add_spans_that_no_fixed_pattern_has(spark):
    # people, numbers and addresses made up for the test
    personal = {"call me on 030 1234 5678 today": "030 1234 5678", "phone: 555-867-5309": "555-867-5309",
                "passport 123456789.": "123456789", "contact jane [at] example.org": "jane [at] example.org",
                "jane.roe (at) example (dot) com": "jane.roe (at) example (dot) com", "or (415) 555-0123 (mobile)": "(415) 555-0123"}
    ordinary = ["on 2024-01-15 it rained", "a total of 12 345 678 people", "order 100200300 was sent", "isbn 978-3-16-148410-0",
                "from 1990-1999", "pi is 3.14159265", "sha 49ab03847754ef", "15/01/2024", "raised $12500000 in all", "see 20240115", "7 8 9"]
    texts = [*personal, *ordinary]
    for copies in (1, 50):          # ordinary numbers may be rare or prevail
        rows = list(enumerate(texts)) + [(len(texts) + i, text) for i, text in enumerate(ordinary * copies)]
        got = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame(spark, rows)).collect()}
        for i, (text, span) in enumerate(personal.items()):
            start = text.index(span)
            assert got[i].split(":", 1)[1] == f"{start}:{start + len(span)}", text
        assert [rows[i][1] for i, spans in got.items() if spans and i >= len(personal)] == []


def test_estimated_reliabilities_separate_good_labelers():
    votes = np.array([[1, 1, 1], [1, 1, -1], [-1, -1, 1], [-1, -1, -1.]])
    chance = personal_data.estimate(votes, np.array([40, 45, 50, 60.]))
    assert (chance[:2] > 0.9).all() and (chance[2:] < 0.1).all()
    weights = personal_data.fit_classifier(votes, np.array([40, 45, 50, 60.]), chance)
    assert weights[1] > 1 and abs(weights[3]) < weights[1]


def test_language_accuracy_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = language.language_id(spark, f"{data_root}/sf0.01").join(docs, "doc_id").filter("held_out and lang is not null")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_texts_in_a_language_never_learned_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("lang is not null")
    model = language.train(docs.filter("lang <> 'de'").select("text", "lang", F.col("doc_id").alias("key")))
    got = language.identify(docs.filter("length(text) > 400"), model)
    share = {r.new: r.share for r in got.groupBy((F.col("lang") == "de").alias("new"))
             .agg(F.avg(F.col("rejected").cast("double")).alias("share")).collect()}
    assert share[True] > 0.9 and share[False] < 0.01


def test_language_odd_texts(spark):
    texts = ["the cat and the dog", "the house and the garden", "der hund und die katze", "das haus und der garten"]
    labelled = spark.createDataFrame([(t, "en" if i < 2 else "de", i) for i, t in enumerate(texts)], "text string, lang string, key int")
    model = language.train(labelled)
    rows = frame(spark, [(1, None), (2, "12 !? ½²"), (3, "the dog and the garden"), (4, "Ωμέγα και άλφα")])
    got = {r.doc_id: r for r in language.identify(rows, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und", "und", "en"] and [got[i].rejected for i in (1, 2, 3, 4)] == [True, True, False, True]
    nothing = language.train(labelled.filter("false"))
    assert {r.lang_pred for r in language.identify(rows, nothing).collect()} == {"und"}


@pytest.mark.parametrize("blocks, weights", [
    ([200_000] * 3, [1.0, 1.0, 0.37]),
    ([137 * i % 1000 + 1 for i in range(30)], [i % 7 + 0.3 for i in range(30)]),
    ([1, 30_000], [1.0, 173.0])])
def test_every_source_stays_within_a_block_of_its_share(spark, blocks, weights):
    rows = mixing.schedule(spark, blocks, weights).toPandas().sort_values("slot")
    assert rows.slot.tolist() == list(range(sum(blocks)))
    n, w = np.array(blocks), np.array(weights)
    ends = np.sort(n / w)
    slots = [np.minimum(n, w * v).sum() for v in ends]
    time = np.interp(np.arange(1, sum(blocks) + 1), [0, *slots], [0, *ends])
    for source in range(len(blocks)):
        own = (rows.number == source).to_numpy()
        assert rows.block[own].tolist() == list(range(blocks[source]))
        assert abs(np.cumsum(own) - np.minimum(n[source], w[source] * time)).max() < 1


def test_mixing_keeps_all_rows_and_the_weights(spark):
    rows = [(i, "big") for i in range(3000)] + [(5000 + i, None) for i in range(800)] + [(9000, "tiny"), (9000, "tiny"), (None, "late")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string").withColumn("slot", F.lit("x"))
    got = mixing.mix_sources(docs, {"big": 3.0, None: 1.0, "tiny": 1.0}).orderBy("position").collect()
    assert sorted(map(str, ((r.doc_id, r.source) for r in got))) == sorted(map(str, rows))
    assert len({r.position for r in got}) == len(rows) and got[-1].source == "late"
    early = [r.source for r in got[:2000]]
    assert abs(early.count("big") / (early.count(None) or 1) - 3) < 0.1
    assert mixing.mix_sources(docs.filter("false")).count() == 0


@pytest.mark.parametrize("weights", [None, {}])
def test_mixing_single_source(spark, weights):
    docs = spark.range(20).selectExpr("id AS doc_id", "'a' AS source")
    assert mixing.mix_sources(docs, weights).count() == 20
