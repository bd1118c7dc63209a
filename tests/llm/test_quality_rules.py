"""Quality figures against plain patterns, decoding against all label sequences, and verdicts on made-up texts."""

import itertools
import random
import re

import numpy as np

from candela.llm import quality_rules as q
from tests.llm.samples import corpus, frame


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 3000 else None
    covered = None if twice is None else len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered)


def test_counts_equal_plain_patterns(spark):
    rows = corpus() + [(3000, "a b c\na b c\n\n \na b c\r\n#x# é|\n"), (3001, "\n"), (3002, "a a a a"), (3003, "a b c\x0bd")]
    docs = frame(spark, rows).selectExpr("*", "'old' AS kept", "7 AS `a.b`")
    got = {(r.doc_id, r.text): r for r in q.judge(docs, None).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r, want = got[doc_id, text], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == want[:4]
        assert want[4] is None or r.n_repeat_words == want[4]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept != r.base_failed and r["a.b"] == 7 and r.spans == "a"
    assert q.judge(docs.filter("false"), None).collect() == []


def test_decoding_finds_the_best_labels():
    rnd = np.random.default_rng(1)
    rows = np.repeat(np.arange(6), [1, 5, 2, 7, 1, 4])
    features, weights, follow = rnd.normal(size=(len(rows), 3)), rnd.normal(size=3), rnd.normal(size=(2, 2)) * 2
    got = q.decode(features, rows, (weights, follow))
    for row in range(6):
        own = features[rows == row] @ weights
        best = max(itertools.product((0, 1), repeat=len(own)),
                   key=lambda y: sum(a * s for a, s in zip(y, own)) + sum(follow[a, b] for a, b in zip(y, y[1:])))
        assert tuple(got[rows == row]) == best


def test_learned_model_tells_menus_from_prose(spark):
    # texts made up for the test: sentences, and menus of single words between bars
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(400)]

    def line(good):
        chosen = rnd.choices(words, k=rnd.randint(8, 15))
        return " ".join(chosen).capitalize() + "." if good else " | ".join(chosen)

    def text(good, other=1):
        lines = [line(good) for _ in range(9)] + [line(not good) for _ in range(other)]
        rnd.shuffle(lines)
        return "\n".join(lines)

    docs = spark.createDataFrame([(i, text(i % 2 == 0, i % 3)) for i in range(200)] + [(None, None), (998, None), (999, "x")],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (998, 0), (999, None), (5000, 1)],
                                   "doc_id bigint, quality int")
    model = q.train(docs, labels)
    fresh = spark.createDataFrame([(i, text(i % 2 == 0, 3)) for i in range(100)], "doc_id bigint, text string")
    got = q.judge(fresh, model).collect()
    assert all(r.kept == (r.doc_id % 2 == 0) for r in got)
    sentences = [sum(len(x.split()) for x in r.text.split("\n") if x.endswith(".")) / r.n_words for r in got]
    assert np.mean([abs(r.content_share - share) for r, share in zip(got, sentences)]) < 0.02
    assert q.train(docs, labels.filter("quality = 1")) is None
