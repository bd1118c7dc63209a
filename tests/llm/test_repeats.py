"""Repeated byte strings and word sequences, against plain searches over the same small corpus."""

import hashlib
import random
import re

import pytest

from candela.llm.suffix_merge import common_prefix, merge_runs, remove_shared_strings
from candela.llm.word_windows import remove_repeated_windows
from tests.llm.samples import corpus, frame

LAST = 2**63


def ordered(rows):
    return sorted(((LAST if d is None else d), d, t or "") for d, t in rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_strings_match_a_plain_search(spark, seed):
    rows = corpus(seed)
    got = {r.doc_id: r for r in remove_shared_strings(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    first = {}
    for order, doc, text in ordered(rows):
        data = text.encode()
        drop = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], order) < order:
                drop[i:i + 50] = b"\1" * 50
        kept = bytes(x for x, d in zip(data, drop) if not d)
        runs = len([x for x in bytes(drop).split(b"\0") if x])
        row = got[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept) == (len(data), sum(drop), runs, kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_windows_match_a_plain_search(spark, seed):
    rows = corpus(seed)
    got = {r.doc_id: r for r in remove_repeated_windows(frame(spark, rows)).collect()}
    seen = set()
    for _, doc, text in ordered(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        drop = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                drop[i:i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, d in zip(words, drop) if not d)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept_text) == (len(words), sum(drop), kept)


def test_repeated_rows_do_not_remove_each_other(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = frame(spark, [(1, text), (1, text)])
    assert [r.n_removed for r in remove_repeated_windows(df).collect()] == [0, 0]
    assert [r.n_removed for r in remove_shared_strings(df).collect()] == [0, 0]


def test_empty_table(spark):
    assert remove_repeated_windows(frame(spark, [])).count() == 0
    assert remove_shared_strings(frame(spark, [])).count() == 0


def test_merge_keeps_order_and_common_prefixes():
    rnd = random.Random(5)
    for _ in range(200):
        runs = []
        for _ in range(rnd.randint(1, 7)):
            strings = sorted(bytes(rnd.choices(b"ab", k=rnd.randint(0, 9))) for _ in range(rnd.randint(0, 12)))
            runs.append((strings, [0] + [common_prefix(a, b) for a, b in zip(strings, strings[1:])]))
        order, prefixes = merge_runs(runs)
        merged = [runs[r][0][i] for r, i in order]
        assert merged == sorted(x for strings, _ in runs for x in strings)
        assert prefixes[1:] == [common_prefix(a, b) for a, b in zip(merged, merged[1:])]
