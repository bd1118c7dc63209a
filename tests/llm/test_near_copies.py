"""Near-copy groups against all pairs of a small corpus."""

import re
import zlib

from candela.llm import near_copies
from candela.llm.near_copies import drop_near_copies, near_copy_groups
from tests.llm.samples import corpus, frame


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(rows):
    sets = {2**63 if d is None else d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return sets, group


def test_groups_match_all_pairs(spark):
    base = [f"w{i}" for i in range(100)]
    chain = [(5000 + k, " ".join(base[k * 8:] + [f"v{k}-{i}" for i in range(k * 8)])) for k in range(6)]
    rows = corpus(3) + chain                               # each of the chain is close to the next one only
    sets, group = expected(rows)
    got = {2**63 if r.doc_id is None else r.doc_id: r for r in near_copy_groups(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for doc, row in got.items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[doc]), group[doc], group[doc] == doc), doc
    kept = drop_near_copies(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert {r.doc_id for r in kept.collect()} == {d for d, g in group.items() if d == g}


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    assert sorted(r.doc_id for r in drop_near_copies(frame(spark, rows)).collect()) == [1, 3]
    assert near_copy_groups(frame(spark, [])).count() == 0


def test_texts_without_id_and_with_equal_checksums_stay(spark):
    rows = [(None, "plumless"), (None, "buckeroo"), (None, None), (None, "")]
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    kept = drop_near_copies(frame(spark, rows)).collect()
    assert sorted(map(str, (r.text for r in kept))) == sorted(map(str, (t for _, t in rows)))


def test_compared_groups_stay_small_and_meet_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LARGEST_PART", 64)
    # one bucket: 100 nodes of a main component and 400 that are all apart
    spread = spark.range(500).selectExpr("7L AS bucket", "id AS node", "IF(id < 100, 0, id) AS component")
    groups, met = {}, set()
    for r in near_copies._meetings(spread).collect():
        groups.setdefault((r.block, r.part), []).append(r)
    for rows in groups.values():
        assert len(rows) < 3 * 64 and len({r.node for r in rows}) == len(rows)
        met |= {(a.node, b.node) for a in rows if a.visits for b in rows if b.lives}
    assert met == {(a, b) for a in range(100, 500) for b in range(500)}


def test_groups_of_a_bucket_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LARGEST_PART", 3)
    passage = " ".join(f"p{i}" for i in range(60))
    # documents with a long common passage, of which each two neighbours are near copies
    rows = [(i, " ".join([passage, *(f"q{i // 2}-{k}" for k in range(40)), f"r{i}"])) for i in range(60)]
    got = {r.doc_id: r.component_id for r in near_copy_groups(frame(spark, rows)).collect()}
    assert got == {i: i // 2 * 2 for i in range(60)}
