"""The conversation trie against one built in plain Python."""

import hashlib
import random
import re

from candela.llm.conversation_trie import RESULT, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, `a.b` int"


def plain_trie(conversations):
    """``{beginning: row}`` for ``{conv_id: turns}``."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, conversations, silent=()):
    rows = [(c, k, role, text, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *silent]], "conv_id bigint") if silent else None
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_trie_equals_a_plain_one(spark):
    # chat turns made up for the test, with copies, shared beginnings, one turn in two roles, and a long conversation
    rnd = random.Random(5)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("", ""), ("user", "tell me\n more  now")]
    chats = {i: [rnd.choice(turns[:rnd.randint(1, 4)]) for _ in range(rnd.randint(1, 6))] for i in range(80)}
    chats |= {100: turns * 20, 101: turns * 3, 102: turns * 20, 103: turns * 3 + turns[:1], 7000000000: turns[:1] * 9}
    assert trie(spark, chats) == plain_trie(chats)
    assert trie(spark, chats, silent=[9, 500, 501]) == plain_trie(chats | {500: [], 501: []})


def test_odd_rows(spark):
    # made-up turns: null numbers come first, null role and text are empty, rows without a conversation are left out
    rows = [(1, None, "user", "a", None, 1), (1, 0, None, None, None, 1), (2, 5, "user", "a", None, 1), (2, 6, "", "", None, 1),
            (None, 0, "user", "a", None, 1)]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_trie({1: [("user", "a"), ("", "")], 2: [("user", "a"), ("", "")]})
    none = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert none.collect() == [] and none.schema == spark.createDataFrame([], RESULT).schema
    only = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (3,)], "conv_id bigint")).collect()
    assert {tuple(r) for r in only} == plain_trie({3: [], 4: []})
