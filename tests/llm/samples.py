"""Small corpora made up for the tests: repeated passages, copies, nulls, empty and long texts."""

import random


def corpus(seed=1, count=60):
    """``(doc_id, text)`` rows with shared passages, near copies and odd rows."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rnd.choices(words, k=n))

    passages = [prose(40), prose(25), "la " * 60]
    rows = []
    for i in range(count):
        parts = [prose(rnd.randint(0, 80)) for _ in range(2)]
        if rnd.random() < 0.5:
            passage = rnd.choice(passages)
            cut = rnd.randint(0, 20)
            parts.insert(1, passage[cut:])
        rows.append((i * 3, rnd.choice([" ", "\n", "  \t"]).join(parts)))
    for i in range(8):                                     # copies with a few words changed
        copied = rows[i][1].split(" ")
        for _ in range(2):
            copied[rnd.randrange(len(copied))] = "changed"
        rows.append((1000 + i, " ".join(copied)))
    rows += [(2000, None), (2001, ""), (2002, " \n "), (2003, prose(20_000)), (2004, rows[3][1]), (2005, rows[3][1].upper()),
             (2006, "one two"), (2007, "One two"), (2008, "x" * 30_000), (2009, "x" * 30_000), (None, rows[5][1])]
    rnd.shuffle(rows)
    return rows


def frame(spark, rows, extra=True):
    """The rows as documents; extra columns have names that the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.selectExpr("*", "1 AS node", "'a' AS spans", "2 AS score", "3 AS position") if extra else df
