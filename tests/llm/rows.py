"""Small documents made up for the tests, odd ones among them."""

import random

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, kept boolean, size string, pattern string"


def documents(spark, texts, sources=("a", "b", None)):
    """One row per text; ids count from 0, and further columns have names that the operators use themselves."""
    rows = [(i, t, None, sources[i % len(sources)], None, None, None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words, seed, vocabulary=4000):
    random_ = random.Random(seed)
    return " ".join(f"w{random_.randrange(vocabulary)}" for _ in range(words))


def odd_texts():
    base = prose(120, 1)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    passage = prose(50, 2)
    return [base, base, near, prose(80, 3) + "\n" + passage, passage + "\t" + prose(70, 4), None, "", " \n ", "one two", "one two", "same " * 100, prose(30_000, 5), "é Ünï\x85code\x1c x"]
