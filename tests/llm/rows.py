"""Small made-up corpora for the tests."""

import random

COLUMNS = "doc_id long, text string, row string, shingles int, n int, name string"


def frame(spark, texts):
    """Documents from (doc_id, text) pairs, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", 1, 2, "x") for i, t in texts], COLUMNS)


def sentence(seed, size):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 7))) for _ in range(size))


def odd_texts():
    """Copies, near copies, shared passages, runs of one word, several scripts, and texts with little or nothing in them."""
    base, passage = sentence(1, 120), sentence(2, 40)
    words = base.split(" ")
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [base, base.upper(), near, base + "\n", passage, f"{sentence(3, 30)} {passage}\t{sentence(4, 30)}"]
    texts += [f"{passage} {passage}", "same " * 60, "same " * 45, "é漢 🙂 " * 30, None, "", " \n\t ", "one", "one two three", "One two three"]
    texts += [sentence(5, 3000), f"{sentence(6, 1500)} {passage} {sentence(7, 1500)}"]
    return list(enumerate(texts))
