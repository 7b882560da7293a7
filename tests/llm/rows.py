"""Small document tables that the tests build."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone light morning market people garden bridge winter letter music paper window silver".split()


def text(seed, length):
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) + chooser.choice(["", "s", "ed", "ing", "er"]) for _ in range(length))


def documents(spark, extra=()):
    """Plain documents, copies, shared passages and odd rows, with a column that operators also use inside."""
    shared = text(99, 30)
    rows = [(k, text(k, 20 + 7 * k), "en", f"s{k % 3}", None) for k in range(12)]
    rows += [(20, rows[3][1], "en", "s0", 5), (21, rows[4][1] + " end", None, None, 6)]
    rows += [(30, f"{text(50, 15)}\n{shared}\t {text(51, 9)}", "en", "s1", 1), (31, f"{shared} {text(52, 20)}", "en", "s1", 1)]
    rows += [(40, None, None, "s2", None), (41, "", "en", "s2", 0), (42, " \n\t", "en", None, 3), (43, "one", "en", "s0", 3)]
    rows += [(44, "Ünï 字 \U0001F600 \x0b x" * 40, "xx", "é", 9), *extra]
    return spark.createDataFrame(rows, SCHEMA)
