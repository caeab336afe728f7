"""Small document tables that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, path string, part int"
SYLLABLES = {"aa": ["ka", "lo", "mi", "ren", "tu"], "bb": ["schu", "ber", "ung", "och", "ei"]}


def words(seed, n, kind="aa"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[kind], k=r.randint(1, 4))) for _ in range(n))


def frame(spark, rows):
    """Documents from (doc_id, text, lang, source), with further columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, lang, s, len(t) if t else None, 0.5, 7, "x", 1) for i, t, lang, s in rows], SCHEMA)


def odd_rows():
    """Nulls in every column, empty and blank texts, a very long one, and repeated rows."""
    return [(1, None, "aa", "s1"), (2, "", "aa", "s1"), (3, " \n\t ", None, None), (None, words(1, 40), "aa", "s2"),
            (5, words(2, 60_000), "aa", "s1"), (6, words(3, 50), None, None), (6, words(3, 50), None, None),
            (7, "?!", "bb", ""), (8, words(4, 3), "bb", "s2"), (9, "\x00 é́ \U0001f600", None, "s2")]
