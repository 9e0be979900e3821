"""Small made-up tables for the corpus operators; the Spark session comes from the tests above."""

import random

import pytest

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve".split()


@pytest.fixture(scope="session")
def words():
    """Made-up prose: `words(seed, n)` gives n invented words."""
    def make(seed: int, n: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Rows (doc_id, text[, source]) with columns of clashing names added."""
    def make(rows):
        rows = [(*r, "s")[:3] if len(r) == 2 else r for r in rows]
        data = [(i, t, s, "en", 1, "x", 2.0, 3) for i, t, s in rows]
        return spark.createDataFrame(data, "doc_id long, text string, source string, lang string, "
                                           "n_chars long, component string, score double, size int")
    return make
