"""Small made-up texts for the corpus tests."""

from __future__ import annotations

import numpy as np

#: Columns whose names the operators use inside or return themselves.
CLASHING = "doc_id long, text string, row string, id string, score string, _key1 string, copy string, n_lines string, contaminated string, source string"


def random_texts(count: int, seed: int = 0, vocabulary: int = 60, longest: int = 80) -> list[str]:
    """Texts of random invented words, with some line breaks, capitals and letters beyond ASCII."""
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(list("abcdéöxyz"), 4)) for _ in range(vocabulary)]
    words = [w.capitalize() if i % 7 == 0 else w for i, w in enumerate(words)]
    return ["".join(w + (" ", "\n", "  ", ", ")[random.choice(4, p=[0.8, 0.1, 0.05, 0.05])] for w in random.choice(words, random.integers(1, longest))) for _ in range(count)]


def odd_rows(spark):
    """Null and empty texts, a null id, a repeated row, a very long text, and columns with clashing names."""
    texts = [None, "", "  \n ", "One line here only", "One line here only", "word " * 200_000, "ß"]
    rows = [(i, t, "r", "i", "s", "k", "c", "n", "x", None if i % 2 else "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, *rows[3][1:])], CLASHING)


def no_rows(spark):
    return spark.createDataFrame([], CLASHING)
