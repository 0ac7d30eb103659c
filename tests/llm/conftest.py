from __future__ import annotations

import pytest

from samovar.session import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


# Texts made up for the tests: words of a small vocabulary, odd ones, copies and shared passages.
@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    import random

    rng = random.Random(5)
    words = [a + b for a in ("ba", "ko", "li", "mu", "né", "Ra") for b in ("", "n", "sto", "via", "ß")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = text(60)
    rows = [(i, text(rng.randint(1, 120)), f"s{i % 3}") for i in range(40)]
    rows += [(50 + i, f"{text(20)}\n{passage}\t{text(15)}", "s0") for i in range(5)]
    rows += [(60 + i, rows[3][1], "s1") for i in range(4)]
    rows += [(70, None, None), (71, "", "s0"), (72, " \n\t", "s1"), (73, "x" * 200_000, "s2"), (74, "na " * 3000, None), (None, "no id here", "s1")]
    return [*rows, rows[5], rows[5]]
