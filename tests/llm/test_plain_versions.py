"""Fingerprints and language phrases against plain readings of their definitions, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import xxhash

from samovar.llm.language import STRETCH, learn_languages
from samovar.llm.simhash import simhash_groups


def plain_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, texts):
    odd = [(80, "Two Words", None), (81, "ÀÉ İ ΣΑΣ Ünï", None), (82, "a b c a b c a b c", None), (83, "NUL \x00 \x85 \xa0x", None)]
    docs = spark.createDataFrame([*texts, *odd], "doc_id long, text string, source string")
    for row in simhash_groups(docs).collect():
        assert row.fingerprint == f"{plain_fingerprint(row.text):016x}", row.doc_id


def plain_phrases(sample: str, text: str, letters: set[str]) -> int:
    """Longest matches one after another; each ends with the character that breaks it, which begins the next."""
    symbol = lambda c: " " if not c.isalpha() else c if c in letters else "\x01"
    sample, text, count = "".join(map(symbol, sample.lower())), "".join(map(symbol, text.lower())), 0
    for at in range(0, len(text), STRETCH):
        phrase = ""
        for char in text[at : at + STRETCH]:
            if phrase + char in sample:
                phrase += char
                continue
            lacking = char not in sample
            phrase, count = "" if lacking else char, count + 1 + lacking
        count += 1
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(6)
    text = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    samples = {"one": text("abab c", 900), "two": text("abcd, é", 700), "three": "жук и Жаба"}
    texts = ["", "a", "Жаба, жук", "zzz a!", "И", text("abc d", 3 * STRETCH + 5), text("abcdé ж", STRETCH), samples["one"], samples["two"][100:650]]
    model = learn_languages(samples)
    letters = {c for s in samples.values() for c in s.lower() if c.isalpha()}
    got = model.phrases(texts)
    assert got.tolist() == [[plain_phrases(samples[name], t, letters) for name in model.names] for t in texts]
