"""Small documents and plain Python versions of the text rules, for comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Texts that are null, empty, blank, tiny, very long, repeated or nearly equal; null and clashing columns."""
    long = sentence(1, 60)
    near = long.replace(" ", "\n", 1) + " more"
    texts = [None, "", " \n\t ", "One", "one", "a b c d", long, long, near, sentence(2, 20_000), "x y z " * 40,
             "Ünï cödé　words here and there", sentence(3, 80), sentence(3, 80) + " " + sentence(4, 30), "\n".join(["same line"] * 5)]
    return [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "extra", "extra")
            for i, t in enumerate(texts)]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def repeated_words(text: str | None) -> int:
    found = words(text)
    runs = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    often = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)})
