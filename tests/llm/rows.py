"""Small invented documents with odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, hash string, ledger int, mix string"


def documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """Texts of invented words, with copies, near copies, shared passages, nulls and repeated rows."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 9))) for _ in range(3000)]
    passage = " ".join(draw.choices(vocabulary, k=45))
    texts: list = [None, "", "   \n\t ", "one", "two words", "a b c", "A b C", "x " * 60, "\u2003wide\u00a0space "]
    while len(texts) < n:
        kind = draw.random()
        words = draw.choices(vocabulary, k=draw.randint(5, 160))
        if kind < 0.2:
            words[len(words) // 2:1] = passage.split()
        elif kind < 0.5 and len(texts) > 20:
            words = (draw.choice(texts[9:]) or "x").split()
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        elif kind < 0.55:
            words = [w.upper() for w in words]
        texts.append(draw.choice([" ", " ", "\n", "  "]).join(words) + draw.choice(["", ".", "\n"]))
    texts.append(" ".join(draw.choices(vocabulary, k=30000)))
    lang = lambda i: None if i % 11 == 0 else "ab"[i % 2]
    return [(i, t, lang(i), None if i % 7 == 0 else f"s{i % 5}", "h", i, None) for i, t in enumerate(texts)]


def repeated(rows: list[tuple]) -> list[tuple]:
    """The rows with some of them twice and one without an id."""
    return rows + rows[20:24] + [(None, "no id here", None, None, None, None, None)]
