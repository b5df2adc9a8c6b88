"""Documents made up for the tests: copies, near copies, shared passages, odd and empty texts."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, h long, s string"


def corpus(seed: int = 5, n: int = 60) -> list[tuple]:
    """Rows (doc_id, text, and two columns whose names operators use themselves)."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdeéüß") for _ in range(pick.randint(1, 7))) for _ in range(300)]
    write = lambda k: " ".join(pick.choice(vocabulary) for _ in range(k))
    passage, line, texts = write(45), write(9), []
    for i in range(n):
        text = write(pick.randint(1, 150)).capitalize()
        if i % 4 == 1:
            text = text + " " + passage + "\n" + write(pick.randint(0, 30))
        if i % 5 == 2:
            text = line + "\n" + text + "\n  " + line.upper() + "\t\n" + line
        if i % 6 == 3:
            own = texts[pick.randrange(len(texts))].split(" ")
            own[pick.randrange(len(own))] = "swapped"
            text = " ".join(own)
        if i % 7 == 4:
            text = texts[pick.randrange(len(texts))]
        texts.append(text)
    texts += ["", None, " \n\t ", "a " * 200, "ab" * 300, "ab" * 300 + "c", "x", "x", passage, "\n\n", "<|endoftext|> it's  done <|endoftext|>", "１２ ½ ²³    x́ 日本語 🙂🙂 'll they'll"]
    order = list(range(len(texts)))
    pick.shuffle(order)
    return [(3 * i, texts[j], i, None) for i, j in enumerate(order)]
