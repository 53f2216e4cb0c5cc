"""Small test corpora. All text and personal data in them are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CLASHING_NAMES = (
    "content_hash row region score size copies spans removed n_words component_id term weight label ids _salt a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few stop words."""
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu é ñ".split()
    tokens = [
        (
            rng.choice(["the", "of", "and", "a", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word substitutions."""
    tokens = words(text)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, pipe-separated like a navigation menu, or repetitive."""
    tokens = words(prose(rng, n_words))
    return rng.choice(
        [
            " ".join(word.upper() + "!!" for word in tokens),
            " ".join(word + rng.choice("#*$%&") * 3 for word in tokens),
            " | ".join(tokens),
            " ".join(word for word in tokens[::20] for _ in range(20)),
        ]
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, special characters, extreme ids, and duplicate rows and ids."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 70)
    long_text = prose(rng, 30_000)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "word"),
        (1005, "WORD"),
        (
            1006,
            "  É é x \x1c\x85 𝔘😀  ▁a▁▁b <s> </s> <|endoftext|> é ﬁ \x00 ΑΣ İ it's\r\n\r\n﻿ end  ",
        ),
        (1007, long_text),
        (1008, replace_random_words(rng, long_text, 40)),
        (1009, duplicate_text),
        (1009, duplicate_text),
        (1010, prose(rng, 60)),
        (1010, prose(rng, 55)),
        (1011, "same line\n" * 40 + " \n \nsame line\r\n"),
        (1012, "x" * 5000),
        (None, duplicate_text),
        (None, prose(rng, 80)),
        (None, None),
        (-(2**63), prose(rng, 52)),
        (2**63 - 1, prose(rng, 51)),
    ]
