"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
TEXTS_SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = {
    "en": "th an er ing wh ed ly ou sh".split(),
    "de": "sch ung ei ü keit ß pf ge ach".split(),
    "nl": "ij aa oe sch ge ui en lijk te".split(),
    "fr": "eau é oi ç ment aux è ai que".split(),
    "es": "ción ñ ll rr os ado í que ue".split(),
    "fi": "ää kk yö ssa inen uu tt lla ki".split(),
}

# Two words with the same `Words.hashes` value; the second was constructed to collide.
COLLIDING_WORDS = ("responsibilities", "rvedzgworc1zb8ov")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket count component digest domain epoch held_out ids key kept length offset phase places rank_no row score "
    "sequence_id slot start tile word"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text):
    return (text or "").encode().lower().decode()


def generate_text(rng, n_words, lang="en"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.random()}"
        ] * rng.randint(len(words) < 3, 1)
    return " ".join(words)


def generate_edge_case_documents():
    """Return rows with unique ids covering nulls, blank and very long texts, ties, and exact and near duplicates."""
    rng = random.Random(5)
    rows = [
        (generate_text(rng, rng.randint(20, 150), lang), lang)
        for lang in ("en", "de", "fr", "es")
        for _ in range(15)
    ]
    base_text = rows[0][0]
    shared_passage = generate_text(rng, 40)
    edge_case_texts = [
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "12 + 3 = 15",
            "one",
            "ONE",
            "o n e",
            " ",
            "x" * 5000,
            "x" * 4999 + "y",
        ),
        *(
            "É é 😀 é \x00 \x01 a b",
            "É É 😀 é \x00 \x01 a b",
            "la " * 90,
            "<|endoftext|> it's, so.",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(" ", " \n"),
            apply_random_edits(rng, base_text, 1),
        ),
        *(
            f"{generate_text(rng, n)} {shared_passage} {generate_text(rng, 50)}"
            for n in (0, 7, 30)
        ),
        generate_text(rng, 30_000),
    ]
    rows += [
        (text, None if index % 4 == 0 else "en")
        for index, text in enumerate(edge_case_texts)
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 500), len(rows) - 2)]
    return [
        (doc_id, *row, rng.choice(["src0", "src9", "src19", "elsewhere", None]))
        for doc_id, row in zip(ids, rows)
    ]
