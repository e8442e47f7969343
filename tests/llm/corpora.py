"""Small synthetic text corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = ("ka", "lo", "mi", "tur", "sé", "ny", "bo", "ßa", "qui", "ren", "od", "va")


def generate_words(n_words: int, seed: int, syllables=_SYLLABLES) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, syllables=_SYLLABLES) -> str:
    return " ".join(generate_words(n_words, seed, syllables))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with words that occur nowhere else."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and long texts, null and repeated ids, and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "solo"),
        (9005, generate_text(40_000, 9005)),
        (9006, "x" * 5000),
        (9007, "no break \x1c \x00   \U0001f600 " + generate_text(50, 9007)),
        (None, generate_text(60, 9008)),
        (None, generate_text(60, 9009)),
        (9010, generate_text(60, 9010)),
        (9010, generate_text(60, 9011)),
        (9012, generate_text(60, 9012)),
        (9012, generate_text(60, 9012)),
        (-(2**63), generate_text(60, 9013)),
    ]


def rows_with_duplicates() -> list[tuple]:
    """Return exact and near duplicates, shared passages of varying length, and periodic texts."""
    base = generate_text(300, 1)
    passage = generate_words(80, 2)
    texts = [
        base,
        base,
        *(replace_random_words(base, n_edits, n_edits) for n_edits in range(1, 9)),
    ]
    for length in range(20, 80, 3):
        texts.append(
            f"{generate_text(40, length)}\n{' '.join(passage[:length])}\t{generate_text(9, -length - 99)}"
        )
    texts += [
        " ".join(passage[:35]),
        " ".join(passage[1:35]),
        "  \n".join(passage[30:70]),
    ]
    texts += [
        "la " * 35,
        "lu " * 36,
        "a b c " * 60,
        f"{generate_text(50, 3)} then {generate_text(50, 3)}",
    ]
    return list(enumerate(texts))
