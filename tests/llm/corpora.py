"""Small test corpora. All texts are synthetic, including the abusive and garbled ones."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "sch ung ein keit ch ge ver zu pf ä ö ü ß tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ий".split(),
}
INSULTS = ["blockhead", "nitwit", "dunce", "numbskull", "lout", "oaf"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "one\ttwo",
    "12 34 !?",
    "nul\0byte nul\0 nul non breaking  em \x1f\x85 😀 É é İ",
    "x" * 300_000,
    "echo " * 400,
    "tick tock " * 200,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, count, lang="en"):
    """Generate `count` random words from the syllables of `lang`."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def replace_random_words(rng, words, num_edits):
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        edited_words[i] = f"edit{rng.randrange(10**6)}"
    return edited_words


def make_documents(texts, first_id=0):
    """Build `DOCUMENT_SCHEMA` rows from strings or lists of words."""
    joined = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return [
        (first_id + i, text, "en", f"src{i % 3}", text and len(text) or 0)
        for i, text in enumerate(joined)
    ]


def make_overlapping_documents(seed):
    """Build shuffled documents with exact duplicates, near-duplicates and shared passages.

    Also includes edge-case texts, null IDs and duplicate IDs.
    """
    rng = random.Random(seed)
    passages = [generate_words(rng, size) for size in (49, 50, 51, 75, 130)]
    texts = [
        generate_words(rng, rng.randrange(60))
        + rng.choice(passages)
        + generate_words(rng, n % 40)
        for n in range(90)
    ]
    base_doc, chained_doc, long_doc = (
        generate_words(rng, 120),
        generate_words(rng, 150),
        generate_words(rng, 50_000),
    )
    texts += [replace_random_words(rng, base_doc, n % 6) for n in range(150)]
    texts += [
        chained_doc := replace_random_words(rng, chained_doc, 3) for _ in range(25)
    ]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 200),
        " ".join(base_doc).upper(),
        "\r\n".join(base_doc),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = make_documents(texts, first_id=-5)
    duplicate_id_row = (rows[40][0], " ".join(passages[4] + base_doc), None, None, None)
    return [
        *rows,
        rows[30],
        duplicate_id_row,
        *[(None, " ".join(base_doc), None, None, None)] * 2,
        (None,) * 5,
    ]
