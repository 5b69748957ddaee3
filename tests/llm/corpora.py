"""Small text corpora for tests. All words and texts are synthetic."""

import random

from heliomark.session import create_local_dataframe

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "lines",
    "row",
    "count",
    "lane",
    "class_id",
    "n_dropped",
    "document",
    "a.b",
]


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vi", "dor")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def add_typos(text, seed, n_typos):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_typos):
        words[index] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def make_dataframe(spark, rows, schema):
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_local_dataframe(
        spark, (dict(zip(column_names, row, strict=False)) for row in rows), schema
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from rows of `doc_id`, `text` and optional `lang`, adding all `CONFLICTING_COLUMNS`."""
    docs_df = make_dataframe(spark, rows, "doc_id long, text string, lang string")
    return docs_df.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank, non-alphabetic, non-ASCII and very long texts, a null ID and a duplicate."""
    texts = [
        None,
        "",
        " \n\t",
        "12 -- 34",
        "İß 漢字 🙂 x\r\n",
        "z" * 5000,
        generate_text("long", 250_000),
    ]
    return [
        *enumerate(texts, start=9000),
        (None, generate_text("no id", 30)),
        *[(9100, generate_text("twice", 30))] * 2,
    ]
