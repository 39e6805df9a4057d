"""Small synthetic test corpora, with text generated from random syllables."""

import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    dict(doc_id="int64", text="string", lang="string", source="string", n_chars="int64")
)
SYLLABLES = {
    "north": "sk vå rn ja tt ly gg ø ek hu",
    "south": "ci ón la que ri ña mo za dé pu",
    "east": "ко ви ща ну ре ст жи ло да мы",
}


@cache
def _build_vocabulary(lang):
    rng = random.Random(lang)
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000)]


def generate_words(rng, num_words, lang="north"):
    """Sample words from a synthetic language with a Zipf-like frequency distribution."""
    return [
        _build_vocabulary(lang)[int(3000 ** rng.random()) - 1] for _ in range(num_words)
    ]


def generate_text(rng, num_words, lang="north"):
    suffixes = [""] * 12 + [".", ",", ".\n"]
    return " ".join(
        word + rng.choice(suffixes) for word in generate_words(rng, num_words, lang)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def document(doc_id, text, lang="north", source="web"):
    return dict(
        doc_id=doc_id,
        text=text,
        lang=lang,
        source=source,
        n_chars=text and len(text) or 0,
    )


def make_documents(texts, start_id=0, **columns):
    return [
        document(doc_id, text, **columns) for doc_id, text in enumerate(texts, start_id)
    ]


def make_edge_case_documents():
    """Return documents with nulls in every column, blank and long texts, and duplicate rows and IDs."""
    rng = random.Random("odd")
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    texts = [None, "", " \t\r\n", "a", "12 34 !?", "\x00 é😀 İ ß \x1c \x01", "x" * 9000]
    texts += ["ab " * 3000, generate_text(rng, 40_000), "<|endoftext|> it's é ΟΔΟΣ ́a"]
    return [
        *make_documents(texts, 9000),
        *[document(9100, duplicate_text)] * 2,
        document(9100, generate_text(rng, 30) + duplicate_text),
        *[document(None, null_id_text)] * 2,
        document(9101, null_id_text, lang=None, source=None),
        document(-(2**63), generate_text(rng, 20), source=""),
        dict.fromkeys(DOCUMENT_SCHEMA.names),
    ]


def create_documents_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def add_conflicting_columns(docs_df, *names):
    """Add columns whose names collide with the operators' internal or output columns."""
    internal_names = (
        "row key group amount cell start before count node hub block size spans bands"
    )
    names = dict.fromkeys([*internal_names.split(), "odd.name", *names])
    return docs_df.selectExpr("*", *(f"'clutter' AS `{name}`" for name in names))


def write_tables(folder, documents=(), **others):
    tables = dict(
        documents=pa.Table.from_pylist(list(documents), DOCUMENT_SCHEMA), **others
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
