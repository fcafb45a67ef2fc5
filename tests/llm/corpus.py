"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from clickloom.sources.tables import table_path
from tests.compare import data_dir

SCHEMA = "doc_id long, text string, lang string, source string"

# The syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ra ri no to shi ma".split(),
    "ol": "ol ber ung sch ei den st ach ü".split(),
    "zh": "zh wy prz ą ce dz ło cz ny".split(),
}


def generate_words(n_words: int, seed: int, language: str = "ka") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, language: str = "ka") -> str:
    return " ".join(generate_words(n_words, seed, language))


LONG_TEXT = generate_text(60_000, seed=-1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "a",
    "A",
    "  Padded\ttext,\r\nwith  RUNS of   space \n",
    "ÉCOLE İstanbul ΟΔΟΣ Straße é ́x",
    "no break em\u0085next\x1cfile\x00nul",
    "漢字かな 🙂🧬 \U0010ffff �",
    "<|endoftext|> x<|startoftext|>y <s></s> <0x41> it's 'll",
    "123 456 ?!",
    "#*$%&|<> " * 3,
    "same line\nsame line\n\n \n\nsame line\r\n",
    "x" * 5000,
    "la " * 3000,
    LONG_TEXT,
]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "rank key found survives filter_slot filter_bits digest row label size lot start identity "
    "shard turn kept score rejected n_words words shingle window round signature count a.b"
).split()


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "ka", f"source {doc_id % 3}")
        for doc_id, text in enumerate(texts)
    ]


def load_documents(scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(table_path(data_dir(scale), "documents")).to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
