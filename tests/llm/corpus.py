"""Small synthetic corpora for tests."""

import os
import random

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash score fingerprint positions position line site window root copies row prompt tie id toxic".split()

SYLLABLES = {
    "aa": "th er on an in ed ing st wh ly".split(),
    "bb": "sch ung keit ä ü ver ge pf tz ei".split(),
    "cc": "ción ñ rr ll ado ue ó ez ja bo".split(),
}


def prose(seed: int, num_words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_defaults = [
        (*row, *("aa", "site")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return frame(rows_with_defaults, DOCUMENTS_SCHEMA).coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and an ID with two texts."""
    return [
        (901, None, None, None),
        (902, "", "aa", "site"),
        (903, " \t\n", None, "site"),
        (904, prose(904, 150_000), "aa", None),
        *[(905, prose(905), "aa", "site")] * 2,
        (906, prose(906), "aa", "site"),
        (906, prose(907), "aa", "site"),
        (None, prose(908), "aa", "site"),
    ]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def load_reference_encoder(name: str):
    """Return a function that encodes a full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
