"""Small synthetic corpora and reference implementations for computing expected operator output."""

import os
import random
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from panelwise.sources.datasets import table_path
from tests.helpers import create_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """checksum count digest features host label part path payload rank row score seed shard start tie tokens
    value""".split()

# Synthetic tokenizer edge cases: whitespace, Unicode scripts, special tokens and contractions.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's they'll, DON'T.  Two  spaces\n\n three\u00a0wide\u2003 gaps \u0085end ",
    "a <|endoftext|> b\n <|endoftext|><|startoftext|>c.",
    "Ünïcödé İstanbul ΟΔΟΣ e\u0301 \u0301x 漢字かな 🙂🙂 \x00\x1f null",
    "3.14, 1,000 a.b,c ... x.,y",
    "x" * 30_000,
    "long text. " * 30_000,
]


def generate_text(seed, n_words):
    """Generate random pseudo-words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_words(text, positions, seed="other"):
    """Replace the words at the given positions with newly generated ones."""
    return " ".join(
        generate_text(f"{seed} {i}", 1) + "x" if i in positions else word
        for i, word in enumerate(text.split())
    )


def create_df_with_conflicting_columns(spark, schema, rows):
    """Create a two-partition DataFrame with extra columns whose names collide with the operators' own."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        f"{schema}, {extra_schema}",
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    ).repartition(2)


def create_documents_df(spark, rows):
    return create_df_with_conflicting_columns(spark, "doc_id long, text string", rows)


def create_pages_df(spark, rows):
    return create_df_with_conflicting_columns(
        spark, "page_id long, url string, html string", rows
    )


def make_edge_case_documents():
    """Return a row for each edge-case text, plus a duplicate row, a duplicate ID, a duplicate text and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "another"),
        (-7, "one"),
        (None, "nameless"),
    ]


def make_clean_edge_case_documents():
    """Return rows that no filter should drop: null, empty, very short and very long texts, and a null ID."""
    return [
        (0, None),
        (1, ""),
        (2, " \n"),
        (-7, "one"),
        (3, generate_text("long", 50_000)),
        (None, "nameless"),
    ]


def read_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table))
        .select(columns)
        .to_pylist()
    ]


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(query).fetchall()


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name):
    """Return a function that encodes a whole text to token IDs directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def compute_token_checksum(token_ids):
    return zlib.crc32(serialize_token_ids(token_ids))
