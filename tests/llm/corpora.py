"""Small test corpora. All texts, URLs and credentials are synthetic."""

import random
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.datasets import to_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
TEXT_SCHEMA = "doc_id bigint, text string"
# Output and intermediate column names used by the operators, plus two that need quoting.
CLASHING_COLUMNS = """
    id row label Score held_out predicted host PATH rule verdict blocked features secrets redacted
    spans content kept keep_id token_ids decoded n_tokens n_words n_hit item_ids clean_text
    fingerprint component_id lang_pred words tokens labels original count _salt a.b a`b
""".split()

SYLLABLES = {
    "en": ["th", "er", "ing", "ly", "wh", "ou", "ed"],
    "de": ["sch", "ung", "keit", "ö", "ver", "pf", "ß"],
    "fr": ["eau", "é", "que", "ment", "oi", "ç", "aux"],
}


@dataclass(frozen=True)
class Corpus:
    """A directory of text tables. Model quality is only checked when `realistic` is true."""

    folder: str
    realistic: bool = False

    def rows(self, sql: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return connection.sql(sql).fetchall()

    def texts(self) -> list[tuple]:
        return self.rows("SELECT doc_id, coalesce(text, '') FROM documents")


def write_corpus(
    folder: Path,
    tables: Mapping[str, Sequence[Sequence]],
    extra_columns: Sequence[str] = (),
) -> Corpus:
    for name, schema in SCHEMAS.items():
        table = to_arrow_table(tables.get(name, []), schema)
        for column in extra_columns:
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return Corpus(str(folder))


def random_text(seed: object, n_words: int, language: str = "en") -> str:
    rng = random.Random(str(seed))
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def random_hex_key(seed: object, length: int) -> str:
    return "".join(random.Random(str(seed)).choices("0123456789abcdef", k=length))


def random_access_key(seed: object, prefix: str = "AKIA") -> str:
    alphabet = string.ascii_uppercase + string.digits
    return prefix + "".join(random.Random(str(seed)).choices(alphabet, k=16))


BENCHMARK_ITEMS = [
    random_text("item", 30),
    random_text("other item", 13),
    "Short, odd Item",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 ... !!!",
    "a",
    "A b",
    "a\x00b\x1cc\x85d\xa0e\u3000f",
    "İstanbul \u212aelvin ſecret=abcdefgh 😀😀 漢字 it's <|endoftext|> we'll'd",
    random_text("long", 30_000),
    "x" * 20_000,
    "same " * 3000,
    f"😀 Token = '{random_hex_key(1, 40)}' {random_access_key(1)} apikey:short PASSWD=secret=abcdef",
    "MIT License\nmit-license, the Apache\nLicense; GNU general public licensee mit",
    f"{BENCHMARK_ITEMS[0]} and then {BENCHMARK_ITEMS[1].upper()}",
    f"{random_text('around', 400)} short odd item.",
    " ".join(BENCHMARK_ITEMS[0].split()[5:17]),
]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows/ids/texts and extreme text sizes."""
    languages = [*SYLLABLES] * 10
    texts = [(random_text(n, 60, lang), lang) for n, lang in enumerate(languages)]
    texts += [(text, None) for text in EDGE_CASE_TEXTS]
    texts += [
        (texts[0][0].replace(" ", "  "), "en"),
        texts[1],
        (f"{EDGE_CASE_TEXTS[8]} more", None),
    ]
    documents = [
        (n, text, lang, "web", len(text or "")) for n, (text, lang) in enumerate(texts)
    ]
    documents += [
        documents[2],
        (3, "other text", *[None] * 3),
        (None, "no id", *[None] * 3),
    ]
    urls = [
        None,
        "",
        "example.com/en/1",
        "://",
        "https://a.com",
        "https://a.com?x=/en/",
        "HTTP://WWW.Example.COM/en/#a",
        "http://www.example.com/EN/",
        "http://m.example.com/en/x?next=http://b.net/es/",
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://net/es/",
        "http://İ.net/fr/\nb",
        "http://a.org/" + "long/" * 5000,
    ]
    return {
        "documents": documents,
        "labels": [
            *((n, n % 2, 0) for n in range(40)),
            (1, 1, 0),
            (41, None, 0),
            (None, 1, None),
        ],
        "benchmark": [
            *zip((9, 10, 100), BENCHMARK_ITEMS),
            (9, BENCHMARK_ITEMS[0]),
            (11, None),
            (None, "same same"),
        ],
        "pages": [(n, url, None) for n, url in enumerate([*urls, urls[6]])]
        + [(None, "x", "")],
    }
