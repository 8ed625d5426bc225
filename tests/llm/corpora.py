"""Small test corpora. All texts, URLs and benchmark items are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import rows

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly sh wh".split(),
    "de": "sch ein ung ich ver keit ach pf tz ü ö ge lich zu".split(),
    "ru": "ка ро ми ст ны ля же ть во пр ще да".split(),
}

COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Names that collide with the operators' output or intermediate columns, or that need escaping.
CONFLICTING_COLUMNS = "row size count score held_out component_id n_words kept host rule digest label _salt document".split()
CONFLICTING_COLUMNS += ["a.b", "c `d"]


def prose(seed: int, count: int, lang: str = "en") -> str:
    """Generate `count` synthetic words with random punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0] for word in words
    )
    return text.strip(" ,.\n") + "."


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0 and any extra columns."""
    texts = pa.array(list(texts), pa.string())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(range(len(texts)), "int64"), "text": texts, **columns}
        )
    )


def collect_ordered_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return rows(df.orderBy("doc_id").select(*columns))


def collect_ordered_spans(df: DataFrame, column: str) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for (spans,) in collect_ordered_rows(df, column)
    ]


def write_corpus(
    data_dir: Path, extra_columns: Sequence[str] = (), **tables: Sequence[tuple]
) -> str:
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in COLUMNS.items():
        records = tables.get(name, [])
        arrays = {
            column: pa.array([row[i] for row in records], schema[column])
            for i, column in enumerate(schema)
        }
        arrays |= {
            column: pa.repeat("theirs", len(records)) for column in extra_columns
        }
        pq.write_table(pa.table(arrays), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write a corpus with nulls in every column, empty and huge texts, duplicate rows and IDs, and name collisions."""
    item, passage = prose(1, 30), prose(2, 80, "de")
    texts = [
        *(prose(seed, 20 + seed, lang) for seed in range(10, 25) for lang in SYLLABLES),
        None,
        "",
        " \t\r\n\x0b\x0c",
        "1234 … 5678 !!!",
        "one",
        "ONE",
        "Two words joined \x00 nul \x1c \x85",
        "İstanbul ΣΟΦΟΣ Straße é 👩‍👩‍👧 漢字かな",
        "a" * 30_000,
        "same line\n" * 300,
        "é" * 150 + "è" + "é" * 150,
        "It's <|endoftext|> we'll   see  \n\n  ### $$$ | & %",
        prose(3, 40_000),
        f"{prose(4, 50)} {item.upper()} {prose(5, 50)}",
        f"{prose(6, 90, 'de')} {passage}",
        f"{passage} {prose(7, 90, 'de')}",
        prose(8, 200),
        replace_words(prose(8, 200), 1, 2),
        "a short item here",
    ]
    langs = [*SYLLABLES] * 15 + [None] * len(texts)
    docs = [
        (3 * i - 7, text, langs[i], "web", text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    docs += [docs[0], docs[0], docs[45], (docs[1][0], prose(30, 60), "en", None, 1)]
    docs += [
        (None, prose(31, 60), "en", None, None),
        (None, prose(8, 200), None, None, None),
        (None,) * 5,
    ]
    docs += [
        (2**63 - 1, prose(32, 60), "en", "web", 0),
        (-(2**63), prose(33, 60), "en", "web", 0),
    ]
    labels = [(doc[0], i % 2) for i, doc in enumerate(docs)] + [
        (None, 1),
        (2, None),
        (2, 1),
        (999, 0),
        (5, 7),
    ]
    benchmark = [
        (1, item),
        (10, item),
        (1, item),
        (9, "Short-item"),
        (None, "one"),
        (4, None),
        (5, "?!"),
        (6, ""),
    ]
    urls = [
        None,
        "",
        "no scheme/en/",
        "://",
        "http://example.net",
        "http://example.net/",
        "http://WWW.Example.NET/en/x?y=/de/#z",
        "http://example.net/EN/",
        "http://notexample.net/en/",
        "https://example.com/de/a b\r\nWARC-Type: é",
        "https://example.com?/de/",
        "https://example.com:8080/de/",
        "x?next=http://a.org/fr/://b.net/",
        "https://internet/",
        "https://org/fr/",
        "https://ÉCOLE.org/fr/" + "x" * 20_000,
    ]
    bodies = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(9, 40_000),
    ]
    pages = [
        (i, url, bodies[i % len(bodies)] if i < 12 else f"<b>{i}</b>")
        for i, url in enumerate(urls)
    ]
    pages += [pages[2], pages[-1], (None, "https://a.org/", "<p>é</p>")]
    pages += [(None, None, "alone"), (3, "http://b.org", "x")]
    return write_corpus(
        data_dir,
        CONFLICTING_COLUMNS,
        documents=docs,
        labels=labels,
        benchmark=benchmark,
        pages=pages,
    )
