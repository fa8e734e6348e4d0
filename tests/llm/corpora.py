"""Small test corpora. All texts, URLs and chat turns in this directory are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.tables import SCHEMAS
from earshot.session import create_small_df

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """
    hash count size step offset rank label centre bucket buckets digest tokens words proposed identity copies
    shared lost canonical was_null weight carried_0 carried_2 _lookup_doc_id _matched _range a.b
""".split()
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_texts_df(spark, rows):
    return create_small_df(spark, list(rows), "doc_id bigint, text string")


def add_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_preserves_conflicting_columns(df):
    rows = df.toArrow().to_pylist()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert len(set(df.columns)) == len(df.columns)


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))


def make_random_text(rng, n_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_tables():
    """Build tables with nulls, empty and long texts, duplicates, ties and characters that break naive text handling."""
    rng = random.Random(0)
    base = make_random_text(rng, 200)
    passage = make_random_text(rng, 40)
    footer = "All rights are RESERVED by nobody"
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "one two",
        "One\x0btwo",
        "one\u00a0two",
        "É",
        "é",
        "a a a a a a",
    ]
    texts += [
        "\n\n",
        "nul\x00byte 😀😀",
        "<|endoftext|> it's  so \n 12",
        "\u212a k K",
        "!!! ???",
    ]
    texts += [base, base, base.upper()] + [
        apply_random_edits(rng, base, n_edits) for n_edits in (1, 2, 4, 5, 6, 7, 8, 30)
    ]
    texts += [
        f"{make_random_text(rng, n)}. {passage.upper()}, {make_random_text(rng, n)}"
        for n in (0, 5, 380, 381)
    ]
    texts += [
        f"{make_random_text(rng, 9)}\n{line}"
        for line in (footer, f" {footer.lower()}\r", f"{footer}\n{footer}\n")
    ]
    texts += [
        f"{'é' * n}\n{make_random_text(rng, 3)}" for n in (19, 20) for _ in range(3)
    ]
    texts += ["twice in two documents\ntwice in two documents"] * 2
    texts += [f"{make_random_text(rng, 30_000)} {passage}", "z" * 50_000]
    doc_ids = rng.sample(range(-50, 1000), len(texts) - 1) + [2**62]
    urls = [
        None,
        "",
        "example.org/es/",
        "http://org",
        "http://org/",
        "HTTP://WWW.Example.ORG/es/x?y=/en/1#z",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "ftp://a.example.org/en/10",
        "http://x.com?/de/",
    ]
    urls += [
        "http://x.net/a.com/de/",
        "http://x.com/de/\n*",
        "http://É.com/fr/é",
        "http://x.com:80/de/",
    ]
    benchmark_texts = [
        passage,
        "One, two",
        "a a",
        None,
        "",
        "?!",
        "É",
        " ".join(passage.split()[5:20]),
        "absent",
    ]
    return {
        "documents": [
            (
                doc_id,
                text,
                rng.choice(["aa", "bb", None]),
                rng.choice(["b", "B", "é", "", None]),
                None,
            )
            for doc_id, text in zip(doc_ids, texts)
        ],
        "labels": [(doc_id, rng.choice([0, 0, 1, None])) for doc_id in doc_ids[::2]],
        "benchmark": list(zip([9, 2, 3, 4, 5, 6, 7, 10, 11], benchmark_texts)),
        "pages": list(
            enumerate([*urls, "a://b://org/", "http://x.com/de/" + "a" * 20_000])
        ),
    }


def write_corpus(corpus_dir, tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def read_stored_rows(corpus_dir, table_name, *columns):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(corpus_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
