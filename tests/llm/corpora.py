"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import combinations, product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = list(
    map("".join, product("bdfgklmnprst", "aeiouäé", ("n", "ra", "st", "ll")))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS\n",
    "no break or\x1csplit\x85here",
    "İstanbul K ΣΑΣ J̌ é ́x 漢字 🙂 nul\x00byte",
    "it's <|endoftext|> 1,234.5 <|startoftext|>x",
    "w" * 70_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row shard score count ids start length offset size pos col words family digest fingerprint "
    "node cell toxic fold token leaks spans n_words key context rule label vector shards piece"
).split()


def random_text(seed, num_words=80):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_random_words(text, seed, num_edits=1):
    """Return the text with up to `num_edits` words replaced at random."""
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def table(rows):
    """Build an Arrow table from (doc_id, text) rows, adding null and name-conflicting columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return pa.table(columns | {"lang": pa.nulls(len(ids), pa.string())} | extra_columns)


def make_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(table(list(rows))).repartition(num_partitions)


def make_edge_case_rows(texts=()):
    """Return the given and edge-case texts with sparse IDs, plus a duplicate and a null-ID row."""
    rows = [
        (37 * index - 100, text)
        for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        (2**40, random_text("twice")),
        (2**40, random_text("twice")),
        (None, random_text("nameless")),
    ]


def drop_null_ids(rows):
    return [row for row in rows if row[0] is not None]


def run_sql(data_dir, statement, **views):
    with duckdb.connect() as connection:
        for name, view in ({"documents": read(data_dir, "documents")} | views).items():
            connection.register(name, view)
        return connection.sql(statement).to_arrow_table()


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def sample_rows(data_dir):
    return list(
        zip(
            *read(data_dir, "documents").select(["doc_id", "text"]).to_pydict().values()
        )
    )


def reference_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_ids = {node: node for node in nodes}
    for a, b in combinations(component_ids, 2):
        if component_ids[a] != component_ids[b] and has_edge(a, b):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                node: min_id if label == max_id else label
                for node, label in component_ids.items()
            }
    return component_ids
