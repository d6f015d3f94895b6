"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "row_key row key kept spans root group n bucket text_hash size position n_tokens cluster piece "
    "pool lot score lang_pred found prediction n_hit clean_text is_spoilt item_ids host path rule "
    "best keep_id group_size digest _word _mask _salt _may_hold _slice shard member_id place "
    "tokens depth stem prefix code error trees rows votes positive predicted features weight"
).split() + ["with.dot"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r",
    "x",
    "12 34",
    "\x00",
    "😀 naïve Ünïcode\u00a0text\u2028 漢字",
]


def random_text(seed, n_words, alphabet="abcdefghiklmnoprstuy"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edit_words(text, *positions, mark="edit"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def with_edge_case_rows(texts):
    """Return ``(doc_id, text)`` rows, plus edge-case texts and null, extreme and duplicate ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (1_000_000, random_text("repeated", 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (1_000_000, random_text("other text under that id", 60)),
        (None, rows[0][1]),
        (None, random_text("without id", 60)),
        (None, None),
        (-(2**63), rows[1][1]),
        (2**63 - 1, rows[1][1]),
    ]


def arrow_documents(rows):
    """Build an Arrow table from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`" for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def documents(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(arrow_documents(rows)).repartition(3)
    )


def write_corpus(folder, rows, items=()):
    pq.write_table(arrow_documents(rows), folder / "documents.parquet")
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def read_corpus_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def get_plan_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"^[\s:+*()\d-]*(\w+)", plan, re.MULTILINE))
