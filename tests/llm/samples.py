"""Sample data and DataFrame helpers for the corpus operator tests."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import pyarrow as pa
import pyarrow.parquet as pq

# Covers null, blank and short texts, unusual whitespace and casing, and non-BMP Unicode characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    " a\x0bb\x0cc\x1cd\u00a0e\u2003f\x85g ",
    "İSTANBUL ẞ ΟΔΟΣ \u212a É é e\u0301",
    "😀 𝒳 日本語 \x00 nul",
    "123 ... ###",
]


def table(spark, rows, partitions=3, **column_types):
    """Create a multi-partition DataFrame from rows, using the given Arrow column types."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def documents(spark, rows, **extra_column_types):
    return table(
        spark, list(rows), doc_id=pa.int64(), text=pa.string(), **extra_column_types
    )


def read_sample_rows(input_dir, table_name, *columns):
    """Read the given columns of a sample Parquet table as tuples, sorted in ascending order."""
    return sorted_tuples(
        zip(
            *pq.read_table(f"{input_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sorted_tuples(rows):
    """Return the rows as tuples in ascending order, nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def generate_text(seed, n_words, alphabet="abcdefghij", vocabulary=5000):
    """Generate random text from a synthetic vocabulary that is seeded by ``alphabet``, independently of ``seed``."""
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocab_words = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(vocabulary)
    ]
    return " ".join(text_rng.choices(vocab_words, k=n_words))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))


def get_shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"\d\) Exchange\nInput (.*)", plan.getvalue())),
        )
    )
