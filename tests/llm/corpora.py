"""Small test corpora. All text is synthetic."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "shard row_key salt digest locator words kept score start host held_out ids spans quality mask".split()

_SYLLABLES = "ka lo mi ne su ta ri po ven dor al es un é ßa tion the ing".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c"),
    (903, "One"),
    (904, "one"),
    (905, "Ünï cödé   世界 🙂\x00 end"),
    (906, generate_text(906, 70)),
    (906, generate_text(906, 70)),
    (None, generate_text(906, 70)),
    (None, None),
    (-5, generate_text(5, 60)),
    (2**62, generate_text(5, 60)),
    (907, generate_text(907, 30_000)),
    (908, "a" * 20_000),
]


def documents(spark: SparkSession, rows: Rows, clashing: bool = True) -> DataFrame:
    """Build a documents DataFrame with null metadata. If `clashing` is set, also add CONFLICTING_COLUMNS."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    docs_df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    docs_df = docs_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )
    return (
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
        if clashing
        else docs_df
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_corpus_path() -> str:
    assert (
        "TEST_DATA_DIR" in os.environ
    ), "set TEST_DATA_DIR to the folder that holds sf0.01"
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
