"""Small test corpora. All texts and languages are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "ka": ("ka", "ki", "ko", "ta", "tu", "mi", "no", "ra"),
    "ve": ("sch", "ver", "ung", "ä", "ei", "pf", "ß", "lich"),
    "zo": ("зо", "ли", "на", "ст", "ой", "ем", "ры", "ще"),
}

EDGE_CASE_TEXTS = (None, "", " \t\r\n", "one", "ONE  two", "É é é", "😀 中文\x00x")

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, lang: str = "ka") -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def tokenize(text: str | None, token_pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split `text` into tokens, lowercasing ASCII letters only."""
    return re.findall(token_pattern, (text or "").translate(_LOWER))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the columns declared in `extra_ddl`."""
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}"
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, and one that needs quoting."""
    conflicting = {name: lit("mine") for name in (*names, "_carried_0")}
    return df.withColumns({**conflicting, "a.b": create_map(lit(1), lit(2))})


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def find_connected_components(
    sets: Sequence[set], has_edge: Callable[[set, set], bool]
) -> list[int]:
    """Label each set with the lowest index in its connected component, comparing all pairs."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and has_edge(sets[i], sets[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def similar(one: set, other: set) -> bool:
    """Return whether two sets are non-empty and have a Jaccard similarity of at least 0.8."""
    return bool(one) and 5 * len(one & other) >= 4 * len(one | other)


def nulls_last_key(value: int | None) -> tuple:
    """Return a sort key that orders IDs ascending, with nulls last."""
    return value is None, value or 0
