"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é日本語😀  ",
    "\x00\x0b\x0c",
    "\ufeffstarts with a mark",
    "a\r\nb\r\nb\r\n",
]

# Names that the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "owner",
    "variant",
    "count",
    "group",
    "rank",
    "weight",
    "kept",
    "found",
    "_range",
    "odd.name",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)], SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("untouched") for name in CONFLICTING_COLUMN_NAMES})


def words(rng: random.Random, n_words: int, longest: int = 8) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, longest)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    edited_words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(edited_words)), n_edits), words(rng, n_edits)
    ):
        edited_words[index] = word
    return " ".join(edited_words)


def connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
