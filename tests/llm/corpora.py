"""Helpers for building small test corpora. All languages, texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factorloom.operators.bounded import create_local_dataframe

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo ro sa shi".split(),
    "br": "bro gru sch ein ung ach pf ä ö ß ver lich".split(),
    "el": "el la ón ió ñe que dor es as í gu bo".split(),
    "zy": "zyx vw qy xj wz fy jq yv".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key group size words line lines line_no dropped new_text text_hash fingerprint hash n "
    "component_id copy copies cut epoch epochs weight shard slot part parts ids length start "
    "score bits rejected lang_pred reserved entropies measures features strength good position "
    "pivot digest cell hub node rank query_id count"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate random text in lines of up to 12 words, each capitalized and ending in a period."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_local_dataframe(spark, padded_rows, schema).repartition(3)


def vectors(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "float"
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CLASHING_COLUMNS, "a.b"], lit("extra")))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
