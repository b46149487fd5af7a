import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluiceway.llm import queries, sql
from tests.llm.corpus import sorted_tuples


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    """Copy the sample, adding a synthetic neighbour near the similarity threshold per vector."""
    output_dir = tmp_path_factory.mktemp("neighbours")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"),
        output_dir / "documents.parquet",
    )
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rng = np.random.default_rng(1)
    neighbours = [
        row
        | {
            "vec_id": -1 - row["vec_id"],
            "embedding": [*rng.normal(row["embedding"], 0.05)],
        }
        for row in table.to_pylist()
    ]
    combined = pa.concat_tables([table, pa.Table.from_pylist(neighbours, table.schema)])
    pq.write_table(combined, output_dir / "embeddings.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_components, sql.JACCARD_COMPONENTS_SQL),
        (queries.embedding_dedup, sql.EMBEDDING_COMPONENTS_SQL),
        (queries.top_k_search, sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["jaccard", "embeddings", "search"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert sorted_tuples(query(spark, data_dir)) == sorted_tuples(
        connection.sql(statement).fetchall()
    )
