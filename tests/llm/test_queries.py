"""Test every query against tables in which all columns except the ID are null."""

import pytest

from tapewell.llm import queries
from tapewell.operators.relational import literal_table
from tests.llm.corpus import SCHEMA

TABLE_SCHEMAS = {
    "documents": SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("nulls")
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = [(row_id, *[None] * schema.count(",")) for row_id in range(3)]
        literal_table(spark, rows, schema).write.parquet(
            str(directory / f"{table_name}.parquet")
        )
    return str(directory)


@pytest.mark.parametrize(
    "query, column, values",
    [
        (queries.language_id, "lang_pred", ["und"] * 3),
        (queries.url_verdicts, "verdict", ["allow"] * 3),
        (queries.packed_pieces, "offset", [0, 1, 2]),
        (queries.near_duplicates, "component_id", [0, 1, 2]),
        (queries.similar_vectors, "vec_id", []),
        (queries.license_labels, "labels", [""] * 3),
        (queries.toxicity_scores, "predicted", [0] * 3),
        (queries.quality_verdicts, "kept", [False] * 3),
        (queries.repeated_passages, "n_bytes", [0] * 3),
    ],
)
def test_query_handles_null_columns(spark, data_dir, query, column, values):
    assert sorted(row[column] for row in query(spark, data_dir).collect()) == values
