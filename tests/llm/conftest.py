import pyarrow.parquet as pq
import pytest

from demandflow.llm.queries import load_encoder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    edge_case_documents,
)
from tests.support import arrow_table


@pytest.fixture(scope="session")
def encoder(spark):
    return load_encoder(spark)


def write_corpus(output_dir, documents=(), labels=(), pages=()):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "pages": (PAGES_SCHEMA, pages),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def corpus_of(tmp_path):
    """Factory that writes texts to a corpus directory, with sequential IDs starting at 0."""
    return lambda texts: write_corpus(tmp_path, list(enumerate(texts)))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Corpus directory containing the edge-case documents, with unique IDs."""
    documents = [(doc_id, *row[1:]) for doc_id, row in enumerate(edge_case_documents())]
    pages = [(1, None, None), (2, "", ""), (3, "HTTP://A.Example.ORG/es/x?y#z", "<p>")]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents, [(0, None), (1, 0)], pages
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("blank"))
