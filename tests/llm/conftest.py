import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_documents(small_dir) -> list[dict]:
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
