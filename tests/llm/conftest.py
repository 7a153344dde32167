import pytest


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")
