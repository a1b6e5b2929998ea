import pytest


@pytest.fixture(scope="module", autouse=True)
def small_shuffles(few_partitions):
    """Use few shuffle partitions because the test corpora are small."""
