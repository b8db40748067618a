import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows, prose
from tests.support import write_inputs


@pytest.fixture(scope="session")
def odd_rows():
    """Return document rows with edge-case, typical and very long texts.

    Includes duplicate texts, an exact duplicate row and nulls in every column.
    """
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randrange(400)) for _ in range(60))]
    texts += [prose(rng, 30_000), "ab" * 20_000, texts[20], texts[20]]
    rows = make_document_rows(texts, rng.sample(range(-50, 2**40, 2**32), len(texts)))
    return [*rows, rows[25], (None, "a text without an id", None, None, None)]


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), documents=odd_rows)
