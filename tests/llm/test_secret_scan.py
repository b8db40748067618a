"""All keys and passwords in this module are synthetic test data."""

import random
import re
import string
from math import log

import numpy as np
import pytest

from accrete.llm import jobs

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    (SECRET_ASSIGNMENT_PATTERN, 2, 12),
    ("AKIA[A-Z0-9]+", 0, 18),
    ("[0-9a-f]+", 0, 16),
]

IDENTIFIERS = (
    """internationalization Donaudampfschifffahrt responsibilities ArrayIndexOutOfBounds
    XMLHttpRequestUpload shouldComponentUpdate MAXIMUM_RETRY_ATTEMPTS quarterly-revenue-2019
    usr/share/fonts/truetype state-of-the-art electroencephalography findViewByIdOrThrow
    convert_utf8_to_latin1 2021-03-04_meeting_notes ------------------------""".split()
)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.document_secrets(spark, empty_dir).collect() == []
