"""Fixtures shared with the library's other tests are in tests/conftest.py."""

import pytest


@pytest.fixture(scope="session")
def text_rows():
    """Odd documents made up for the tests: null, empty, blank, repeated and very long texts."""
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "Alpha beta gamma delta epsilon"), (6, "Alpha beta gamma delta epsilon"),
        (7, "naïve Straße 東京   ÉCOLE \U0001f600"), (8, "word " * 60_000), (None, "a row without an id"),
    ]
