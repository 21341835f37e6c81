"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(params=["small", "large"])
def either_path(request):
    """Run a test once with default settings, and once with broadcasts disabled and hot keys salted."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return request.param
