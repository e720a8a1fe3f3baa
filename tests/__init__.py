"""Tests for the wordweir package."""

import pytest

pytest.register_assert_rewrite("tests.compare")
