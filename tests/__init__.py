"""Tests for termkin."""

import pytest

pytest.register_assert_rewrite("tests.support")
