"""Library test suite. ``TEST_DATA_DIR`` must point to the directory containing ``sf0.001`` and ``sf0.01``."""

import pytest

pytest.register_assert_rewrite("tests.support")
