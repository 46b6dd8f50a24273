from __future__ import annotations

import random
from pathlib import Path

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    return data_root / "sf0.01"
