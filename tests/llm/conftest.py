from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> Path:
    return data_dir / "sf0.01"
