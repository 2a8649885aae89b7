import os
from pathlib import Path

import pytest

from crewscore.operators import joins
from crewscore.session import configured


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the hot key threshold to 50 rows, and disable auto-broadcast joins and AQE so they cannot mask skew."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield
