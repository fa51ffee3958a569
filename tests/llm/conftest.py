import os

import pytest

# worker processes import the package by this path; they start with the session
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

TEXTS = "doc_id long, text string, source string"


@pytest.fixture
def texts(spark):
    """Builds documents from (doc_id, text, source) rows."""
    return lambda *rows: spark.createDataFrame(list(rows), TEXTS)
