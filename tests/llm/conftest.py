"""Use few shuffle partitions in these tests, since the corpus operators run many small stages."""

from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "4"})
