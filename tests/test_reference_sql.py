"""Every report with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from feedlane.plans import archive, feed, keyed, live, pipelines, reference_sql, streams, summary, topic, tracing
from tests.compare import diff

MODULES = [feed, topic, keyed, archive, streams, pipelines, live, summary, tracing]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


CASES = sorted(n for n in reference_sql.oracle_queries() if job(n) is not None)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_smallest(spark, smallest, name):
    problem = diff(job(name)(spark, smallest), smallest, reference_sql.oracle_queries()[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_odd(spark, odd, name):
    problem = diff(job(name)(spark, odd), odd, reference_sql.oracle_queries()[name])
    assert problem is None, problem
