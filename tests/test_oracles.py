"""Every exact query equals its DuckDB statement on the sample tables and on the odd copy."""

import pytest

from seatwise import jobs
from seatwise import sql as statements

from oracle import diff, duck

NAMES = statements.names()
SLOW = {"daily_audit_stream"}


@pytest.mark.parametrize("name", NAMES)
def test_sample_tables(spark, sf001, name):
    if name in SLOW:
        pytest.skip("covered by the streaming tests")
    result = getattr(jobs, name)(spark, sf001)
    assert diff(result, duck(sf001), statements.statement(name)) is None


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    assert diff(result, duck(odd), statements.statement(name)) is None
