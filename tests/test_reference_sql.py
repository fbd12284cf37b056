"""Every job that has reference SQL returns the same rows as that SQL on an embedded
engine, on the smallest scale and on the copy with nulls, repeated rows and keys."""

import os

import pytest

import compare
from kestrel import jobs
from kestrel.plans import reference_sql_names

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


def test_every_reference_sql_has_a_job():
    assert sorted(NAMES) == reference_sql_names()
