"""Shared inputs of the jobs: the report table and its small dimensions, read anew by each job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlens.operators.departments import department_map
from liftlens.operators.enrich import LOOKUP_ID
from liftlens.operators.lookups import clean_lookup
from liftlens.operators.mail import known_codes
from liftlens.operators.statuses import status_dimension
from liftlens.sources import tables as T

# Reference time of ageing figures, so results do not depend on the wall clock.
DEFAULT_AS_OF = dt.datetime(2026, 3, 1)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, T.SERVICE_REPORTS)


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned status map ``(code, key, label)``."""
    return status_dimension(T.read_table(spark, data_dir, T.STATUS_CODES))


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved ``(status_name, department)`` map."""
    return department_map(spark, T.read_table(spark, data_dir, T.DEPARTMENT_RULES))


def lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One cleaned ``(id, title)`` lookup: locations, product_statuses, observations or log_types."""
    return clean_lookup(T.read_table(spark, data_dir, name), LOOKUP_ID[name])


def fault_code_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The known fault codes (bounded; see ``known_codes``)."""
    return known_codes(T.read_table(spark, data_dir, T.FAULT_CODES))
