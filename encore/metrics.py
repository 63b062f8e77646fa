"""Figures taken from rows while they are read for something else."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def observed(seen: Observation, **defaults):
    """What was observed in a query that has ended; the ``defaults`` where no row was there to observe.

    Spark drops the parts of a plan that turn out to be empty, and their observations with them.
    """
    try:
        return defaults | seen.get
    except Py4JJavaError:
        return defaults
