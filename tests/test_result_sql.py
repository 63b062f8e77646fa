"""Each job stated in SQL returns exactly the SQL's rows (as a bag) over the same tables."""

import pytest

from conftest import duck_rows, rows_of, same_bag
from encore.plans import star_jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_per_event_fact_equals_result_sql_apart_from_ids(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = star_jobs.songplays_per_event(spark, base).drop("songplays_id")
    assert same_bag(rows_of(got), duck_rows(base, star_jobs.SONGPLAYS_PER_EVENT_SQL))
