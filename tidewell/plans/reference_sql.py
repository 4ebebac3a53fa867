"""Reference SQL of the jobs, in DuckDB dialect over the raw tables registered as views.

Each statement states what the job of that name returns; the tests run it
next to the job and compare the rows.
"""

from __future__ import annotations

from tidewell.plans.flights_sql import FLIGHT_SQL
from tidewell.plans.other_sql import OTHER_SQL


def reference_sql() -> dict[str, str]:
    return {**FLIGHT_SQL, **OTHER_SQL}
