"""Jobs and reports, with one package per subject area.

Each package's ``queries`` module provides predefined entry points with the signature
``(spark, data_dir)``. They read the datasets in ``data_dir``, run a job (in a temporary lakehouse if
it writes data) and return its result. The ``.sql`` file of the same name defines the expected result
in DuckDB SQL, and the tests compare the two.
"""

from datetime import UTC, datetime

# Fixed timestamp that the predefined queries use for their dimension loads.
RUN_TIME = datetime(2026, 3, 15, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()
