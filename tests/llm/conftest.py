from collections.abc import Iterator

import pytest

from candlemill.operators.skew import BROADCAST_BYTES_SETTING, ROWS_PER_KEY_SETTING
from candlemill.runtime import session_setting


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark) -> Iterator[str]:
    """Run a test with the defaults, then with the shuffles and salting used for large inputs."""
    if request.param == "broadcast":
        yield request.param
        return
    with (
        session_setting(spark, BROADCAST_BYTES_SETTING, "0"),
        session_setting(spark, ROWS_PER_KEY_SETTING, "5"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield request.param
