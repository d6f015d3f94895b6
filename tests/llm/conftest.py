import pytest

from tallyloom.llm.corpus import KEY_FILTER_BITS
from tallyloom.llm.linking import MAX_BLOCK_MEMBERS
from tallyloom.settings import overridden

# Split small inputs into as many batches, slices and blocks as a large input would have, and
# saturate the key filters.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BLOCK_MEMBERS.key: 5,
    KEY_FILTER_BITS.key: 64,
}


@pytest.fixture(params=["whole", "finely cut"])
def either_cut(request, spark):
    with overridden(
        spark, SMALL_BATCH_SETTINGS if request.param == "finely cut" else {}
    ):
        yield
