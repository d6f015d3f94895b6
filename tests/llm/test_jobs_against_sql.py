from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.llm import jobs, jobs_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    edit_words,
    random_text,
    write_corpus,
)
from tests.llm.test_url_filter import CASES as URLS

CROSS_CHECKS = {
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.exact_duplicate_groups: jobs_sql.EXACT_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    text = random_text(1, 80)
    pq.write_table(
        pa.table({"page_id": range(len(URLS)), "url": list(URLS)}),
        folder / "pages.parquet",
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                text,
                text.upper(),
                edit_words(text, 9),
            ]
        )
    )
    return write_corpus(
        folder, rows, [(9, text[:150]), (10, text[100:]), (11, "X"), (12, None)]
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
@pytest.mark.parametrize("job", CROSS_CHECKS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    conn = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(table)
    expected = conn.sql(CROSS_CHECKS[job])
    result = job(spark, data_dir)
    assert result.columns == expected.columns
    assert collect_multiset(result) == Counter(expected.fetchall())
