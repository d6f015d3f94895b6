"""Check that results are unchanged when tasks fail after producing output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from tallyloom.llm import jobs
from tallyloom.llm.token_files import TokenFiles
from tallyloom.session import build_session
from tests.llm.support import collect_multiset


def collect_job_results(spark, data_dir, token_dir):
    read_only_jobs = (
        jobs.repeated_passages,
        jobs.near_duplicate_groups,
        jobs.benchmark_overlap,
        jobs.compressed_embeddings,
    )
    results = {
        job.__name__: collect_multiset(job(spark, data_dir)) for job in read_only_jobs
    }
    return results | {
        "token_stream": collect_multiset(jobs.token_stream(spark, data_dir, token_dir))
    }


def results_with_lost_tasks(data_dir, token_dir):
    """Run the jobs with retries enabled, failing the first attempt of every ``mapInArrow`` task."""
    spark = build_session("local[4, 2]", {"spark.sql.shuffle.partitions": 3})
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = map_and_fail_once
    with spark:
        return collect_job_results(spark, data_dir, token_dir)


def test_task_retries_do_not_change_results(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    retry_token_dir = tmp_path / "retried"
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(
            results_with_lost_tasks, data_dir, str(retry_token_dir)
        )
        assert (
            collect_job_results(spark, data_dir, str(tmp_path / "smooth"))
            == retry_future.result()
        )
    indexed_files = collect_multiset(TokenFiles(spark, retry_token_dir).index(), "file")
    assert len(list(retry_token_dir.glob("ids-*.bin"))) == 2 * len(indexed_files) > 0
