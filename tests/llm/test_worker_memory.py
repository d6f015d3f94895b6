"""Each Python worker uses on the order of 100 MB, so a task must not need more than one."""

from pyspark.sql.functions import col

from tallyloom.llm.near_dedup import minhash_cluster_key
from tallyloom.llm.tokenization import broadcast_tokenizer, token_count


def test_token_count_and_minhash_share_one_python_worker(spark, either_cut, capsys):
    texts = [
        None,
        "",
        *(f"line {number} of a small table " * number for number in range(40)),
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)
    tokenizer = broadcast_tokenizer(spark)
    text = col("text")
    result_df = docs_df.select(
        "doc_id", minhash_cluster_key(text), token_count(text, tokenizer).alias("n")
    )

    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    expected = [
        len(tokenizer.value.encode(t or "", add_special_tokens=False)) for t in texts
    ]
    assert [row.n for row in sorted(result_df.collect())] == expected
