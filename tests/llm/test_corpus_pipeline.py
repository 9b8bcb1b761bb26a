"""Pipeline stages on made-up rows whose ids are repeated or missing."""

import corpus_pipeline

COLUMNS = "doc_id long, text string"


def words(start):
    return " ".join(f"w{k}" for k in range(start, start + 40))


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(5, words(0)), (5, words(0)), (3, words(100)), (7, words(100)), (7, words(200)), (None, words(300)), (None, words(300)),
            (None, words(100)), (8, ""), (8, None)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(5, words(0)), (3, words(100)), (7, words(200)), (None, words(300)), (8, ""), (8, None)], key=str)


def test_only_rows_with_a_benchmark_item_go(spark, tmp_path):
    spark.createDataFrame([(1, words(0))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "so " + words(0)), (1, "clean"), (None, words(0)), (None, "clean too")]
    kept = corpus_pipeline.drop_benchmark_documents(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["clean", "clean too"]
