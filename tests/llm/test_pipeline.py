"""The corpus pipeline over odd documents."""

import corpus_pipeline
from tests.llm.rows import odd_documents


def test_all_stages(spark, tmp_path):
    odd_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "one benchmark item of a few words")], "item_id bigint, text string"
                          ).write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # 3 to 5 have no language; 8 loses its only line to 1 and alone stands for emptied documents
    assert {1, 8, 11} <= found and not found & {3, 4, 5}
