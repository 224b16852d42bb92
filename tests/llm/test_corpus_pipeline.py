from pyspark.sql import functions as F

import corpus_pipeline
from fermata.llm.tables import documents


def test_stages_follow_from_each_other(spark, data_dir, tmp_path):
    docs, kept = documents(spark, data_dir), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, data_dir)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
        kept.append(docs.select("doc_id").distinct().count())
    total = documents(spark, data_dir).count()
    assert total > kept[0] > kept[1] >= kept[2] > kept[3] == kept[4] > 0.6 * total
    assert docs.where(F.col("n_pieces") != F.size("ids")).isEmpty()


def test_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
