from pyspark.sql import functions as F

import corpus_pipeline
from eavlake.sources.tables import read_table


def test_stages_keep_their_promises(spark, sf_mid, tmp_path):
    docs = read_table(spark, sf_mid, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", None, 0), (-2, "x" * 100000, "en", "s", 9)], docs.schema)
    docs, columns = docs.unionByName(odd).unionByName(docs.limit(3)), docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf_mid).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.count()
        assert docs.columns == columns or name == "best-fit packing"
        if name in ("SimHash near-dedup", "suffix-array dedup"):
            assert docs.groupBy("doc_id").count().where("count > 1").count() == 0
    assert 1003 > kept["quality classifier"] > kept["SimHash near-dedup"] >= kept["suffix-array dedup"] > 600
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_no_documents(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_mid).count() == 0
