"""The corpus stages' use of memory."""

import pyarrow as pa
import pytest

import corpus_pipeline


@pytest.fixture
def batch_size(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    yield
    spark.conf.set(key, before)


def test_long_texts_reach_python_in_small_batches(spark, batch_size, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    docs = spark.range(60, numPartitions=1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 100000) AS text", "'en' AS lang", "'site' AS source")
    docs.write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.one_of_each_text(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    found = [r.n for r in kept.coalesce(1).mapInArrow(sizes, "n long").collect()]
    assert sum(found) > 30e6 and max(found) < 6e6
