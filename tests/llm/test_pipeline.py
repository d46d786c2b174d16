"""The whole pipeline over the smallest table folder."""

import os
from collections import defaultdict

from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns_and_the_result_is_packed(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES[0][1](spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert all(stage(spark, docs, folder).dtypes == docs.dtypes for _, stage in STAGES[1:-1])
    windows = defaultdict(int)
    for r in run(spark, folder).select("sequence_id", "length").collect():
        windows[r.sequence_id] += r.length
    assert windows and max(windows.values()) <= 4096
