"""The pipeline over the small tables: each stage works on what the one before kept."""

import os

import corpus_pipeline
from voltcast.llm.queries import table
from voltcast.llm.storage import stored


def test_stages_remove_what_they_should(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = table(spark, tables, "documents")
    docs, ids = documents, [{r.doc_id for r in documents.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == documents.columns, name
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert ids[-1] <= ids[-2]
    assert len(ids[0]) > len(ids[1]) > len(ids[2]) >= len(ids[3]) > len(ids[4]) > 0
    assert corpus_pipeline.run(spark, tables).count() == docs.count()
