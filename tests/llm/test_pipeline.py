import corpus_pipeline

from termgrove.sources.tables import read_table


def test_stages_take_effect_one_after_another(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.checkpoint_table(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() < before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, small_dir)
    tokens = packed.groupBy("sequence_id").sum("length").collect()
    assert tokens and all(r[1] <= corpus_pipeline.SEQUENCE_TOKENS for r in tokens)
