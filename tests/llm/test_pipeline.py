import corpus_pipeline as cp


def test_stages_keep_the_documents_they_should(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for _, stage in cp.STAGES[:-1]:
        after = stage(spark, kept, root)
        assert after.schema.names == docs.schema.names
        assert [f.dataType for f in after.schema] == [
            f.dataType for f in docs.schema]
        assert 0 < after.count() <= kept.count()
        assert after.join(kept, "doc_id", "left_anti").isEmpty()
        kept = after
    packed = cp.run(spark, root)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids == {r.doc_id for r in kept.select("doc_id").collect()}


def test_odd_rows_pass_through_every_stage(spark, data_dir):
    assert cp.run(spark, f"{data_dir}/odd").count() > 0


def test_documents_delivered_twice_stay_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "documents":
            table = table.union(table)
        table.write.parquet(f"{scratch}/{name}.parquet")
    once, twice = (sorted(map(tuple, cp.run(spark, path).groupBy(
        "doc_id").count().collect())) for path in (root, scratch))
    assert once == twice
