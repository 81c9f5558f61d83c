import corpus_pipeline


def test_one_whole_document_of_each_group_of_near_copies_is_left(spark, scratch, prose):
    texts = [prose(300).split(". ") for _ in range(5)]
    rows = [(10 * k + copy, ". ".join(prose(9) if copy and n in (4 * copy, 4 * copy + 9) else line for n, line in enumerate(text)), 0)
            for k, text in enumerate(texts) for copy in range(4)]
    docs = spark.createDataFrame([(*r, "kept", r[0]) for r in rows], "doc_id long, text string, n_chars long, _deleted string, _row long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    found = docs.collect()
    assert sorted(r.doc_id // 10 for r in found) == [0, 1, 2, 3, 4]
    assert {r.doc_id: r.text for r in found}.items() <= {r[0]: r[1] for r in rows}.items()
    assert all(r._deleted == "kept" and r._row == r.doc_id for r in found)
