"""The whole pipeline over the smallest tables."""

import random

import corpus_pipeline

from payledger.sources.tables import read_table


def test_each_stage_keeps_the_columns_and_the_last_packs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, root)
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() > 0


WORDS = "river stone house green field market winter bridge letter garden music paper silver window mountain".split()


def write(spark, folder, documents):
    """Tables of made-up documents, with labels that make the words of insults and of shouting tell."""
    extra = [(*d, "n", 7) for d in documents]  # columns named like those that the stages add
    spark.createDataFrame(extra, "doc_id long, text string, score string, links int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("###" not in (t or "")), int("zorgon" in (t or ""))) for i, t in documents]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "How many green bridges cross the river near the old market today?")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_each_stage_drops_what_it_should_and_keeps_odd_rows(spark, scratch):
    rng = random.Random(5)
    text = lambda: "\n".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(4))
    clean = [(i, text()) for i in range(200)]
    toxic = [(i, text() + " you zorgon blatherer") for i in range(200, 260)]
    poor = [(i, text().upper().replace(" ", "### ")) for i in range(260, 320)]
    copy = (320, clean[0][1])
    leak = (321, text() + " How many green bridges cross the river near the old market today? " + text())
    odd = [(400, None), (401, ""), (3, clean[3][1])]
    write(spark, scratch, clean + toxic + poor + [copy, leak] + odd)
    docs, dropped = read_table(spark, scratch, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        dropped[name] = {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()}
        docs = kept
    assert dropped["toxicity"] == {i for i, _ in toxic} and dropped["near_duplicates"] == {320} and dropped["decontamination"] == {321}
    assert {i for i, _ in poor} <= dropped["quality"] <= {i for i, _ in poor} | {400, 401}
    assert docs.where("doc_id = 3").count() == 2
    packed = corpus_pipeline.pack(spark, docs, scratch)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_no_documents(spark, scratch):
    write(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
