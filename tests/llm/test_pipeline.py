"""Each stage of the corpus pipeline on odd rows: only what a stage is there to drop may go."""

import os
import random

import pytest

import corpus_pipeline as pipeline

DDL = "doc_id long, text string, lang string, source string, n_chars long, row_key string"


def prose(seed, n=80):
    """Made-up sentences of letters."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n, 10))


ITEM = " ".join(prose("item", 30).split())
ODD = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(5)), (8, prose(5)), (9, ""), (10, None), (11, prose(6, 30_000))]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), "x") for i, t in rows], DDL)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: good prose, junk, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(7)
    junk = lambda: " ".join(rng.choice(["$$", "#9", "||", "==", "77!"]) for _ in range(60))
    rows = [(100 + k, prose(100 + k) if k % 2 else junk()) for k in range(80)]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, folder, rows):
    got = stage(spark, table(spark, rows), folder)
    assert got.columns == table(spark, []).columns
    assert stage(spark, table(spark, []), folder).collect() == []
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    copy = (12, prose(1).replace("a", "a", 1))
    got = kept(pipeline.keep_one_of_near_copies, spark, folder, ODD + [copy])
    want = [copy if r == (None, prose(1)) else r for r in ODD if r[0] != 10]
    assert got == sorted(set(want), key=str)


def test_only_documents_with_benchmark_items_go(spark, folder):
    leaks = [(None, prose(1) + "\n" + ITEM), (7, ITEM + " " + prose(2)), (13, ITEM)]
    assert kept(pipeline.drop_benchmark_leaks, spark, folder, ODD + leaks) == sorted(ODD, key=str)


def test_line_dedup_keeps_all_documents(spark, folder):
    got = kept(pipeline.remove_repeated_lines, spark, folder, ODD + [(20, prose(3) + "\nOwn line of it.")])
    assert got == sorted([(i, t or "") for i, t in ODD] + [(20, "Own line of it.")], key=str)


def test_good_documents_stay(spark, folder):
    # Junk of made-up signs under new ids.
    docs = pipeline.read_table(spark, folder, "documents").unionByName(table(spark, ODD + [(30, "$$ #9 || == 77! " * 12)]).drop("row_key"), allowMissingColumns=True)
    got = {(r.doc_id, r.text) for r in pipeline.keep_good_documents(spark, docs, folder).collect()}
    assert {r for r in ODD if r[1]} <= got and 30 not in {i for i, _ in got}


def test_whole_pipeline(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    got = pipeline.run(spark, folder)
    assert {r.doc_id for r in got.collect()} == {100 + k for k in range(1, 80, 2)}
