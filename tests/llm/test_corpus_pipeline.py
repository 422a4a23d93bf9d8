"""The stages of the corpus pipeline on small rows, odd ones included. Texts and
secrets here are made up for the tests."""

import random

import corpus_pipeline

#: Columns that bear the names of what the operators find.
COLUMNS = ("doc_id long, text string, lang string, score string, n_words string, n_hit string, items string, "
           "secrets string, row string, kept string")
WORDS = "the of and to in is that for with was on are this from by an be at one not river stone light paper green".split()
OWN = ("score", "n_words", "n_hit", "items", "secrets", "row", "kept")


def story(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def make(spark, rows):
    return spark.createDataFrame([(i, t, "en", *OWN) for i, t in rows], COLUMNS)


def ran(spark, stage, docs, tables_dir="") -> list:
    """The ids and texts that a stage keeps, once it is clear that all other columns are the documents' own."""
    kept = stage(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(tuple(r[c] for c in OWN) == OWN for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=repr)


def test_documents_without_letters_go(spark):
    docs = make(spark, [(1, story(1)), (2, None), (3, ""), (4, "12 34"), (None, story(2)), (1, story(3))])
    assert ran(spark, corpus_pipeline.known_language, docs) == sorted([(1, story(1)), (None, story(2)), (1, story(3))], key=repr)
    assert ran(spark, corpus_pipeline.known_language, docs.limit(0)) == []


def test_one_row_of_each_group_stays(spark):
    a, b, c = story(1), story(2), story(3)
    docs = make(spark, [(5, a), (1, a + " more"), (5, b), (5, b), (7, b + " more"), (None, c), (None, c), (8, None), (8, "")])
    assert ran(spark, corpus_pipeline.one_of_each, docs) == sorted([(1, a + " more"), (5, b), (None, c), (8, None), (8, "")], key=repr)
    assert ran(spark, corpus_pipeline.one_of_each, docs.limit(0)) == []


def test_documents_with_a_benchmark_passage_go(spark, tmp_path):
    spark.createDataFrame([(1, story(4, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make(spark, [(1, story(1)), (2, f"{story(2)} {story(4, 12)} end"), (3, None), (None, story(3))])
    assert ran(spark, corpus_pipeline.no_benchmarks, docs, str(tmp_path)) == sorted([(1, story(1)), (3, None), (None, story(3))], key=repr)


def test_secrets_are_replaced_and_every_document_stays(spark):
    docs = make(spark, [(1, "the password = hunter2hunter2 is set"), (2, None), (2, ""), (None, story(1))])
    expected = sorted([(1, "the password = [secret] is set"), (2, None), (2, ""), (None, story(1))], key=repr)
    assert ran(spark, corpus_pipeline.no_secrets, docs) == expected
    counted = corpus_pipeline.no_secrets(spark, docs.selectExpr("doc_id", "text", "0 as n_chars"), "").filter("doc_id = 1").first()
    assert counted["n_chars"] == len("the password = [secret] is set")
