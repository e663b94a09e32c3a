"""Test the pipeline end to end on a corpus seeded with known cases. Texts, spam, addresses and keys are synthetic."""

import pyarrow as pa

import corpus_pipeline
from episift.llm.queries import load_bpe_vocabulary
from episift.sources.folders import materialize
from tests.llm.support import generate_prose, with_extra_columns
from tests.support import create_df, tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], len(text or ""))
        for doc_id, text in texts
    ]
    docs = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "spans",
        "copies",
        "token_ids",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_prose(doc_id, 120) for doc_id in range(60)} | {
        60: generate_prose(60, 30_000),
        61: None,
        62: "",
    }
    pii_texts = {70: generate_prose(70, 90) + " Write to kim@example.org today."}
    duplicates = {80: clean_texts[1], 81: clean_texts[2] + " Bako."}
    spam_texts = {doc_id: f"WIN{doc_id}!! " * 50 for doc_id in range(100, 130)}
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(40), *range(100, 125))]
    docs = write_corpus(
        spark,
        tmp_path,
        [
            *(clean_texts | pii_texts | duplicates | spam_texts).items(),
            (3, clean_texts[3]),
        ],
        labels,
    )

    stage_outputs, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        stage_outputs[name] = current_df = materialize(
            stage(spark, current_df, str(tmp_path))
        )
    masked_texts = clean_texts | {
        70: pii_texts[70].replace("kim@example.org", "<EMAIL>")
    }
    assert (
        dict(tuples(stage_outputs["quality"], "doc_id", "text"))
        == clean_texts | pii_texts | duplicates
    )
    assert tuples(stage_outputs["near_duplicates"], "doc_id", "text") == list(
        (clean_texts | pii_texts).items()
    )
    assert tuples(stage_outputs["personal_data"], "doc_id", "text") == list(
        masked_texts.items()
    )
    assert tuples(stage_outputs["personal_data"].where("doc_id = 70"), "n_chars") == [
        (len(masked_texts[70]),)
    ]
    mixed_rows = tuples(stage_outputs["mixing"], "doc_id", "text")
    assert len(mixed_rows) > len(set(mixed_rows)) and set(mixed_rows) < set(
        masked_texts.items()
    )
    doc_ids, token_ids, decodes_exactly = zip(
        *tuples(stage_outputs["tokens"], "doc_id", "token_ids", "decodes_exactly")
    )
    assert list(
        zip(doc_ids, load_bpe_vocabulary().decode(pa.array(token_ids)).to_pylist())
    ) == mixed_rows and all(decodes_exactly)


def test_masks_secrets_before_tokenization_and_preserves_clean_texts(spark, tmp_path):
    secrets = [
        "PassWord: hunter2+x",
        "AKIA" + "Q7" * 8,
        "4111111111111111" + "c0ffee" * 4,
        "token=kim.lee@example.org",
    ]
    secret_texts = {
        doc_id: f"{generate_prose(doc_id, 60)} {secrets[doc_id % 4]} Ends."
        for doc_id in range(24)
    }
    clean_texts = {
        doc_id: f"{generate_prose(doc_id, 60)} The secret: love. A token of c0ffee."
        for doc_id in range(24, 48)
    }
    write_corpus(spark, tmp_path, (secret_texts | clean_texts).items(), [])
    doc_ids, token_ids = zip(
        *tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids")
    )
    decoded = dict(
        zip(doc_ids, load_bpe_vocabulary().decode(pa.array(token_ids)).to_pylist())
    )
    expected = clean_texts | {
        doc_id: f"{generate_prose(doc_id, 60)} <SECRET> Ends."
        for doc_id in secret_texts
    }
    assert decoded.items() <= expected.items() and decoded.keys() & clean_texts.keys()
    assert {doc_id % 4 for doc_id in decoded.keys() & secret_texts.keys()} == {
        0,
        1,
        2,
        3,
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
