from random import Random

import pytest

import corpus_pipeline
from tests.llm.brute_force import split_words
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    apply_random_edits,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import broadcast_columns, rows, watching_writers, writes_noted
from tillhouse.workspace import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_changes_only_the_expected_rows(spark):
    rng, langs = Random(1), list(SYLLABLES) * 20
    clean_texts = {
        doc_id: random_text(rng, 200, lang) for doc_id, lang in enumerate(langs)
    }
    passage = " ".join(clean_texts[3].split()[50:110])
    unique_text = random_text(rng, 100)
    dirty_texts = {
        100: None,
        101: "",
        102: "1 2 3",
        103: clean_texts[0],
        104: apply_random_edits(rng, clean_texts[0], 2),
    }
    dirty_texts |= {105: f"{passage}\nfresh {unique_text}", 106: passage}
    records = [
        (n, text, langs[n], rng.choice(("web", "web", "books", None)), len(text))
        for n, text in clean_texts.items()
    ]
    records += [
        records[1],
        *((n, text, None, "web", None) for n, text in dirty_texts.items()),
    ]

    docs = with_conflicting_columns(table(spark, records, DOCUMENTS_SCHEMA))
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(rows(docs))
    language_filtered, minhash_deduped, substring_deduped, mixed, tokenised = results

    assert [row[0] for row in language_filtered] == sorted(
        [*clean_texts, 1, 103, 104, 105, 106]
    )
    assert [row[0] for row in minhash_deduped] == [*clean_texts, 105, 106]
    assert [row[:2] for row in substring_deduped] == [
        *clean_texts.items(),
        (105, f"fresh {unique_text}"),
    ]
    assert all(
        row[4] == len(row[1]) and row[5:] == CONFLICTING_COLUMNS
        for row in substring_deduped + mixed
    )
    n_words = sum(len(split_words(row[1])) for row in substring_deduped)
    for source, weight in (("books", 1), ("web", 2), (None, 3)):
        n_sampled = sum(len(split_words(row[1])) for row in mixed if row[3] == source)
        assert n_sampled == pytest.approx(n_words * weight / 6, abs=1)
    assert [row[0] for row in tokenised] == [row[0] for row in mixed]
    assert docs.filter("not lossless or length(token_ids) != 4 * n_tokens").isEmpty()


def test_near_dedup_does_not_broadcast_bands_or_documents(spark):
    rng = Random(2)
    docs = materialize(
        table(
            spark,
            [(n, random_text(rng, 30), None, "web", None) for n in range(5)],
            DOCUMENTS_SCHEMA,
        )
    )
    with watching_writers(), writes_noted() as written_dfs:
        deduped_df = corpus_pipeline.drop_near_copies(spark, docs, "unused")
    assert not broadcast_columns([*written_dfs, deduped_df]) & {
        "bucket",
        "digest",
        "key",
        "row",
    }


def test_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
