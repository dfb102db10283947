"""Names and types of what the corpus queries return, and what holds for every row, over whole small tables."""

import os

import pytest

from cartwheel.llm import queries

LEARNED = "doc_id bigint, held_out boolean, score double, predicted int"
CASES = {
    queries.judge_quality_rules: ("documents", "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                                  "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
                                  "not (kept and base_failed) and base_failed or n_words >= 50"),
    queries.extract_page_texts: ("pages", "page_id bigint, url string, text string, n_chars bigint", "n_chars = length(text)"),
    queries.score_document_toxicity: ("documents", LEARNED, "held_out = (crc32(cast(doc_id as string)) % 5 = 0)"),
    queries.score_document_quality: ("documents", LEARNED, "held_out = (crc32(cast(doc_id as string)) % 3 = 1)"),
    queries.identify_document_languages: ("documents", "doc_id bigint, held_out boolean, lang_pred string, score double",
                                          "held_out = (crc32(cast(doc_id as string)) % 3 = 1) and score between 0 and 1"),
    queries.mix_documents: ("documents", "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
                            "taken between 0 and 2 * size and target <= 2 * source_size"),
    queries.nearest_vectors: (None, "query_id bigint, rank int, vec_id bigint, score bigint",
                              "query_id % 100 = 0 and vec_id <> query_id and rank between 1 and 10"),
    queries.find_document_personal_data: (
        "documents", "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
        "spans string", "size(filter(split(spans, ','), s -> s <> '')) >= n_email + n_ip + n_card + n_phone"),
    queries.compress_embeddings: (
        "embeddings", "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
        "code rlike '^[0-9a-f]{8}$' and error between 0 and label_error"),
    queries.find_benchmark_passages: (
        "documents", "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
        "contaminated = (n_hit > 0) and contaminated = (n_items > 0) and n_hit <= n_words"),
    queries.mine_document_phrases: (
        None, "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint",
        "a >= 30 and a <= least(l, r) and rank <= 2000 and score = 2000000 * a div (l + r)"),
}


@pytest.mark.parametrize("query", CASES, ids=lambda q: q.__name__)
def test_columns_and_rows(spark, query):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table, columns, holds = CASES[query]
    found = query(spark, data_dir).cache()
    got = [(f.name, f.dataType.simpleString()) for f in found.schema.fields]
    assert got[:columns.count(",") + 1] == [tuple(c.split()) for c in columns.split(", ")]
    assert found.count() and found.filter(f"not coalesce({holds}, false)").isEmpty()
    if table:
        assert found.count() == queries.table(spark, data_dir, table).count()
    found.unpersist()
