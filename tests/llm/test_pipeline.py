from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import make_shingles, split_into_words


@pytest.fixture(scope="module")
def results(spark, recorded_data):
    """Run the pipeline once and return each stage's input rows, plus the final output under "end"."""
    rows_by_stage = {}

    def wrap_stage(name, stage):
        def capture_and_run(session, docs_df, data_dir):
            rows_by_stage[name] = docs_df.collect()
            return stage(session, docs_df, data_dir)

        return name, capture_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        rows_by_stage["end"] = corpus_pipeline.run(spark, recorded_data).collect()
    return rows_by_stage


def test_intermediate_stages_preserve_document_schema(results):
    columns = [rows[0].__fields__ for rows in results.values()]
    assert columns[:-1] == [["doc_id", "text", "lang", "source", "n_chars"]] * 5


def test_drops_toxic_documents_and_retains_clean_documents(results, recorded_data):
    retained_ids = {row.doc_id for row in results["exact_dedup"]}
    labels = pq.read_table(f"{recorded_data}/labels.parquet").to_pylist()
    outcomes = Counter((row["toxic"], row["doc_id"] in retained_ids) for row in labels)
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 30 * outcomes[0, False]
    )


def test_removes_exact_and_near_duplicates(results):
    min_id_by_text = {
        " ".join(row.text.split()): row.doc_id
        for row in sorted(results["exact_dedup"], reverse=True)
    }
    assert sorted(row.doc_id for row in results["jaccard_join"]) == sorted(
        min_id_by_text.values()
    )
    shingle_sets = sorted(
        (make_shingles(split_into_words(row.text)) for row in results["mixing"]),
        key=len,
    )
    assert len(shingle_sets) < len(min_id_by_text)
    candidate_pairs = (
        (a, b) for a, b in combinations(shingle_sets, 2) if len(a) >= 0.8 * len(b)
    )
    assert not any(9 * len(a & b) >= 4 * (len(a) + len(b)) for a, b in candidate_pairs)


def test_mixture_matches_source_weights_and_all_tokens_are_packed(results, vocabulary):
    word_counts = Counter()
    for row in results["packing"]:
        word_counts[row.source] += len(split_into_words(row.text))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(word_counts))}
    words_per_weight = sum(
        len(split_into_words(row.text)) for row in results["mixing"]
    ) / sum(weights.values())
    assert word_counts == pytest.approx(
        {source: weight * words_per_weight for source, weight in weights.items()}, abs=1
    )
    token_ids = vocabulary.encode(pa.array([row.text for row in results["packing"]]))
    assert sum(sequence.n_tokens for sequence in results["end"]) == sum(
        token_ids.lengths + 1
    )
