from collections import Counter

import corpus_pipeline
from ledgerloom.session import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 3_000)
    clean_rows = [
        (n, generate_text(100 + n, 80), "en", "ab"[n % 2]) for n in range(10, 50)
    ]
    dirty_rows = [
        (1, long_text, None, "a"),
        (2, long_text, None, "b"),
        (3, f"{long_text} postscript", None, "b"),
        (4, f"{generate_text(3, 30)} {passage}", None, "b"),
        (5, f"{passage}\n{generate_text(4, 30)}", None, "b"),
        (6, "spam " * 200, None, "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *dirty_rows, *make_edge_case_rows()])
    )
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs[name] = collect_dicts(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert id_counts["quality_rules"] == Counter(
        [1, 2, 3, 4, 5, *range(10, 50), 1_006, *[1_020] * 3, None, -(2**63)]
    )
    assert (
        id_counts["simhash_near_dedup"]
        == id_counts["substring_dedup"]
        == id_counts["quality_rules"] - Counter([2, 3, 1_020])
    )
    texts = {row["doc_id"]: row["text"] for row in stage_outputs["substring_dedup"]}
    assert (
        passage in texts[4]
        and texts[5] == generate_text(4, 30)
        and all(texts[row[0]] == row[1] for row in clean_rows)
    )
    assert all(
        id_counts["source_mixing"][row[0]] == 3 for row in clean_rows if row[3] == "b"
    )
    assert (
        Counter(row["doc_id"] for row in stage_outputs["packing"] if row["start"] == 0)
        == id_counts["source_mixing"]
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
