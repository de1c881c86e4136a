import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from countinghouse.sources.scratch import materialize
from tests.llm.made_up import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    texts = [
        " ".join("".join(rng.choices("aeiklmnost", k=4)) for _ in range(80))
        for _ in range(30)
    ]
    # The email address is synthetic.
    texts[2] += " someone@example.org"
    texts += [texts[0], texts[1] + " more", None, "", "12 34"]
    rows = [
        (doc_id, text, "xx", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = input_df = corpus(
        spark,
        [*rows, rows[4], (None, texts[5][::-1], None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = docs_df.collect()
        assert name == "packing" or docs_df.dtypes == input_df.dtypes

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(32), 4, None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*range(30), None])
    )
    (masked_text,) = {row.text for row in outputs["personal_data"]} - {
        row.text for row in outputs["near_duplicates"]
    }
    assert masked_text == texts[2].replace("someone@example.org", "<email>")
    assert all(row.n_chars == len(row.text) for row in outputs["personal_data"])
    assert Counter(row.source for row in outputs["source_mix"]) == {
        "a": 20,
        "b": 8,
        None: 3,
    }
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["source_mix"]
    )


def test_empty_corpus(spark, tmp_path):
    columns = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    pq.write_table(pa.schema(columns).empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
