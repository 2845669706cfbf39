"""The queries over a folder of tables: hold-out rules, limits and columns."""

from __future__ import annotations

from zlib import crc32

import pytest

import plain
from finplan.llm import queries


@pytest.mark.parametrize("query, parts, part, limit", [(queries.toxicity_scores, 4, 2, 0.3), (queries.quality_scores, 3, 1, 0.5)])
def test_classifiers_hold_out_their_share(spark, data_root, query, parts, part, limit):
    rows = query(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    for r in rows:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % parts == part)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= limit)


def test_learning_never_sees_held_out_labels(spark, data_root, monkeypatch):
    seen = []
    for module in (queries.tox, queries.quality_model):
        monkeypatch.setattr(module, "train", lambda docs, labels: seen.append({r["doc_id"] for r in labels.collect()}) or 1 / 0)
    for query, parts, part in ((queries.toxicity_scores, 4, 2), (queries.quality_scores, 3, 1)):
        with pytest.raises(ZeroDivisionError):
            query(spark, f"{data_root}/sf0.001")
        assert seen[-1] and not any(crc32(str(i).encode()) % parts == part for i in seen[-1])


def test_line_quality_and_personal_data_equal_plain_counts(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.line_quality(spark, folder).collect():
        words, *rest, repeated = want = plain.text_statistics(texts[r["doc_id"]])
        assert tuple(r[s] for s in queries.line_cleaning.STATISTICS) == want
        assert r["base_failed"] == (words < 50 or 100 * repeated > 50 * words) and not (r["base_failed"] and r["kept"])
    for r in queries.document_personal_data(spark, folder).collect():
        assert [r[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [len(v) for v in plain.personal_spans(texts[r["doc_id"]] or "").values()]
