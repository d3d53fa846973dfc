"""The whole pipeline on a few documents made up for the test."""

import corpus_pipeline
from lakewarden.llm.packing import pack_documents
from lakewarden.llm.queries import rank_file


def words(name, count=60):
    return " ".join(f"{name}{k}" for k in range(count))


def test_rows_with_missing_repeated_and_shared_ids(spark, tmp_path):
    item = "what is the tallest mountain on the northern shore of this lake"
    kept = [(1, words("a")), (None, words("b")), (5, words("d")), (9, words("c")), (None, words("f"))]
    dropped = [
        (1, words("a")),
        (None, words("a")),
        (None, words("b") + " more"),
        (5, words("c")),
        (None, f"{words('e')} {item}"),
        (5, f"{words('g')} {item}"),
    ]
    schema = "doc_id long, text string"
    tables = {
        "documents": spark.createDataFrame(kept + dropped, schema),
        "labels": spark.createDataFrame([(1, 0)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    pieces = lambda rows: sorted(((r["doc_id"], r["ids_crc32"]) for r in rows), key=str)
    assert pieces(packed) == pieces(pack_documents(spark.createDataFrame(kept, schema), rank_file()).collect())
    assert len({r["row_id"] for r in packed}) == len(kept)
