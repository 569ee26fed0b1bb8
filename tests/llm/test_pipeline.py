import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyweave.llm.queries import read_table
from tallyweave.sources.scratch import materialize
from tests.llm.samples import SYLLABLES, generate_words
from tests.support import to_sorted_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(
    data_dir,
    texts: dict[int | None, tuple[str | None, str | None]],
    benchmark_text: str = "unseen",
) -> str:
    rows = [
        (
            doc_id,
            text,
            lang,
            ("web", "web", "web", None)[(doc_id or 0) % 4],
            text and len(text) or None,
        )
        for doc_id, (lang, text) in texts.items()
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows + rows[:1]],
        DOCUMENT_SCHEMA,
    )
    pq.write_table(
        table.append_column("component_id", table["lang"]),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    rng = random.Random(13)
    clean = {
        doc_id: (lang, generate_words(rng, 200, lang))
        for doc_id, lang in enumerate(list(SYLLABLES) * 8)
    }
    unique_words = generate_words(rng, 80)
    benchmark_words = generate_words(rng, 12)
    injected = {
        100: ("aa", ["12", "34"]),
        101: ("aa", clean[0][1]),
        102: ("aa", [*clean[3][1], "kalo"]),
        103: ("aa", unique_words + clean[6][1][20:90]),
        104: ("aa", clean[9][1][:60]),
        105: ("aa", generate_words(rng, 50) + benchmark_words),
        None: (None, generate_words(rng, 50)),
    }
    texts = {
        doc_id: (lang, " ".join(words))
        for doc_id, (lang, words) in {**clean, **injected}.items()
    }
    data_dir = write_corpus(
        tmp_path,
        {**texts, 106: ("aa", None), 107: ("aa", "")},
        " ".join(benchmark_words),
    )

    docs, removed_ids_by_stage = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in set(to_sorted_rows(docs, "doc_id"))
                - set(to_sorted_rows(output_df, "doc_id"))
            }
        )
        docs = output_df
    assert removed_ids_by_stage == [{100, 106, 107}, {101, 102}, {104}, {105}]

    expected = {doc_id: texts[doc_id][1] for doc_id in [*clean, None]} | {
        103: " ".join(unique_words) + " "
    }
    assert set(to_sorted_rows(docs, "doc_id", "text", "n_chars")) == {
        (key, text, len(text)) for key, text in expected.items()
    }
    assert docs.count() == len(expected)

    mixed_rows = to_sorted_rows(corpus_pipeline.run(spark, data_dir))
    assert mixed_rows == to_sorted_rows(
        corpus_pipeline.mix_sources(spark, docs, data_dir)
    )
    assert (
        sum(source is None for _, _, _, source, *_ in mixed_rows)
        > docs.filter("source IS NULL").count()
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
