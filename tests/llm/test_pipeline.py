import random

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, mutate_text, generate_text
from tests.making import collect_sorted_rows


@pytest.fixture
def item():
    return generate_text(random.Random(0), 30)


@pytest.fixture
def folder(spark, item, out):
    benchmark_df = spark.createDataFrame([(0, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{out}/benchmark.parquet")
    return out


def test_each_stage_drops_exactly_the_expected_rows(spark, item, folder):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 100) for _ in range(200)] + [
        generate_text(rng, 60_000)
    ]
    expected_drops = {
        "language_id": [(300, None), (301, ""), (302, "qzx wvk jjq " * 30)],
        "exact_dedup": [(310, clean_texts[0].replace(" ", "\n")), (5, clean_texts[5])],
        "near_dedup": [
            (320, mutate_text(rng, clean_texts[1], 1)),
            (321, mutate_text(rng, clean_texts[200], 20)),
        ],
        "decontamination": [(330, f"{generate_text(rng, 50)} {item}")],
    }
    rows = [*enumerate(clean_texts), *sum(expected_drops.values(), [])]
    full_rows = [
        (n, text, "en" if n < 190 else None, [None, "a", "b"][n % 3])
        for n, text in rows
    ]
    docs_df = documents(spark, full_rows, "lang", "source")
    columns = docs_df.columns
    expected_ids = sorted(doc_id for doc_id, _ in rows)

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        for doc_id, _ in expected_drops[name]:
            expected_ids.remove(doc_id)
        assert docs_df.columns == columns
        assert collect_sorted_rows(docs_df, "doc_id", "size") == [
            (doc_id, "own") for doc_id in expected_ids
        ]

    # The first source is small and has the highest weight, so it is upsampled to two full epochs.
    upsampled_rows = collect_sorted_rows(
        mix_stage(spark, docs_df, folder).filter("source = 'a'"), "doc_id", "epoch_"
    )
    assert upsampled_rows == [
        (doc_id, epoch)
        for doc_id in expected_ids
        if doc_id % 3 == 1
        for epoch in (0, 1)
    ]


def test_pipeline_handles_empty_table(spark, folder):
    documents(spark, [], "lang", "source").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
