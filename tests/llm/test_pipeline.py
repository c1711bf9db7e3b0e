"""End-to-end pipeline tests on a small synthetic corpus with injected edge cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from inktrail.llm import queries
from tests.helpers import collect_dicts
from tests.llm.corpus import random_words, make_texts_df, words_of

# The last three column names deliberately collide with the stages' internal columns.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "size string, component_id string, p_toxic string"
)

CLEAN_IDS = range(150)
TOXIC_IDS = range(150, 180)
COPY, NEAR_COPY, LONG, LEAK, MISSING, EMPTY = range(180, 186)


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_words = random_words(rng, 30)
    words = [
        random_words(rng, 100) + ["grobnik"] * (doc_id in TOXIC_IDS)
        for doc_id in range(180)
    ]
    words += [
        words[0],
        [*words[1], "more"],
        random_words(rng, 30_000),
        random_words(rng, 50) + benchmark_words,
    ]
    texts = [*map(" ".join, words), None, ""]
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][doc_id % 3],
            text and len(text) or None,
            *"xyz",
        )
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC_IDS)) for doc_id in range(0, 180, 2)]
    tables = {
        "documents": spark.createDataFrame([*rows, rows[5]], SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_texts_df(spark, [" ".join(benchmark_words)], "item_id"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, corpus_folder):
    """Run the pipeline once and return each stage's output rows, keyed by stage name."""
    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def materialize_spy(df):
        stage_outputs.append(original_materialize(df))
        return stage_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize", materialize_spy)
        assert corpus_pipeline.run(spark, corpus_folder) is stage_outputs[-1]
    return {
        name: collect_dicts(df)
        for (name, _), df in zip(corpus_pipeline.STAGES, stage_outputs)
    }


def ids(rows: list[dict]) -> list[int]:
    return sorted(row["doc_id"] for row in rows)


def test_each_filter_removes_only_its_target_rows(results):
    edge_case_ids = [LONG, MISSING, EMPTY]
    assert ids(results["toxicity"]) == sorted(
        [*CLEAN_IDS, 5, COPY, NEAR_COPY, LEAK, *edge_case_ids]
    )
    assert ids(results["near_duplicates"]) == sorted([*CLEAN_IDS, LEAK, *edge_case_ids])
    assert ids(results["decontamination"]) == [*CLEAN_IDS, *edge_case_ids]


def test_mixing_upsamples_small_sources_within_budget(results):
    def count_words(rows):
        return sum(len(words_of(row["text"])) for row in rows)

    id_counts = Counter(ids(results["mixing"]))
    assert {id_counts[doc_id] for doc_id in CLEAN_IDS if doc_id % 3 == 1} == {3}
    assert max(id_counts.values()) == 3 and not id_counts.keys() & {MISSING, EMPTY}
    assert count_words(results["mixing"]) <= count_words(results["decontamination"])


def test_sharding_assigns_each_row_a_unique_slot(results):
    assert ids(results["sharding"]) == ids(results["mixing"])
    shard_slots = {(row["shard"], row["slot"]) for row in results["sharding"]}
    assert len(shard_slots) == len(results["mixing"])
    assert {shard for shard, _ in shard_slots} == set(range(queries.N_SHARDS))


def test_stages_preserve_input_columns(results):
    columns = [field.split()[0] for field in SCHEMA.split(", ")]
    for name, rows in results.items():
        added_columns = ["curve_index", "slot", "shard"] * (name == "sharding")
        assert list(rows[0]) == columns + added_columns
        assert {tuple(row[column] for column in columns[-3:]) for row in rows} == {
            ("x", "y", "z")
        }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus_folder, stage):
    assert (
        stage(spark, spark.createDataFrame([], SCHEMA), corpus_folder).collect() == []
    )
