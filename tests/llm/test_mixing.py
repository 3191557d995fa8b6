"""Test source mixing against exact fractional targets and brute-force subset sums."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import mixing
from lapsewatch.llm.subset_sum import fit_budget
from tests.compare import collect_rows
from tests.llm.samples import make_edge_case_rows, read_parquet_rows, split_words


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(sizes.total() - sum(capped.values()), sum(uncapped.values()))
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def subset_sums(counts_by_length: dict) -> set[int]:
    sums = {0}
    for length, count in counts_by_length.items():
        sums = {total + length * n for total in sums for n in range(count + 1)}
    return sums


def make_token_counts_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, tokens long")


def fit_token_budget(
    counts_by_length: dict, budget: int, seed: int = 0
) -> tuple[int, np.ndarray]:
    lengths, counts = np.array(sorted(counts_by_length.items(), reverse=True)).T
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(seed))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    return selected_counts @ lengths, selected_counts


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 90), st.integers(1, 6), min_size=1, max_size=5),
    st.data(),
)
def test_small_budget_yields_nearest_subset_sum(counts, data):
    sums = subset_sums(counts)
    budget = data.draw(st.integers(0, max(sums)))
    assert fit_token_budget(counts, budget)[0] == min(
        sums, key=lambda s: (abs(s - budget), s)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    counts = {length: 10**11 // length for length in range(7, 5_000, 3)}
    budget = sum(length * count for length, count in counts.items()) // 3
    total, selected_counts = fit_token_budget(counts, budget)
    assert total == budget
    assert np.allclose(selected_counts[::-1] / list(counts.values()), 1 / 3, atol=1e-3)


@pytest.mark.parametrize(
    ("budget", "nearest"),
    [(900_000, 1_000_000), (400_000, 500), (1_000_010, 1_000_010)],
)
def test_large_document_is_selected_only_if_it_reduces_budget_error(budget, nearest):
    assert {
        fit_token_budget({1_000_000: 1, 5: 100}, budget, seed)[0] for seed in range(4)
    } == {nearest}


def test_source_mix_minimises_target_error_per_source(spark, market_dir):
    docs = {
        d["doc_id"]: (d["source"], len(split_words(d["text"])))
        for d in read_parquet_rows(market_dir)
    }
    sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    targets = reference_targets(sizes)
    rows = mixing.source_mix(spark, market_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        assert row.taken - size * (targets[source] // sizes[source]) in (0, size)
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        full_epochs_size = target // sizes[source] * sizes[source]
        sums = subset_sums(
            Counter(size for doc_source, size in docs.values() if doc_source == source)
        )
        assert abs(sampled_sizes[source] - target) == min(
            abs(full_epochs_size + s - target) for s in sums
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = Counter({"B": 1, "a": 50, "é": 5_000, "￮": 0, "📦": 700, None: 900})
    rows = [(n, source, size) for n, (source, size) in enumerate(sizes.items())]
    plan = mixing.plan_mix(make_token_counts_df(spark, rows), size="tokens").collect()
    assert {row.row.source: row.target for row in plan} == pytest.approx(
        reference_targets(sizes)
    )
    assert max(row.copies for row in plan) == 3


def test_sampling_of_equal_size_documents_depends_only_on_seed(spark, settings):
    docs_df = make_token_counts_df(
        spark, [(n, "hot" if n % 3 else "cold", 10) for n in range(3_000)]
    )
    weights = mixing.fixed_weights({"hot": 1.0})

    def sample_rows(df, seed):
        mixed_df = mixing.mix_documents(
            df, weights, size="tokens", total=7_770, seed=seed
        )
        return sorted(collect_rows(mixed_df))

    baseline = sample_rows(docs_df, seed=1)
    assert len(set(baseline)) == 777 and {row[1] for row in baseline} == {"hot"}
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert sample_rows(docs_df.repartition(5), seed=1) == baseline
    assert sample_rows(docs_df, seed=2) != baseline


def test_mix_replicates_edge_case_rows_unchanged_and_drops_empty_documents(
    odd_docs, no_docs
):
    plan = mixing.plan_mix(odd_docs).collect()
    assert len(plan) == len(make_edge_case_rows())
    assert all(
        r["size"] == len(split_words(r.row.text)) and (r["size"] or not r.copies)
        for r in plan
    )
    mixed_df = mixing.mix_documents(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    assert Counter(collect_rows(mixed_df)) == Counter(
        tuple(r.row) for r in plan for _ in range(r.copies)
    )
    assert mixing.mix_documents(no_docs).collect() == []
